"""SparkSession factory with the library's recommended settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Compress checkpoints, and let Spark clean them up once no DataFrame references them.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Row counts are observed through listener events, which must not be dropped under load.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "1000000",
    # Recording a Python call site for every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share many stages, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The library adds no classes to a session, so codegen can skip lookups in the per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every AQE update sends a plan description to the listeners, and simple mode is much cheaper to generate.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName("tillmark").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
