"""Run a pipeline of stages, resuming an interrupted job after its last completed stage."""

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.llm.saving import write_parquet
from tillmark.sources.folders import exists, list_folder, qualify_path, touch
from tillmark.sources.tables import read_table

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_FINISHED = "_FINISHED"


def resume_stages(
    spark: SparkSession, stages: Sequence[Stage], input_dir: str, output_dir: str
) -> dict[str, str]:
    """Apply ``stages`` in order to the ``documents`` table in ``input_dir`` and return each stage's Parquet path.

    Each stage attempt writes to a new folder under ``output_dir`` and is committed by a ``_FINISHED`` marker.
    Completed stages are skipped, and nothing is deleted. An ``output_dir`` created for a different input path or
    different stage names is rejected. Changes to the input data are not detected and require a new ``output_dir``.
    """
    _claim_output_folder(
        spark,
        output_dir,
        [qualify_path(spark, input_dir).rstrip("/"), *(name for name, _ in stages)],
    )
    docs = read_table(spark, input_dir, "documents")
    result_paths = {}
    for stage_number, (name, transform) in enumerate(stages, start=1):
        stage_dir = f"{output_dir}/{stage_number}-{name}"
        attempt_paths = (
            f"{stage_dir}/{attempt}" for attempt in list_folder(spark, stage_dir)
        )
        result_path = next(
            (
                attempt
                for attempt in attempt_paths
                if exists(spark, f"{attempt}/{_FINISHED}")
            ),
            None,
        )
        if result_path is None:
            result_path = f"{stage_dir}/{uuid.uuid4().hex[:12]}"
            write_parquet(transform(spark, docs, input_dir), result_path)
            touch(spark, f"{result_path}/{_FINISHED}")
        docs, result_paths[name] = spark.read.parquet(result_path), result_path
    return result_paths


def _claim_output_folder(
    spark: SparkSession, output_dir: str, job_identity: list[str]
) -> None:
    marker = f"_job-{hashlib.sha256(repr(job_identity).encode()).hexdigest()[:16]}"
    if (entries := list_folder(spark, output_dir)) and marker not in entries:
        raise FileExistsError(
            f"{output_dir} is not empty, and is not the output of these stages on these tables"
        )
    touch(spark, f"{output_dir}/{marker}")
