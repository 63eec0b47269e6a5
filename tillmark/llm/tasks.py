"""Helpers for running NumPy code on size-limited batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.runtime import make_run_path, get_shuffle_partitions
from tillmark.sources.folders import qualify_path, write_file

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 4 << 20
_ARCHIVE = "tillmark-code.zip"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on every executor via a zip archive on shared storage."""
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    archive_path = f"{make_run_path(spark, 'code')}/{_ARCHIVE}"
    write_file(spark, archive_path, buffer.getvalue())
    sc.addPyFile(qualify_path(spark, archive_path))


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply ``func`` to the Arrow record batches of each partition."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[int, Batches], Batches],
    schema: str,
    *,
    order: Iterable[Column | str] = (),
    groups: int | None = None,
) -> DataFrame:
    """Group by the integer ``key_col`` and stream each group, sorted by ``order``, through ``func(key, batches)``.

    Pass ``groups`` when the keys are ``range(groups)`` to assign them to partitions round-robin. This causes less skew
    than hash partitioning when there are only a few expensive groups.
    """

    def split_by_key(batches: Batches) -> Batches:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch[key_col].to_numpy())) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
                if end > start
            )

    def apply_to_groups(batches: Batches) -> Batches:
        for key, group in groupby(
            split_by_key(batches), lambda batch: batch[key_col][0].as_py()
        ):
            yield from func(key, group)

    if groups is None:
        partitioned_df = df.repartition(key_col)
    else:
        num_partitions = max(1, min(groups, get_shuffle_partitions(df.sparkSession)))
        partitioned_df = df.repartitionById(
            num_partitions, F.pmod(key_col, F.lit(num_partitions)).cast("int")
        )
    return map_batches(
        partitioned_df.sortWithinPartitions(key_col, *order), apply_to_groups, schema
    )


def make_batched_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF that calls ``func`` on a few megabytes of text at a time. ``func`` must return one value per row."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[rows])
                for rows in slice_by_weight(byte_lengths(texts), CHUNK_BYTES)
            ]
        )

    ship_package(spark)
    udf = F.arrow_udf(apply_in_chunks, return_type)
    return lambda text_col: udf(F.coalesce(text_col, F.lit("")))


def split_batches_by_bytes(
    batches: Batches, *columns: str, size: int = CHUNK_BYTES
) -> Batches:
    """Split batches to hold at most ``size`` bytes across ``columns``. An oversized row gets its own batch."""
    for batch in batches:
        for rows in slice_by_weight(
            sum(byte_lengths(batch[name]) for name in columns), size
        ):
            yield batch[rows]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each with a total weight of at most ``limit``. An oversized item gets its own slice."""
    prefix_sums, start = np.cumsum(weights), 0
    while start < len(prefix_sums):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    prefix_sums,
                    prefix_sums[start] - weights[start] + limit,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
