"""Compute prefix sums over a global ordering without an unpartitioned window."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.saving import save
from tillmark.llm.tasks import Batches, map_batches


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **sums: str
) -> DataFrame:
    """For each ``name=column``, add ``name`` as the exclusive prefix sum of that non-null column over ``order_by``.

    The rows are range-partitioned by a sort and materialized, because range boundaries are sampled and would change
    on a retry. Only one subtotal per partition is collected; each task starts from the total of preceding partitions.
    """
    sorted_df = save(
        df.orderBy(*order_by).withColumn("_block", F.spark_partition_id())
    ).frame
    subtotals = sorted(
        sorted_df.groupBy("_block")
        .agg(*(F.sum(column) for column in sums.values()))
        .collect()
    )
    partition_offsets, running_totals = {}, [0] * len(sums)
    for partition_id, *partition_sums in subtotals:
        partition_offsets[partition_id] = dict(zip(sums, running_totals, strict=True))
        running_totals = [
            total + subtotal
            for total, subtotal in zip(running_totals, partition_sums, strict=True)
        ]

    def append_prefix_sums(batches: Batches) -> Batches:
        offsets = None
        for batch in batches:
            offsets = offsets or dict(partition_offsets[batch["_block"][0].as_py()])
            for name, column in sums.items():
                totals = np.cumsum(
                    np.concatenate([[offsets[name]], batch[column].to_numpy()])
                )
                batch, offsets[name] = (
                    batch.append_column(name, pa.array(totals[:-1])),
                    totals[-1],
                )
            yield batch

    schema = sorted_df.withColumns(
        {name: F.col(column) + F.lit(0).cast("long") for name, column in sums.items()}
    ).schema
    return map_batches(sorted_df, append_prefix_sums, schema).drop("_block")
