"""Store a tokenized corpus on shared storage as directly addressable code (DAC) files with a Parquet index.

Tasks write files directly through PyArrow file systems. File names are unique to each task attempt and only
successful attempts are indexed, so orphaned files from a lost executor are never read.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm.arrays import to_binary_array
from tillmark.llm.dac import DacReader, write_dac
from tillmark.llm.saving import save
from tillmark.llm.selection import select_texts_with_id
from tillmark.llm.tasks import (
    Batches,
    split_batches_by_bytes,
    map_batches,
    map_groups,
    slice_by_weight,
)
from tillmark.llm.tokens import make_document_encoder
from tillmark.llm.totals import with_prefix_sums
from tillmark.sources.folders import list_folder, get_filesystem_and_path, qualify_path

_INDEX_DIR = "index"
_INDEX_SCHEMA = "file string, first_doc_id long, last_doc_id long, documents long, tokens long, bytes long"
_TOKENS_PER_READ = 1 << 20


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    tokens_per_file: int = 1 << 22,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new ``folder`` in ascending ``doc_id`` order.

    A null or empty text is encoded as just ``end_id``. Rows with a null id are dropped, and other columns are ignored.
    Rows with duplicate ids are all written, sorted by text. Files roll over soon after reaching ``tokens_per_file``,
    and a document is never split across files. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    file_system, path = get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    uri = _resolve_uri(spark, folder)
    encode = make_document_encoder(spark, tokenizer_path, end_id)

    def iter_file_contents(batches: Batches) -> Iterator[list[np.ndarray]]:
        buffer = []
        for chunk in split_batches_by_bytes(
            batches, "text", size=min(tokens_per_file, 1 << 21)
        ):
            token_ids, offsets = encode(chunk["text"])
            buffer.append(
                (chunk["doc_id"].to_numpy().copy(), np.diff(offsets), token_ids)
            )
            if sum(len(token_ids) for *_, token_ids in buffer) >= tokens_per_file:
                content, buffer = [
                    np.concatenate(parts) for parts in zip(*buffer, strict=True)
                ], []
                yield content
        if buffer:
            yield [np.concatenate(parts) for parts in zip(*buffer, strict=True)]

    def write_partition(batches: Batches) -> Batches:
        task_context, (arrow_fs, base_path) = TaskContext.get(), fs.FileSystem.from_uri(
            uri
        )
        for file_number, (doc_ids, lengths, token_ids) in enumerate(
            iter_file_contents(batches)
        ):
            file_name = f"tokens-{task_context.partitionId():08}-{file_number:06}-{task_context.taskAttemptId()}.dac"
            with arrow_fs.open_output_stream(f"{base_path}/{file_name}") as file:
                write_dac(file, doc_ids, lengths, token_ids)
                size = file.tell()
            entry = {
                "file": file_name,
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
            }
            yield pa.RecordBatch.from_pylist(
                [
                    entry
                    | {
                        "documents": len(doc_ids),
                        "tokens": len(token_ids),
                        "bytes": size,
                    }
                ]
            )

    sorted_df = (
        select_texts_with_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    files_df = save(
        map_batches(sorted_df, write_partition, _INDEX_SCHEMA)
    ).frame.withColumn("one", F.lit(1))
    with_prefix_sums(files_df, ["file"], start="tokens", number="one").drop(
        "one"
    ).write.parquet(f"{folder}/{_INDEX_DIR}")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per ``file`` with its ``number``, id range, sizes and global token offset ``start``."""
    return spark.read.parquet(f"{folder}/{_INDEX_DIR}")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token store as one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32).
    """
    uri = _resolve_uri(spark, folder)
    index_df = read_index(spark, folder)

    def read_file(_: int, batches: Batches) -> Batches:
        (entry,) = next(batches).to_pylist()
        with open_token_file(f"{uri}/{entry['file']}") as reader:
            lengths = np.diff(reader.bounds)
            for rows in slice_by_weight(lengths, _TOKENS_PER_READ):
                offsets = reader.bounds[rows.start : rows.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[rows],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": lengths[rows],
                        "ids": to_binary_array(
                            reader.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )

    return map_groups(
        index_df,
        "number",
        read_file,
        "doc_id long, start long, n_tokens long, ids binary",
        groups=index_df.count(),
    )


@contextmanager
def open_token_file(location: str) -> Iterator[DacReader]:
    """Open a token file by URI or absolute path. No Spark session is needed, so training code can call this."""
    arrow_fs, path = fs.FileSystem.from_uri(location)
    with arrow_fs.open_input_file(path) as file:
        yield DacReader(file)


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's URI as resolved by Spark, mapping the ``s3a`` and ``s3n`` schemes to PyArrow's ``s3``."""
    return re.sub(r"^s3[an]:", "s3:", qualify_path(spark, folder))
