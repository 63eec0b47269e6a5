"""Test versioned, exactly-once writes and compaction in StoredTable."""

from pathlib import Path

import pytest

from tests.support import collect_sorted_rows
from tillmark.sources.stored_table import StoredTable
from tillmark.sources.tables import create_literal_table

SCHEMA = "k int, v string"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/table", SCHEMA, key=["k"], compact_every=3)


def upsert(table, version, *rows):
    table.upsert(create_literal_table(table.spark, rows, SCHEMA), version)


def test_upsert_updates_and_inserts_rows_and_preserves_earlier_versions(table):
    assert table.read().isEmpty()
    upsert(table, 0, (1, "a"), (2, "b"))
    upsert(table, 5, (2, None), (3, "c"))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, None), (3, "c")]
    assert collect_sorted_rows(table.read(before=5)) == [(1, "a"), (2, "b")]
    assert collect_sorted_rows(table.read(only=table.spark.sql("SELECT 3 AS k"))) == [
        (3, "c")
    ]


def test_skips_duplicate_version_and_rejects_out_of_order_version(table):
    upsert(table, 2, (1, "first"))
    upsert(table, 2, (1, "again"))
    assert collect_sorted_rows(table.read()) == [(1, "first")]
    with pytest.raises(ValueError, match="comes after"):
        upsert(table, 1, (1, "late"))


def test_ignores_uncommitted_files(table):
    writer = table.spark.sql("SELECT 9 AS k, 'half' AS v, 0L AS _version").write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table.path}/change_0_ab"
    )
    assert table.latest_version() is None
    upsert(table, 0, (1, "whole"))
    assert collect_sorted_rows(table.read()) == [(1, "whole")]


def test_compaction_preserves_rows_and_supersedes_older_directories(table):
    for version in range(5):
        upsert(table, version, (0, f"v{version}"), (version + 1, "new"))
    assert collect_sorted_rows(table.read()) == [
        (0, "v4"),
        *((k, "new") for k in range(1, 6)),
    ]
    superseded_dirs = [Path(path).name for path in table.superseded()]
    assert [name.split("_")[1] for name in superseded_dirs] == ["0", "1", "2"]
    assert not any(
        name in file
        for name in superseded_dirs
        for file in table.read(before=4).inputFiles()
    )


def test_compaction_preserves_versions_of_appended_rows(spark, tmp_path):
    table = StoredTable(
        spark, f"{tmp_path}/a table, odd name", "id bigint", compact_every=2
    )
    for version in range(3):
        table.append(spark.range(version + 1), version)
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (0,), (1,), (1,), (2,)]
    assert collect_sorted_rows(table.written_as(2)) == [(0,), (1,), (2,)]
    assert all("/whole_2_" in file for file in table.read().inputFiles())


def test_subsequent_compactions_merge_only_recent_appends(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/table", "id bigint", compact_every=2)
    for version in range(10):
        table.append(spark.range(version, version + 1), version)
    assert collect_sorted_rows(table.read()) == [(version,) for version in range(10)]
    assert collect_sorted_rows(table.read(before=8)) == [
        (version,) for version in range(8)
    ]
    dir_prefixes = {
        Path(file).parent.name.rpartition("_")[0] for file in table.read().inputFiles()
    }
    assert dir_prefixes == {"whole_2", "merged_5", "merged_8", "change_9"}
    assert len(table.superseded()) == 6
