"""Tests for resuming an interrupted multi-stage pipeline. All texts are synthetic."""

from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import documents, token_ids
from tests.support import Stop, collect_sorted_rows
from tillmark.llm.stages import resume_stages
from tillmark.sources.tables import create_literal_table, get_table_path

TEXTS = ["one two", "three four", "ONE two", "five six"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    documents(spark, TEXTS).write.parquet(get_table_path(folder, "documents"))
    create_literal_table(spark, [], "doc_id long, toxic int").write.parquet(
        get_table_path(folder, "labels")
    )
    return str(folder)


def test_resume_skips_completed_stages_and_ignores_partial_output(
    spark, tables, tmp_path
):
    calls = []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs, folder):
            calls.append(doc_id)
            if calls == [0, 1]:
                docs.write.parquet(f"{tmp_path}/2-second/0")
                raise Stop
            return docs.filter(f"doc_id <> {doc_id}")

        return stage

    stages = [("first", make_drop_stage(0)), ("second", make_drop_stage(1))]
    with pytest.raises(Stop):
        resume_stages(spark, stages, tables, str(tmp_path))
    output_paths = resume_stages(spark, stages, tables, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(output_paths["second"]), "doc_id"
    ) == [(2,), (3,)]
    assert resume_stages(spark, stages, f"{tables}/", str(tmp_path)) == output_paths
    assert calls == [0, 1, 1]
    with pytest.raises(FileExistsError):
        resume_stages(spark, stages[::-1], tables, str(tmp_path))


def test_rejects_folder_with_unrelated_files_without_modifying_it(
    spark, tables, tmp_path
):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        resume_stages(spark, [], tables, str(tmp_path))
    assert list(tmp_path.iterdir()) == [tmp_path / "notes.txt"]


def test_cli_writes_tokens_for_every_mixed_document(spark, tables, tmp_path, capsys):
    corpus_pipeline.main([tables, str(tmp_path)])
    output_paths = {
        name: Path(folder)
        for name, *_, folder in map(str.split, capsys.readouterr().out.splitlines())
    }
    mixed_doc_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            spark.read.parquet(str(output_paths["mixing"])), "doc_id"
        )
    ]
    [sequence] = spark.read.parquet(str(output_paths["sequences"])).collect()
    assert sorted(sequence.doc_ids) == mixed_doc_ids
    assert set(mixed_doc_ids) == {1, 2, 3}
    expected = np.concatenate(token_ids(TEXTS[doc_id] for doc_id in sequence.doc_ids))
    assert np.array_equal(np.frombuffer(sequence.ids, "<u4"), expected)
