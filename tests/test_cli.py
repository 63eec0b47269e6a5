"""End-to-end CLI tests, from raw input files to written outputs."""

import pytest

from tests.spreadsheets import HEADERS, workbook
from tests.support import assert_same_rows, read_csv_folder, collect_sorted_rows
from tillmark.cli import main
from tillmark.plans import profiles
from tillmark.plans.catalog import all_queries
from tillmark.plans.inputs import purchases
from tillmark.quality import DataQualityError
from tillmark.sources.csv_files import read_csv
from tillmark.sources.schemas import LEDGER_LINE_SCHEMA
from tillmark.sources.tables import read_table


@pytest.fixture(scope="module")
def lines(spark, odd_tables):
    """Edge-case purchase rows. Empty product names get a placeholder because empty cells are read as null."""
    return collect_sorted_rows(
        purchases(spark, odd_tables).replace("", "unnamed"), *LEDGER_LINE_SCHEMA.names
    )


@pytest.fixture(scope="module")
def raw_files(spark, odd_tables, lines, tmp_path_factory):
    """A directory containing the purchase rows as a workbook and the edge-case export lines as a CSV file."""
    raw_dir = tmp_path_factory.mktemp("raw")
    (raw_dir / "ledger.xlsx").write_bytes(workbook({"Year 1": [HEADERS, *lines]}))
    csv_lines = collect_sorted_rows(
        read_table(spark, odd_tables, "channel_csv_lines"), "line_id", "raw_line"
    )
    (raw_dir / "export.csv").write_text(
        "\n".join(text for _, text in csv_lines), encoding="utf-8"
    )
    return raw_dir


def test_all_queries_are_listed_and_documented(capsys):
    main(["list"])
    assert [row.split()[0] for row in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert all(query.__doc__ for query in all_queries().values())


def test_query_output_directory_uses_query_name(spark, odd_tables, tmp_path):
    main(["query", "top_products", odd_tables, "--output", str(tmp_path)])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/top_products")
    ) == collect_sorted_rows(profiles.top_products(spark, odd_tables))


def test_load_commands_preserve_all_rows(spark, lines, raw_files, tmp_path):
    for command in ("load-workbooks", "load-exports"):
        main([command, str(raw_files), str(tmp_path)])
    loaded_df = spark.read.parquet(f"{tmp_path}/ledger/part=lines")
    assert collect_sorted_rows(loaded_df, *LEDGER_LINE_SCHEMA.names) == lines
    _, *records = (raw_files / "export.csv").read_text(encoding="utf-8").split("\n")
    tables = ("export_records/status=ok", "malformed_lines")
    row_counts = [spark.read.parquet(f"{tmp_path}/{name}").count() for name in tables]
    assert sum(row_counts) == len(list(filter(None, records)))


@pytest.mark.parametrize(
    ("command", "export"), [("segment", "rfm_segments"), ("value", "historical_cltv")]
)
def test_ledger_job_exports_match_query_results(
    spark, odd_tables, raw_files, tmp_path, command, export
):
    main([command, str(raw_files), str(tmp_path), "--sheet", "Year 1"])
    exported_df = read_csv(spark, f"{tmp_path}/{export}")
    assert_same_rows(
        collect_sorted_rows(exported_df),
        collect_sorted_rows(all_queries()[export](spark, odd_tables)),
    )


def test_saved_and_freshly_fitted_models_give_same_predictions(
    spark, odd_tables, tmp_path
):
    lines_path = f"{odd_tables}/invoice_lines.parquet"
    main(["fit", lines_path, f"{tmp_path}/models"])
    main(
        [
            "predict",
            lines_path,
            f"{tmp_path}/saved",
            "--months",
            "6",
            "--models",
            f"{tmp_path}/models",
        ]
    )
    main(["predict", lines_path, f"{tmp_path}/fresh", "--months", "6"])
    saved_rows, fresh_rows = (
        collect_sorted_rows(read_csv(spark, f"{tmp_path}/{run}/predicted_cltv"))
        for run in ("saved", "fresh")
    )
    assert saved_rows
    assert_same_rows(saved_rows, fresh_rows)


def test_audiences_command_reads_csv_directory(spark, raw_files, tmp_path):
    main(["audiences", str(raw_files), str(tmp_path)])
    assert "hot" in set(read_csv_folder(tmp_path / "discount_audience").master_id)


def test_segment_exports_respects_file_order_and_date_format(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, days in {"b.csv": (4, 5), "a.csv": (1, 2, 3)}.items():
        records = [f"id{day},,,,0{day}.05.2021 10:00,,,1,1,{day},0," for day in days]
        (tmp_path / "in" / name).write_text("\n".join(["header", *records, "cut off"]))
    main(
        [
            "segment-exports",
            f"{tmp_path}/in",
            str(tmp_path),
            "--date-format",
            "dd.MM.yyyy HH:mm",
            "--strict",
        ]
    )
    exported_pdf = read_csv_folder(tmp_path / "rfm_segments").sort_values("customer_id")
    assert exported_pdf.columns[0] == "customer_id"
    assert list(exported_pdf.rfm_score) == ["111", "222", "333", "444", "555"]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/malformed_lines"), "line_no"
    ) == [(4,), (5,)]
    with pytest.raises(DataQualityError, match="5 in last_order_date"):
        main(["segment-exports", f"{tmp_path}/in", str(tmp_path), "--strict"])
