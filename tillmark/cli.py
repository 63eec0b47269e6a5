"""Command-line interface for running built-in queries on Parquet tables or end-to-end jobs on raw files."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillmark.jobs import campaigns, ingest, segmentation, valuation
from tillmark.models.value import DEFAULT_MONTHS, MONTHLY_DISCOUNT
from tillmark.operators.cleaning import with_standard_names
from tillmark.operators.historical_value import DEFAULT_PROFIT_RATE
from tillmark.plans.catalog import all_queries
from tillmark.quality import log
from tillmark.session import build_session
from tillmark.sources.csv_files import read_csv_lines
from tillmark.sources.sinks import write_table
from tillmark.sources.workbooks import read_workbook_files


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillmark", description="Customer segmentation and lifetime value."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("input", help="the folder of input files")
    io_parser.add_argument(
        "output", help="the folder under which the results are written"
    )
    ledger_parser = argparse.ArgumentParser(add_help=False, parents=[io_parser])
    ledger_parser.add_argument(
        "--sheet",
        help="read this sheet of xlsx files, rather than invoice lines in Parquet",
    )
    as_of_parser = argparse.ArgumentParser(add_help=False)
    as_of_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the analysis time, such as 2011-12-11",
    )
    strict_parser = argparse.ArgumentParser(add_help=False)
    strict_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on data problems rather than report them",
    )
    exports_parser = argparse.ArgumentParser(
        add_help=False, parents=[io_parser, strict_parser]
    )
    exports_parser.add_argument(
        "--date-format", help="the pattern of the dates, such as dd.MM.yyyy"
    )

    add_command("list", _list)
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the names that `list` prints",
    )
    query_parser.add_argument("tables", help="the folder of Parquet tables")
    query_parser.add_argument(
        "--output",
        help="write the result as Parquet under this folder, rather than show it",
    )
    add_command("load-workbooks", _load_workbooks, io_parser)
    add_command("load-exports", _load_exports, io_parser)
    segment_parser = add_command("segment", _segment, ledger_parser, strict_parser)
    segment_parser.add_argument(
        "--keep-returns",
        action="store_true",
        help="also count lines without a positive quantity",
    )
    add_command("segment-exports", _segment_exports, exports_parser)
    add_command("value", _value, ledger_parser, strict_parser).add_argument(
        "--profit-rate", type=float, default=DEFAULT_PROFIT_RATE
    )
    add_command("fit", _fit, ledger_parser, as_of_parser)
    predict_parser = add_command("predict", _predict, ledger_parser, as_of_parser)
    mode_group = predict_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--models",
        help="use the models that `fit` wrote to this folder, rather than fit new ones",
    )
    mode_group.add_argument(
        "--all-buyers", action="store_true", help="value one-time buyers too"
    )
    predict_parser.add_argument("--months", type=int, default=DEFAULT_MONTHS)
    predict_parser.add_argument(
        "--discount-rate", type=float, default=MONTHLY_DISCOUNT, help="per month"
    )
    predict_parser.add_argument(
        "--lower-cap",
        action="store_true",
        help="also cap values at the lower outlier limit",
    )
    add_command("audiences", _audiences, exports_parser)
    return parser


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries and their descriptions."""
    for name, query in all_queries().items():
        print(f"{name:32}{query.__doc__}")


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query."""
    result_df = all_queries()[options.name](build_session(), options.tables)
    if options.output:
        write_table(result_df, f"{options.output}/{options.name}")
    else:
        result_df.show()


def _load_workbooks(options: argparse.Namespace) -> None:
    """Load the yearly sheets of xlsx ledgers into a Parquet table."""
    ingest.ingest_workbooks(
        read_workbook_files(build_session(), options.input), options.output
    )


def _load_exports(options: argparse.Namespace) -> None:
    """Load CSV customer exports into a Parquet table, quarantining malformed lines."""
    ingest.ingest_exports(
        read_csv_lines(build_session(), options.input), options.output
    )


def _segment(options: argparse.Namespace) -> None:
    """Export each customer's RFM segment and the list of new customers."""
    segments_df = segmentation.segment_ledger(
        _read_ledger(options),
        csv=True,
        output=options.output,
        positive_quantity=not options.keep_returns,
        strict=options.strict,
    )
    campaigns.export_new_customers(segments_df, options.output)


def _segment_exports(options: argparse.Namespace) -> None:
    """Export the RFM segment of each record in CSV customer exports."""
    lines = read_csv_lines(build_session(), options.input)
    segmentation.segment_csv(
        lines, options.output, date_format=options.date_format, strict=options.strict
    )


def _value(options: argparse.Namespace) -> None:
    """Export each customer's historical lifetime value and tier."""
    valuation.compute_historical_cltv(
        _read_ledger(options),
        options.profit_rate,
        output=options.output,
        strict=options.strict,
    )


def _fit(options: argparse.Namespace) -> None:
    """Fit and save the purchase and spend models."""
    valuation.fit_and_save_models(_read_ledger(options), options.output, options.as_of)


def _predict(options: argparse.Namespace) -> None:
    """Export each customer's predicted lifetime value and tier."""
    lines = _read_ledger(options)
    predict_kwargs = {
        "output": options.output,
        "discount_rate": options.discount_rate,
        "lower": options.lower_cap,
    }
    if options.models:
        models = valuation.load_models(lines.sparkSession, options.models)
        valuation.predict_value(
            lines, *models, options.as_of, options.months, **predict_kwargs
        )
    else:
        job = (
            valuation.value_all_buyers
            if options.all_buyers
            else valuation.fit_and_predict_value
        )
        job(lines, options.as_of, options.months, **predict_kwargs)


def _audiences(options: argparse.Namespace) -> None:
    """Export the new-brand and discount campaign audiences from CSV customer exports."""
    lines = read_csv_lines(build_session(), options.input)
    campaigns.audiences_from_csv(
        lines, options.output, date_format=options.date_format, strict=options.strict
    )


def _read_ledger(options: argparse.Namespace) -> DataFrame:
    spark = build_session()
    if options.sheet:
        return ingest.sheet_lines(
            read_workbook_files(spark, options.input), options.sheet, options.output
        )
    return with_standard_names(spark.read.parquet(options.input))
