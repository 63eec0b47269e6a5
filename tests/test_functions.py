"""Tests for text, date, numeric and label column expressions."""

import re
from datetime import date, datetime, timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import collect_sorted_rows
from tillmark.functions import dates, text
from tillmark.functions.columns import as_whole_number
from tillmark.functions.labels import SEGMENT_RULES, all_codes, segment_label
from tillmark.operators.contacts import clean_contacts, split_contacts_by_flag
from tillmark.runtime import session_settings
from tillmark.sources.tables import create_literal_table


def evaluate_functions(spark, values, data_type, *functions):
    """Apply each column function to every value and return the results in input order."""
    df = create_literal_table(spark, enumerate(values), f"id int, value {data_type}")
    result_columns = [
        function(F.col("value")).alias(f"result_{n}")
        for n, function in enumerate(functions)
    ]
    return [
        row[1] if len(functions) == 1 else row[1:]
        for row in collect_sorted_rows(df.select("id", *result_columns))
    ]


@given(
    values=st.lists(
        st.text("Jaeé́Z_7٣²李𝒜🌿 \t\n\r  .-", max_size=6), min_size=100, max_size=200
    )
)
@example(values=[value for value in EDGE_CASE_TEXTS if value is not None])
def test_text_functions_match_python_regex(spark, values):
    function_pairs = [
        (text.last_word, lambda s: (match := re.search(r"(\w+)$", s)) and match[1]),
        (text.strip_whitespace, lambda s: re.sub(r"\s", "", s)),
        (text.mask_vowels, lambda s: re.sub("[aeiou]", "X", s)),
        (text.blank_non_word, lambda s: re.sub(r"\W", " ", s)),
        (text.has_digit, lambda s: bool(re.search(r"\d", s))),
        (text.has_two_words, lambda s: bool(re.search(r"\w\s\w", s))),
        (
            lambda column: text.starts_and_ends_with(column, "J", "e"),
            lambda s: bool(re.match("J.*e$", s)),
        ),
    ]
    actual = evaluate_functions(
        spark, values, "string", *(spark_fn for spark_fn, _ in function_pairs)
    )
    assert actual == [
        tuple(python_fn(value) for _, python_fn in function_pairs) for value in values
    ]


def test_domains_match_literally_and_contacts_split_by_flag(spark):
    # The names and email addresses are synthetic test data.
    contacts = [(1, "Jo Pike", "jo@ a.test"), (2, "Al 9", "al@aXtest"), (3, None, None)]
    cleaned_df = clean_contacts(
        create_literal_table(spark, contacts, "id int, name string, email string"),
        ["a.test"],
    )
    assert {
        flag: collect_sorted_rows(df, "id")
        for flag, df in split_contacts_by_flag(cleaned_df).items()
    } == {
        "in_domains": [(1,)],
        "j_to_e": [(1,)],
        "has_digit": [(2,)],
        "two_words": [(1,), (2,)],
    }


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_elapsed_days_counts_full_24_hour_periods_in_any_time_zone(spark, zone):
    # This local time falls in New York's daylight saving time gap.
    start = datetime(2011, 3, 13, 2, 30)
    microsecond = timedelta(microseconds=1)
    offsets = [
        timedelta(0),
        -microsecond,
        timedelta(1) - microsecond,
        timedelta(1),
        timedelta(hours=47),
        timedelta(hours=-26),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        end_times = [start + offset for offset in offsets]
        actual = evaluate_functions(
            spark,
            end_times,
            "timestamp_ntz",
            lambda end: dates.elapsed_days(dates.timestamp_ntz_literal(start), end),
        )
    assert actual == [offset.days for offset in offsets]


def test_weeks_start_on_monday(spark):
    timestamps = [datetime(2011, 1, 2, 23, 59), datetime(2011, 1, 3)]
    assert evaluate_functions(spark, timestamps, "timestamp_ntz", dates.week_start) == [
        date(2010, 12, 27),
        date(2011, 1, 3),
    ]


def test_parse_timestamp_accepts_only_supported_formats(spark):
    valid = {
        "2012-02-29": datetime(2012, 2, 29),
        "2011-05-06 07:08:09": datetime(2011, 5, 6, 7, 8, 9),
    }
    invalid = [
        "2011-02-29",
        "2011-05-06\n",
        "2011-05-06 07:08",
        "2011-05-06 07:08:60",
        "0000-01-01",
        "٢٠١١-05-06",
        "now",
    ]
    assert evaluate_functions(
        spark, [*valid, *invalid], "string", dates.parse_timestamp
    ) == [*valid.values(), *[None] * len(invalid)]


def test_as_whole_number_preserves_precision(spark):
    cases = {
        "12346.0": 12346,
        "1.7E1": 17,
        "9007199254740993": 2**53 + 1,
        "2.5": None,
        "1e19": None,
        "x": None,
    }
    assert evaluate_functions(spark, cases, "string", as_whole_number) == list(
        cases.values()
    )


def test_default_segment_rules_match_each_code_exactly_once():
    assert all(
        sum(bool(re.search(pattern, code)) for pattern, _ in SEGMENT_RULES) == 1
        for code in all_codes(2)
    )


def test_segment_label_uses_first_match_and_preserves_unmatched_codes(spark):
    rules = [("5.", "recent"), (".5", "frequent")]
    labels = evaluate_functions(
        spark,
        ["55", "15", "11", None],
        "string",
        lambda code: segment_label(code, rules),
    )
    assert labels == ["recent", "frequent", "11", None]
