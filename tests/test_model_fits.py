"""Compare Spark model fits with brute-force reference fits on the same customers."""

from dataclasses import astuple
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.spreadsheets import HEADERS, workbook
from tests.support import (
    assert_same_rows,
    ledger,
    line,
    open_duckdb_views,
    read_csv_folder,
    collect_sorted_rows,
)
from tillmark.jobs.ratings import RATING_METHODS, compare_ratings
from tillmark.jobs.valuation import (
    fit_and_predict_value,
    predict_value,
    value_all_buyers,
)
from tillmark.models import fitting, validation
from tillmark.models.bootstrap import bootstrap_intervals, resample
from tillmark.models.fitting import (
    ConvergenceError,
    fit_purchase_model,
    fit_spend_model,
)
from tillmark.models.grouped import fit_purchase_models
from tillmark.models.newton import SearchStatus
from tillmark.models.scoring import PurchaseModel, SpendModel
from tillmark.models.store import load_model, save_fit
from tillmark.operators.lifetime import lifetime_summary
from tillmark.plans import fits
from tillmark.plans.historical_sql import HISTORICAL_CLTV
from tillmark.plans.inputs import (
    ANALYSIS_TIME,
    HOLDOUT_START,
    PURCHASE_MODEL,
    SECOND_YEAR_SHEET,
    SPEND_MODEL,
    invoice_lines,
)
from tillmark.plans.predictions_sql import LIFETIME_SUMMARY
from tillmark.plans.segments_sql import RFM_SEGMENTS
from tillmark.plans.shared_sql import PRICED_PURCHASES, PURCHASES
from tillmark.quality import DataQualityError
from tillmark.sources.schemas import WORKBOOK_FILE_SCHEMA
from tillmark.sources.tables import create_literal_table

HISTORY_SCHEMA = "frequency double, recency double, tenure double"
# Customers who only ever bought on their first day: the likelihood has no maximum.
ONE_DAY_BUYERS = [(2.0 + n % 3, 0.0, 5.0 + n) for n in range(30)]
# Customers whose recency equals their tenure: the best fit is the zero-churn limit.
ALWAYS_ACTIVE_BUYERS = [(2.0 + n % 9, 5.0 + n, 5.0 + n) for n in range(30)]


def summarize_purchase_history(purchases: pd.DataFrame, as_of) -> pd.DataFrame:
    customers = purchases[purchases.invoice_date < as_of].groupby("customer_id")
    first_date = customers.invoice_date.min()
    last_date = customers.invoice_date.max()
    durations = {
        "recency": (last_date - first_date).dt.days / 7,
        "tenure": (as_of - first_date).dt.days / 7,
    }
    return pd.DataFrame({"frequency": customers.invoice.nunique(), **durations})


def backtest(
    purchases: pd.DataFrame, penalty: float, all_buyers: bool = False
) -> pd.DataFrame:
    train = summarize_purchase_history(purchases, HOLDOUT_START)
    train = (
        train.assign(frequency=train.frequency - 1)
        if all_buyers
        else train.query("frequency > 1")
    )
    holdout = purchases[
        purchases.invoice_date.between(
            HOLDOUT_START, HOLDOUT_START + timedelta(84), "left"
        )
    ]
    return train[["frequency"]].assign(
        predicted=brute_force.forecasts(
            brute_force.fit_reference_purchase_model(train, penalty), 12, train
        ),
        actual=holdout.groupby("customer_id")
        .invoice.nunique()
        .reindex(train.index, fill_value=0),
    )


def compute_backtest_metrics(results: pd.DataFrame) -> tuple:
    error = results.predicted - results.actual
    return (
        results.predicted.sum(),
        results.actual.sum(),
        np.mean(error**2) ** 0.5,
        abs(error).mean(),
    )


@pytest.fixture(scope="module")
def purchases(odd_tables):
    return open_duckdb_views(odd_tables).sql(PRICED_PURCHASES).df()


@pytest.fixture(scope="module")
def summary(odd_tables):
    return open_duckdb_views(odd_tables).sql(LIFETIME_SUMMARY).df()


def test_purchase_fit(spark, odd_tables, large_tables, summary):
    expected = (len(summary), *brute_force.fit_reference_purchase_model(summary))
    [actual] = collect_sorted_rows(fits.bgnbd_fit(spark, odd_tables))
    assert actual == pytest.approx(expected, rel=1e-4)
    assert actual[-1] == pytest.approx(expected[-1], abs=1e-7)


def test_spend_fit(spark, odd_tables, large_tables, summary):
    expected = (len(summary), *brute_force.fit_reference_spend_model(summary))
    [actual] = collect_sorted_rows(fits.gamma_gamma_fit(spark, odd_tables))
    assert actual == pytest.approx(expected, rel=1e-4)
    assert actual[-1] == pytest.approx(expected[-1], abs=1e-7)


def test_purchase_fit_with_one_time_buyers(spark, sample_tables):
    buyers = summarize_purchase_history(
        open_duckdb_views(sample_tables).sql(PRICED_PURCHASES).df(), ANALYSIS_TIME
    )
    buyers = buyers.assign(
        frequency=buyers.frequency - 1, recency=buyers.recency * (buyers.frequency > 1)
    )
    expected = (len(buyers), *brute_force.fit_reference_purchase_model(buyers))
    assert collect_sorted_rows(fits.bgnbd_fit_all_buyers(spark, sample_tables)) == [
        pytest.approx(expected, rel=1e-4)
    ]


def test_fits_one_model_per_country_with_enough_customers(spark, sample_tables):
    expected = []
    for country, group in (
        open_duckdb_views(sample_tables).sql(PRICED_PURCHASES).df().groupby("country")
    ):
        if buyer_count := len(
            repeat_buyers := summarize_purchase_history(group, ANALYSIS_TIME).query(
                "frequency > 1"
            )
        ):
            fitted = (
                brute_force.fit_reference_purchase_model(repeat_buyers)
                if buyer_count >= 30
                else [None] * 5
            )
            expected.append((country, buyer_count, *fitted))
    assert_same_rows(
        collect_sorted_rows(fits.bgnbd_fit_by_country(spark, sample_tables)),
        expected,
        tolerance=1e-4,
    )


def test_grouped_fit_logs_non_converging_groups_and_continues(spark, summary, caplog):
    groups = {
        "sound": summary[["frequency", "recency", "tenure"]].values.tolist(),
        "one day": ONE_DAY_BUYERS,
        "faithful": ALWAYS_ACTIVE_BUYERS,
        "no tenure": [(2.0, 0.0, 0.0)] * 30,
    }
    rows = [
        (name, *customer)
        for name, customers in groups.items()
        for customer in customers
    ]
    fits_df = fit_purchase_models(
        create_literal_table(spark, rows, f"shop string, {HISTORY_SCHEMA}"),
        "shop",
        models_at_once=3,
    )
    converged_row = (
        "sound",
        len(summary),
        *brute_force.fit_reference_purchase_model(summary),
    )
    failed_rows = [(name, 30, *[None] * 5) for name in list(groups)[1:]]
    assert_same_rows(
        collect_sorted_rows(fits_df), [converged_row, *failed_rows], tolerance=1e-4
    )
    assert all(
        f"no purchase model for shop '{name}'" in caplog.text
        for name, *_ in failed_rows
    )


def test_fit_raises_on_unbounded_likelihood(spark):
    with pytest.raises(ConvergenceError, match="without bound"):
        fit_purchase_model(create_literal_table(spark, ONE_DAY_BUYERS, HISTORY_SCHEMA))


def test_fit_raises_when_max_passes_is_reached(spark, summary, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError, match="limit on passes"):
        fit_spend_model(spark.createDataFrame(summary))


@pytest.mark.parametrize(
    ("query", "today"),
    [
        (fits.bgnbd_fit, ANALYSIS_TIME),
        (fits.bgnbd_fit_all_buyers, ANALYSIS_TIME),
        (fits.predicted_cltv_fitted, ANALYSIS_TIME),
        (fits.predicted_cltv_all_buyers, ANALYSIS_TIME),
        (fits.predicted_cltv_from_workbooks, ANALYSIS_TIME),
        (fits.holdout_backtest, HOLDOUT_START),
        (fits.holdout_backtest_all_buyers, HOLDOUT_START),
        (fits.penalty_search, HOLDOUT_START),
        (fits.rating_comparison, HOLDOUT_START),
    ],
)
def test_zero_churn_input_fails_job_without_saving_model(
    spark, tmp_path, monkeypatch, query, today
):
    lines = [
        line(
            f"{customer}-{n}",
            customer,
            today - timedelta(days=round(7 * weeks * n / (frequency - 1)), hours=1),
            n + 1,
            weeks,
        )
        for customer, (frequency, weeks, _) in enumerate(ALWAYS_ACTIVE_BUYERS)
        for n in range(int(frequency))
    ]
    ledger(spark, lines).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    content = workbook({SECOND_YEAR_SHEET: [HEADERS, *(row[:8] for row in lines)]})
    create_literal_table(
        spark, [(1, "a.xlsx", content)], WORKBOOK_FILE_SCHEMA
    ).write.parquet(f"{tmp_path}/workbooks.parquet")
    monkeypatch.setattr(fits, "save_fit", lambda *_: pytest.fail("a model was saved"))
    with pytest.raises(ConvergenceError, match="levels off"):
        query(spark, str(tmp_path))


def test_accept_limit_allows_and_logs_zero_churn_fit(spark, caplog):
    fit = fit_purchase_model(
        create_literal_table(spark, ALWAYS_ACTIVE_BUYERS, HISTORY_SCHEMA),
        accept_limit=True,
    )
    assert fit.outcome is SearchStatus.LIMIT
    assert fit.model.a / fit.model.b < 1e-8
    assert "levels off" in caplog.text


@pytest.mark.parametrize(
    "customer", [(2.5, 1.0, 2.0), (2.0, 3.0, 2.0), (2.0, -1.0, 2.0), (2.0, 1.0, np.nan)]
)
def test_invalid_purchase_histories_are_rejected(spark, customer):
    with pytest.raises(DataQualityError, match="1 customers"):
        fit_purchase_model(
            create_literal_table(spark, [(3.0, 1.0, 2.0), customer], HISTORY_SCHEMA)
        )


def test_spend_must_be_positive(spark):
    with pytest.raises(DataQualityError, match="monetary > 0"):
        fit_spend_model(
            create_literal_table(spark, [(2, 0.0)], "frequency int, monetary double")
        )


def test_model_save_and_load_round_trip(spark, summary, tmp_path):
    fit = fit_spend_model(spark.createDataFrame(summary))
    path = f"{tmp_path}/model"
    save_fit(spark, SpendModel, fit, path)
    assert load_model(spark, SpendModel, path) == fit.model
    with pytest.raises(LookupError):
        load_model(spark, PurchaseModel, path)
    assert save_fit(spark, SpendModel, None, path).isEmpty()


def test_predictions_from_fitted_models(spark, odd_tables, large_tables, summary):
    expected = brute_force.fitted_predictions(summary).itertuples(index=False)
    assert_same_rows(
        collect_sorted_rows(fits.predicted_cltv_fitted(spark, odd_tables)),
        expected,
        tolerance=1e-3,
    )


def test_predicts_clv_for_one_time_buyers(spark, odd_tables):
    lines_df = invoice_lines(spark, odd_tables)
    history = lifetime_summary(lines_df, ANALYSIS_TIME, frequency="repeat").toPandas()
    expected = brute_force.fitted_predictions(
        history.assign(frequency=history.frequency + 1), purchase_history=history
    )
    assert (history.frequency == 0).any()
    assert_same_rows(
        collect_sorted_rows(fits.predicted_cltv_all_buyers(spark, odd_tables)),
        expected.itertuples(index=False),
        1e-3,
    )
    repeat_mode_rows = collect_sorted_rows(
        fit_and_predict_value(lines_df, ANALYSIS_TIME, frequency="repeat"),
        "customer_id",
        "clv",
        "segment",
    )
    assert_same_rows(
        repeat_mode_rows,
        expected[["customer_id", "clv", "segment"]].itertuples(index=False),
        1e-3,
    )


def test_predict_value_applies_discount_rate_and_lower_cap(spark):
    lines = [
        line(str(n), 1, datetime(2021, 1, 1) + timedelta(n), price=100.0 if n else 1.0)
        for n in range(200)
    ]

    def predict(**options):
        return predict_value(
            ledger(spark, lines), PURCHASE_MODEL, SPEND_MODEL, months=1, **options
        ).first()

    baseline = predict()
    assert predict(discount_rate=0.5).clv == pytest.approx(baseline.clv * 1.01 / 1.5)
    assert (baseline.monetary, predict(lower=True).monetary) == (99.505, 100.0)


def test_ratings_use_only_training_data_and_report_holdout_spend(
    spark, odd_tables, tmp_path
):
    conn = open_duckdb_views(odd_tables)
    cutoff = f"TIMESTAMP '{HOLDOUT_START}'"
    holdout_sql = f"FROM ({PURCHASES}) WHERE invoice_date >= {cutoff} AND invoice_date < {cutoff} + INTERVAL 84 DAY"
    holdout_spend = dict(
        conn.sql(
            f"SELECT customer_id, sum(total_price) {holdout_sql} GROUP BY ALL"
        ).fetchall()
    )
    conn.execute(
        f"CREATE TABLE past AS FROM invoice_lines WHERE invoice_date < {cutoff}"
    )
    conn.execute("CREATE OR REPLACE VIEW invoice_lines AS FROM past")
    segments, tiers = (
        dict(conn.sql(sql).project("customer_id, segment").fetchall())
        for sql in (RFM_SEGMENTS, HISTORICAL_CLTV)
    )
    train_summary_sql = LIFETIME_SUMMARY.replace(
        str(ANALYSIS_TIME.date()), str(HOLDOUT_START.date())
    )
    fitted = brute_force.fitted_predictions(conn.sql(train_summary_sql).df())
    predicted = {
        row.customer_id: (row.segment, row.clv, row.weeks_12 * row.spend)
        for row in fitted.itertuples()
    }
    expected = [
        (
            customer,
            segments.get(customer),
            tier,
            *predicted.get(customer, [None] * 3),
            holdout_spend.get(customer, 0.0),
        )
        for customer, tier in tiers.items()
    ]
    ratings_df = compare_ratings(
        invoice_lines(spark, odd_tables), HOLDOUT_START, str(tmp_path)
    )
    assert_same_rows(collect_sorted_rows(ratings_df), expected, tolerance=1e-3)
    report_df = spark.read.parquet(f"{tmp_path}/rating_report")
    assert_same_rows(
        collect_sorted_rows(
            report_df.groupBy("method").sum("customer_count", "spend_share")
        ),
        [(m, len(tiers), 1.0) for m in RATING_METHODS],
    )
    unrated_spend = [row[-1] for row in expected if row[3] is None]
    actual = collect_sorted_rows(
        report_df.where("method = 'predicted_tier' AND label IS NULL"),
        "customer_count",
        "mean_actual_spend",
    )
    assert_same_rows(actual, [(len(unrated_spend), np.mean(unrated_spend))])


def test_clv_penalty_affects_only_clv_and_export_has_row_index(
    spark, odd_tables, summary, tmp_path
):
    fit_and_predict_value(
        invoice_lines(spark, odd_tables),
        ANALYSIS_TIME,
        output=str(tmp_path),
        clv_penalty=0.1,
    )
    exported = (
        read_csv_folder(tmp_path / "predicted_cltv")
        .drop(columns="segment")
        .astype(float)
    )
    baseline = brute_force.fitted_predictions(summary).sort_values("customer_id")
    assert exported.iloc[:, :2].values.tolist() == [
        list(pair) for pair in enumerate(baseline.customer_id)
    ]
    assert list(exported.expected_purc_3_month) == pytest.approx(
        list(baseline.weeks_12), rel=1e-3
    )
    assert list(exported.clv) != pytest.approx(list(baseline.clv), rel=1e-2)


def test_predictions_are_empty_without_repeat_customers(spark):
    lines_df = ledger(spark, [line("1", 1, "2021-01-01")])
    predictions_df = fit_and_predict_value(lines_df)
    assert predictions_df.isEmpty()
    assert predictions_df.dtypes[-2:] == [("clv", "double"), ("segment", "string")]
    assert bootstrap_intervals(predictions_df).isEmpty()
    assert value_all_buyers(lines_df).isEmpty()


def test_backtest(spark, odd_tables, purchases):
    expected = backtest(purchases, 0.001).itertuples()
    assert_same_rows(
        collect_sorted_rows(fits.holdout_backtest(spark, odd_tables)),
        expected,
        tolerance=1e-3,
    )


def test_backtest_errors_by_frequency(spark, odd_tables, purchases):
    groups = backtest(purchases, 0.001).groupby("frequency")
    expected = [
        (frequency, len(group), *compute_backtest_metrics(group))
        for frequency, group in groups
    ]
    assert_same_rows(
        collect_sorted_rows(fits.holdout_errors_by_frequency(spark, odd_tables)),
        expected,
        tolerance=1e-3,
    )


@pytest.mark.parametrize(
    ("scale", "share_of_variance"), [("sf0.01", 1.0), ("sf0.1", 0.7)]
)
def test_holdout_forecasts_outperform_mean_baseline(
    spark, data_folder, scale, share_of_variance
):
    results = fits.holdout_backtest(spark, str(data_folder / scale)).toPandas()
    mse = np.mean((results.predicted_count - results.actual_count) ** 2)
    assert mse < share_of_variance * results.actual_count.var()


def test_repeat_frequency_backtest_includes_one_time_buyers(
    spark, odd_tables, purchases
):
    backtest_df = validation.run_backtest(
        invoice_lines(spark, odd_tables), HOLDOUT_START, frequency="repeat"
    )
    repeat_counts = summarize_purchase_history(purchases, HOLDOUT_START).frequency - 1
    assert collect_sorted_rows(backtest_df, "customer_id", "frequency") == list(
        repeat_counts.items()
    )


def test_backtest_of_all_buyers(spark, odd_tables, purchases):
    expected = backtest(purchases, 0.001, all_buyers=True).itertuples()
    assert_same_rows(
        collect_sorted_rows(fits.holdout_backtest_all_buyers(spark, odd_tables)),
        expected,
        tolerance=1e-3,
    )


def test_penalty_search(spark, odd_tables, purchases):
    expected = [
        (penalty, *compute_backtest_metrics(backtest(purchases, penalty)))
        for penalty in (0.0001, 0.001, 0.01, 0.1)
    ]
    best = min(expected, key=lambda row: row[3])
    actual = collect_sorted_rows(fits.penalty_search(spark, odd_tables))
    assert_same_rows(actual, [(*row, row is best) for row in expected], tolerance=1e-3)


def test_resampling_weights_are_poisson_and_independent_of_partitioning(spark):
    customers_df = spark.range(2_000).toDF("customer_id")
    resampled_df = resample(customers_df, 10, seed=1)
    assert collect_sorted_rows(resampled_df) == collect_sorted_rows(
        resample(customers_df.repartition(3), 10, seed=1)
    )
    shares = dict(
        collect_sorted_rows(
            resampled_df.where("model > 0").groupBy("weight").agg(F.count("*") / 20_000)
        )
    )
    assert [shares[1], shares[2], shares[3]] == pytest.approx(
        [0.368, 0.184, 0.061], abs=0.01
    )


def test_bootstrap_matches_refitting_each_resample(spark, summary):
    customers_df = spark.createDataFrame(summary)
    estimates = []
    for _, weighted_sample in (
        resample(customers_df, 4, seed=0).toPandas().groupby("model")
    ):
        sample = weighted_sample.loc[
            weighted_sample.index.repeat(weighted_sample.weight)
        ].reset_index(drop=True)
        total_clv = brute_force.fitted_predictions(sample).clv.mean() * len(summary)
        estimates.append(
            [
                *brute_force.fit_reference_purchase_model(sample)[:4],
                *brute_force.fit_reference_spend_model(sample)[:3],
                total_clv,
            ]
        )
    point_estimate, *replicates = estimates
    names = [*PurchaseModel.names(), *SpendModel.names(), "total_clv"]
    replicate_stats = (
        np.std(replicates, axis=0, ddof=1),
        np.min(replicates, axis=0),
        np.max(replicates, axis=0),
    )
    expected = zip(
        names, point_estimate, *replicate_stats, [4] * len(names), strict=True
    )
    assert_same_rows(
        collect_sorted_rows(bootstrap_intervals(customers_df, replicates=4)),
        expected,
        tolerance=1e-2,
    )


def test_bootstrap_raises_when_replicate_has_no_minimizer(spark):
    # Only one customer has churned, so resamples that exclude them have no minimizer.
    rows = [
        (n, *history, 10.0 + n % 7)
        for n, history in enumerate([*ALWAYS_ACTIVE_BUYERS, (20.0, 4.0, 40.0)])
    ]
    customers_df = create_literal_table(
        spark, rows, f"customer_id bigint, {HISTORY_SCHEMA}, monetary double"
    )
    with pytest.raises(ConvergenceError, match="levels off"):
        bootstrap_intervals(customers_df, replicates=10)
    assert (
        bootstrap_intervals(customers_df, replicates=10, accept_limit=True)
        .first()
        .replicate_count
        == 10
    )


def test_bootstrap_intervals_contain_point_estimates(spark, sample_tables):
    intervals = fits.clv_bootstrap_intervals(spark, sample_tables).toPandas()
    assert len(intervals) == 8
    assert intervals.eval("lower < estimate < upper and replicate_count == 100").all()
    assert intervals.eval("(upper - lower) / std_error").between(3, 5).all()


def test_fit_is_independent_of_time_unit(spark, summary):
    days_df = spark.createDataFrame(
        summary.assign(recency=summary.recency * 7, tenure=summary.tenure * 7)
    )
    r, alpha, a, b, _ = brute_force.fit_reference_purchase_model(summary)
    assert astuple(fit_purchase_model(days_df).model) == pytest.approx(
        (r, alpha * 7, a, b), rel=1e-4
    )
