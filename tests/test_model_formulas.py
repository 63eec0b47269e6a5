"""Check likelihoods and forecasts against the published formulas."""

import math
from dataclasses import astuple

import numpy as np
import pytest

from tests import brute_force
from tests.support import collect_sorted_rows
from tillmark.models import likelihoods
from tillmark.models.scoring import PurchaseModel, SpendModel
from tillmark.models.value import lifetime_value
from tillmark.sources.tables import create_literal_table

CUSTOMERS = [
    (0, 0.0, 0.0),
    (0, 0.0, 30.0),
    (1, 2.0, 9.0),
    (2, 0.0, 0.0),
    (7, 50.0, 90.0),
    (900, 100.0, 100.1),
]


def score(spark, customers, *columns):
    rows = [
        (customer_id, *customer, 50.0) for customer_id, customer in enumerate(customers)
    ]
    df = create_literal_table(
        spark,
        rows,
        "id int, frequency bigint, recency double, tenure double, monetary double",
    )
    aliased_columns = [column.alias(f"result_{n}") for n, column in enumerate(columns)]
    return np.array(
        collect_sorted_rows(df.select("id", *aliased_columns)), dtype=float
    )[:, 1:]


def test_log_gamma_from_tiny_to_huge_arguments():
    z = np.logspace(-12, 10, 200)
    assert likelihoods.log_gamma(z)[0] == pytest.approx(
        brute_force.log_gamma(z), rel=1e-13, abs=1e-12
    )
    assert likelihoods.log_gamma(np.ones(1))[1:, 0] == pytest.approx(
        [-np.euler_gamma, math.pi**2 / 6], abs=1e-12
    )


@pytest.mark.parametrize(
    ("terms", "printed", "at", "data"),
    [
        (
            likelihoods.purchase_terms,
            brute_force.purchase_log_likelihood,
            [1.9, 8.2, 0.8, 4.5],
            CUSTOMERS,
        ),
        (
            likelihoods.spend_terms,
            brute_force.spend_log_likelihood,
            [3.9, 0.5, 3.6],
            [(1, 0.2), (40, 700.0)],
        ),
    ],
)
def test_derivatives_match_finite_differences(terms, printed, at, data):
    at, data, step = np.array(at), np.array(data, dtype=float).T, 1e-5

    def evaluate(point):
        return np.array(np.broadcast_arrays(*terms(point[:, None], *data)))

    num_params, analytic = len(at), evaluate(at)
    finite_diffs = [
        (evaluate(at + shift) - evaluate(at - shift)) / (2 * step)
        for shift in step * np.eye(num_params)
    ]
    hessian_entries = [
        finite_diffs[i][1 + j] for i in range(num_params) for j in range(i, num_params)
    ]
    assert analytic[0] == pytest.approx(printed(at, *data), abs=1e-10)
    assert analytic[1:] == pytest.approx(
        np.array([diff[0] for diff in finite_diffs] + hessian_entries), abs=1e-6
    )


def test_expected_purchases_match_published_example(spark):
    model = PurchaseModel(r=0.243, alpha=4.414, a=0.793, b=2.426)
    assert score(
        spark, [(2, 30.43, 38.86)], model.expected_purchases(39)
    ).item() == pytest.approx(1.226, abs=5e-4)


@pytest.mark.parametrize(
    "model",
    [
        PurchaseModel(1.9, 8.2, 1.0, 4.5),
        PurchaseModel(1.9, 8.2, 1 + 1e-12, 4.5),
        PurchaseModel(0.3, 0.6, 0.4, 0.6),
        PurchaseModel(9.0, 200.0, 25.0, 300.0),
        PurchaseModel(12.0, 30.0, 1e-13, 1e-4),
        PurchaseModel(400.0, 150.0, 0.7, 3.0),
    ],
    ids=[
        "a is 1",
        "a is nearly 1",
        "a + b is 1",
        "large a",
        "nobody leaves",
        "everyone buys alike",
    ],
)
def test_forecasts_are_accurate_where_closed_form_is_numerically_unstable(spark, model):
    horizons = [0.01, 1, 12, 52]
    expected = [
        [brute_force.forecast_purchases(astuple(model), h, *customer) for h in horizons]
        for customer in CUSTOMERS
    ]
    assert score(spark, CUSTOMERS, *model.forecasts(horizons)) == pytest.approx(
        np.array(expected), rel=1e-8
    )


def test_forecasts_are_finite_and_monotonic_for_extreme_frequencies(spark):
    model = PurchaseModel(1.9, 8.2, 0.8, 4.5)
    frequent_buyers = [(10**9, 100.0, 100.0), (10**9, 1.0, 100.0)]
    active, churned = score(
        spark, frequent_buyers, model.probability_alive(), *model.forecasts([0, 1, 4])
    )
    assert active == pytest.approx([1, 0, 1e9 / 108.2, 4e9 / 108.2], rel=0.02)
    assert list(churned) == [0, 0, 0, 0]


def test_forecast_is_null_for_null_input(spark):
    forecast = PurchaseModel(1.9, 8.2, 0.8, 4.5).expected_purchases(4)
    assert score(spark, [(None, 1.0, 2.0), (2, 1.0, None)], forecast.isNull()).all()


def test_count_probabilities_sum_to_one_and_mean_matches_forecast(spark):
    model = PurchaseModel(1.9, 8.2, 0.8, 4.5)
    probabilities = score(
        spark, [(0, 0.0, 1.0)], *map(model.count_probability, range(12))
    )[0]
    assert probabilities.sum() == pytest.approx(1)
    assert probabilities @ np.arange(12) == pytest.approx(
        brute_force.forecast_purchases(astuple(model), 1, 0, 0, 0)
    )


def test_expected_spend_is_null_when_mean_is_undefined(spark):
    spends = score(
        spark,
        [(1, 0.0, 0.0), (3, 0.0, 0.0)],
        SpendModel(0.4, 0.3, 2.0).expected_spend(),
    ).ravel()
    assert spends == pytest.approx([math.nan, 0.4 * 152 / 0.5], nan_ok=True)


def test_lifetime_value_applies_time_unit_and_discount_rate(spark):
    purchase_model = PurchaseModel(1.9, 57.4, 0.8, 4.5)
    spend_model = SpendModel(1.0, 1.0, 50.0)
    clv_columns = [
        lifetime_value(purchase_model, spend_model, 2, unit="day", discount_rate=rate)
        for rate in (0, 1)
    ]
    forecast_30d, forecast_60d = (
        brute_force.forecast_purchases(astuple(purchase_model), days, 2, 70, 100)
        for days in (30, 60)
    )
    expected = [
        75 * forecast_60d,
        75 * (forecast_30d / 2 + (forecast_60d - forecast_30d) / 4),
    ]
    assert score(spark, [(2, 70.0, 100.0)], *clv_columns)[0] == pytest.approx(expected)


@pytest.mark.parametrize("bad", [0, -1, math.nan, math.inf])
def test_parameters_must_be_positive_and_finite(bad):
    with pytest.raises(ValueError, match="positive and finite"):
        SpendModel(1, bad, 1)
