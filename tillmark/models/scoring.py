"""BG/NBD and Gamma-Gamma models, with predictions expressed as Spark columns.

The expressions read the ``frequency``, ``recency``, ``tenure`` and ``monetary`` columns of a lifetime
summary, row by row, so scoring needs no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, fields
from typing import Self

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillmark.functions.columns import quoted
from tillmark.models.series import forecast_purchases_if_active

# A numeric literal, or the name of a column holding per-row parameter values.
Parameter = float | str


@dataclass(frozen=True)
class Model:
    """Base class for models with positive, finite parameters."""

    def __post_init__(self) -> None:
        if not all(
            isinstance(value, str) or 0 < value < math.inf for value in astuple(self)
        ):
            raise ValueError(f"model parameters must be positive and finite: {self}")

    @classmethod
    def names(cls) -> list[str]:
        """Return the parameter names in declaration order."""
        return [field.name for field in fields(cls)]

    @classmethod
    def schema(cls) -> str:
        """Return a DDL schema with one double column per parameter."""
        return ", ".join(f"{name} double" for name in cls.names())

    @classmethod
    def from_columns(cls) -> Self:
        """Create a model that reads each parameter from the column of the same name."""
        return cls(*cls.names())

    def _as_sql(self) -> list[str]:
        return [_sql(value) for value in astuple(self)]


@dataclass(frozen=True)
class PurchaseModel(Model):
    """BG/NBD model: purchase rate ~ Gamma(r, alpha), dropout probability after a purchase ~ Beta(a, b)."""

    r: Parameter
    alpha: Parameter
    a: Parameter
    b: Parameter

    def probability_alive(self) -> Column:
        """Return the probability that the customer is still active."""
        r, alpha, a, b = self._as_sql()
        inactivity_term = (
            f"({r} + frequency) * log1p((tenure - recency) / ({alpha} + recency))"
        )
        return F.expr(
            f"if(frequency = 0, 1D, 1 / (1 + exp(ln({a} / ({b} + (frequency - 1))) + {inactivity_term})))"
        )

    def expected_purchases(self, horizon: float) -> Column:
        """Return the expected purchase count within ``horizon``, given in the same unit as recency and tenure."""
        return self.forecasts([horizon])[0]

    def forecasts(
        self, horizons: Sequence[float], discount_rate: float = 0.0
    ) -> list[Column]:
        """Return ``expected_purchases`` for each horizon. Columns selected together share one UDF evaluation.

        With a ``discount_rate``, the horizons are the ends of consecutive periods, and purchases in the
        n-th period are discounted by n periods.
        """
        if not all(0 <= horizon < math.inf for horizon in horizons):
            raise ValueError("a forecast horizon must be finite and not negative")

        @F.arrow_udf(ArrayType(DoubleType()))
        def forecast_if_active(*columns: pa.Array) -> pa.Array:
            return forecast_purchases_if_active(horizons, discount_rate, *columns)

        expected = forecast_if_active(
            "frequency", "tenure", *map(F.expr, self._as_sql())
        )
        p_alive = self.probability_alive()
        return [expected[index] * p_alive for index in range(len(horizons))]

    def count_probability(self, purchases: int) -> Column:
        """Return the probability that a new customer makes exactly this many purchases within the row's tenure."""
        r, alpha, a, b = self._as_sql()
        tenure_ratio = f"(tenure / ({alpha} + tenure))"

        def build_nbd_pmf_sql(count: int) -> str:
            coefficient = " * ".join(
                ["1D", *(f"({r} + {j}) / {j + 1}" for j in range(count))]
            )
            return f"({coefficient}) * pow({tenure_ratio}, {count}) * pow(1 - {tenure_ratio}, {r})"

        def build_survival_sql(count: int) -> str:
            return " * ".join(
                ["1D", *(f"({b} + {j}) / ({a} + {b} + {j})" for j in range(count))]
            )

        probability_sql = (
            f"({build_survival_sql(purchases)}) * {build_nbd_pmf_sql(purchases)}"
        )
        if purchases:
            dropout_sql = f"{build_survival_sql(purchases - 1)} * {a} / ({a} + {b} + {purchases - 1})"
            probability_sql += f" + ({dropout_sql}) * (1 - {' - '.join(map(build_nbd_pmf_sql, range(purchases)))})"
        return F.expr(probability_sql)


@dataclass(frozen=True)
class SpendModel(Model):
    """Gamma-Gamma model: purchase value ~ Gamma(p, s), with a per-customer s ~ Gamma(q, v)."""

    p: Parameter
    q: Parameter
    v: Parameter

    def expected_spend(self, invoices: str = "frequency") -> Column:
        """Return the expected spend per purchase, or null if there are too few purchases for a finite mean.

        ``invoices`` is a SQL expression for the number of invoices that ``monetary`` is averaged over.
        """
        p, q, v = self._as_sql()
        denominator = f"({p} * ({invoices}) + {q} - 1)"
        return F.expr(
            f"if({denominator} > 0, {p} * ({v} + ({invoices}) * monetary) / {denominator}, NULL)"
        )


def _sql(value: Parameter) -> str:
    return quoted(value) if isinstance(value, str) else f"{float(value)!r}D"
