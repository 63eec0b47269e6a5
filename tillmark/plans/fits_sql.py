"""DuckDB SQL equivalents of the ``fits`` queries that have a closed form."""

from tillmark.plans.predictions_sql import MODEL_INPUT


def _loglik_summary_sql(log_likelihood: str) -> str:
    return f"""
        SELECT count(*) AS customer_count, sum(own) AS total_loglik, avg(own) AS mean_loglik
        FROM (SELECT {log_likelihood} AS own FROM ({MODEL_INPUT}))"""


BGNBD_LOGLIK = _loglik_summary_sql(
    """
    lgamma(r + x) - lgamma(r) + r * ln(alpha) + lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
    - (r + x) * ln(alpha + tenure) + greatest(log_odds, 0) + ln(1 + exp(-abs(log_odds)))"""
)

GAMMA_GAMMA_LOGLIK = _loglik_summary_sql("""
    lgamma(p * x + q) - lgamma(p * x) - lgamma(q) + q * ln(v) + (p * x - 1) * ln(monetary) + p * x * ln(x)
    - (p * x + q) * ln(x * monetary + v)""")


def _beta_sql(a: str, b: str) -> str:
    return f"(gamma({a}) * gamma({b}) / gamma({a} + {b}))"


def _negative_binomial_sql(j: int) -> str:
    w = "(tenure / (alpha + tenure))"
    return f"(gamma(r + {j}) / (gamma(r) * gamma({j + 1})) * pow(1 - {w}, r) * pow({w}, {j}))"


def _purchase_probability_sql(n: int) -> str:
    numerator = f"{_beta_sql('a', f'b + {n}')} * {_negative_binomial_sql(n)}"
    if n:
        numerator += f" + {_beta_sql('a + 1', f'b + {n - 1}')} * (1 - {' - '.join(map(_negative_binomial_sql, range(n)))})"
    return f"({numerator}) / {_beta_sql('a', 'b')}"


FREQUENCY_CALIBRATION = f"""
    SELECT unnest(range(7))::INTEGER AS purchase_count,
           unnest([{", ".join(f"count(*) FILTER (x = {n})" for n in range(7))}]) AS observed_customers,
           unnest([{", ".join(f"coalesce(sum({_purchase_probability_sql(n)}), 0)" for n in range(7))}]) AS modelled_customers
    FROM ({MODEL_INPUT})"""

SPEND_INDEPENDENCE = f"""
    SELECT count(*) AS customer_count, nullif(corr(x, monetary), 'NaN') AS correlation,
           nullif(corr(ln(x), ln(monetary)), 'NaN') AS log_correlation
    FROM ({MODEL_INPUT})"""
