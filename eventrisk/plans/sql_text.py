"""Shared pieces of the SQL statements that state, in plain SQL over the input
tables, what several jobs return. The jobs' test suites run these statements in
an independent engine and compare results."""

from __future__ import annotations

from eventrisk.sources.schemas import MEASURES

# The last-loaded version of each reading, as a common table expression.
CURRENT_WEATHER_CTE = (
    "current_weather AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM weather_obs) WHERE rn = 1)")

# The newest registry row: greatest created_at (NULL first), ties to the greater id.
NEWEST_MODEL_SUBQUERY = "(SELECT * FROM fire_models ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 1)"


def measure_of(term: str, row: str) -> str:
    """SQL for the row's value of the measure a term names (NULL for other names)."""
    whens = " ".join(f"WHEN '{m}' THEN {row}.{m}" for m in MEASURES)
    return f"(CASE {term}.feature {whens} ELSE NULL END)"


def eta_of(model: str, row: str) -> str:
    """SQL for a model's linear predictor on a row; NULL when a used measure is NULL."""
    parts = f"list_transform({model}.terms, lambda t: t.coefficient * ({measure_of('t', row)} - t.mean) / t.sd)"
    return (f"({model}.intercept + CASE WHEN len(list_filter({parts}, lambda v: v IS NULL)) > 0 THEN NULL "
            f"ELSE coalesce(list_sum({parts}), 0) END)")


def probability_of(model: str, row: str) -> str:
    return f"(1 / (1 + exp(-{eta_of(model, row)})))"
