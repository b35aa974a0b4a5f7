"""Delays by airline and month. After the first aggregation, each group has at most twelve rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.functions.flights import has_calendar_month, is_flown
from wingbeat.functions.report import format_report_line, whole_minutes

REPORT_YEAR = 2008
CARRIER_YEAR_KEYS = ("carrier", "flight_year")

NullDelayPolicy = Literal["skip", "zero"]


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a filter that supports pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def filter_operated_flights(flights: DataFrame, year: int | None = None) -> DataFrame:
    """Keep non-cancelled flights with a carrier and a valid month, limited to ``year`` if given."""
    operated = drop_null_rows(flights, "carrier").filter(
        is_flown() & has_calendar_month()
    )
    return operated if year is None else operated.filter(f"flight_year = {year:d}")


def compute_monthly_average(
    flights: DataFrame,
    blanks: NullDelayPolicy = "skip",
    by: Sequence[str] = ("carrier",),
) -> DataFrame:
    """Compute ``n_flights`` and the mean arrival delay, rounded up, per ``by`` group and month.

    ``blanks`` sets whether null delays are excluded (``skip``) or treated as on time (``zero``).
    """
    if blanks == "skip":
        flights = drop_null_rows(flights, "arr_delay")
    elif blanks != "zero":
        raise ValueError(f"blanks must be 'skip' or 'zero', not {blanks!r}")
    return flights.groupBy(*by, "flight_month").agg(
        F.expr("count(*) AS n_flights"),
        whole_minutes(F.expr("avg(coalesce(arr_delay, 0))")).alias("avg_delay"),
    )


def _collect_monthly_values(
    monthly: DataFrame,
    by: Sequence[str],
    value_cols: Sequence[str],
    zero: Sequence[str],
) -> DataFrame:
    """Collect ``value_cols`` for months 1 to 12 into one ``series`` array per ``by`` group."""
    month_map_expr = f"map_from_entries(collect_list((flight_month, struct({', '.join(value_cols)}))))"
    fields_expr = ", ".join(
        f"coalesce(months[month].{name}, {0 if name in zero else 'NULL'}) AS {name}"
        for name in value_cols
    )
    series_expr = f"transform(sequence(1, 12), month -> struct(month AS flight_month, {fields_expr}))"
    aggregated = monthly.groupBy(*by).agg(F.expr(f"{month_map_expr} AS months"))
    return aggregated.selectExpr(*by, f"{series_expr} AS series")


def fill_missing_months(
    monthly: DataFrame, by: Sequence[str] = ("carrier",), zero: Sequence[str] = ()
) -> DataFrame:
    """Add missing months to each ``by`` group, with 0 in ``zero`` columns and null elsewhere."""
    value_cols = [name for name in monthly.columns if name not in (*by, "flight_month")]
    return _collect_monthly_values(monthly, by, value_cols, zero).selectExpr(
        *by, "inline(series)"
    )


def build_monthly_series(
    monthly: DataFrame, by: Sequence[str] = ("carrier",)
) -> DataFrame:
    """Collect monthly averages into ``series``: twelve ordered entries, 0 for missing months."""
    return _collect_monthly_values(monthly, by, ["avg_delay"], zero=["avg_delay"])


def format_report_lines(monthly: DataFrame) -> DataFrame:
    """Format a year's monthly averages as one ``report_line`` per airline."""
    line = format_report_line("carrier", "series").alias("report_line")
    return build_monthly_series(monthly).select("carrier", line)


def compute_monthly_delay_pattern(
    flights: DataFrame, year: int = REPORT_YEAR, blanks: NullDelayPolicy = "skip"
) -> DataFrame:
    """Compute monthly flight counts and mean delays for each airline that flew in ``year``.

    Each airline gets twelve rows, with missing months filled with 0.
    """
    monthly = compute_monthly_average(filter_operated_flights(flights, year), blanks)
    return fill_missing_months(monthly, zero=["n_flights", "avg_delay"])
