"""Formatting expressions for the monthly delay report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_minutes(mean: Column | str) -> Column:
    """Round a mean delay up to whole minutes: 10.5 becomes 11 and -2.5 becomes -2."""
    return F.ceil(mean).cast("int")


def format_report_line(carrier: Column | str, monthly_delays: Column | str) -> Column:
    """Format a carrier's monthly delays as ``QZ, (1, 11), (2, 4), ...``."""
    formatted_months = F.transform(
        monthly_delays,
        lambda month: F.format_string("(%d, %d)", month.flight_month, month.avg_delay),
    )
    return F.concat_ws(", ", carrier, formatted_months)
