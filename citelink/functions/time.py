"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_month_start(ts: Column, session_tz: str) -> Column:
    """First instant (00:00 UTC on day 1) of the UTC calendar month of ts."""
    wall = F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.make_timestamp(F.year(wall), F.month(wall), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
