"""Defaults and helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legajo.functions.dates import strict_timestamp_violation
from legajo.operators.dimensions import broadcast_if_small

# The day a run is made for when the caller names none; the period is the month before it.
DEFAULT_AS_OF = dt.date(2026, 1, 15)
# Load time stamped on recorded outcomes when the caller names none.
DEFAULT_LOADED_AT = dt.datetime(2026, 1, 15, 12, 0, 0)
# Clients are few (dozens); past this the failed-client list is joined by shuffle.
CLIENT_BROADCAST_ROWS = 100_000


def failed_clients(report: DataFrame, ts_column: str = "flog") -> DataFrame:
    """Clients holding at least one non-null timestamp that breaks the strict layout.

    A grouped aggregate with map-side partial aggregation, so even a client holding a
    third of all rows costs one small row per task in the shuffle.  The result is
    size-checked and broadcast for the anti-joins that drop those clients' rows.
    """
    bad = (report.filter(strict_timestamp_violation(F.col(ts_column)))
           .select("client").distinct())
    return broadcast_if_small(bad, CLIENT_BROADCAST_ROWS)


def client_states(report: DataFrame, ts_column: str = "flog") -> DataFrame:
    """Every client of a report with ``failed``, true for those of ``failed_clients``, from one pass."""
    states = report.groupBy("client").agg(F.bool_or(strict_timestamp_violation(F.col(ts_column))).alias("failed"))
    return broadcast_if_small(states, CLIENT_BROADCAST_ROWS)


def drop_failed_clients(rows: DataFrame, failed: DataFrame) -> DataFrame:
    return rows.join(failed, "client", "left_anti")
