"""Reference SQL texts kept beside the report code.

Each ``.sql`` file in this folder states what one report returns in plain SQL
over the raw feed tables (DuckDB dialect). The test suite runs them with
DuckDB as an independent check of the Spark plans.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


@cache
def sql_text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def over_sessions(body: str) -> str:
    """Prefix ``body`` with the session-fact CTEs. ``body`` is either a final
    SELECT or further CTEs starting with a comma."""
    return sql_text("session_fact").rstrip() + "\n" + body


def parse_ts_sql(column: str) -> str:
    """DuckDB expression parsing feed time text in its three accepted shapes."""
    return (f"coalesce(try_strptime({column}, '%Y-%m-%d %H:%M:%S'), "
            f"try_strptime({column}, '%Y-%m-%dT%H:%M:%S'), "
            f"try_strptime({column}, '%Y-%m-%dT%H:%M:%S.%gZ'))")


# Punctuality flag of a session row (see punctuality.with_t15), in SQL.
T15_SQL = ("CASE WHEN booked_ts >= reach_ts + INTERVAL 15 MINUTE THEN 1 "
           "WHEN booked_ts < reach_ts THEN 2 ELSE 0 END")

# Daily KPI flag (see columns.t30_flag), in SQL.
T30_SQL = ("CASE WHEN booked_ts < reach_ts THEN 2 WHEN booked_ts >= reach_ts + INTERVAL 30 MINUTE THEN 3 "
           "WHEN booked_ts >= reach_ts + INTERVAL 15 MINUTE THEN 1 ELSE 0 END")
