"""Column expressions shared by every report.

Everything here returns a ``Column`` built from native Spark SQL functions, so
the work stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.config import FleetConfig

# Local wall-clock texts accepted by the feeds: 'yyyy-MM-dd HH:mm:ss',
# 'yyyy-MM-ddTHH:mm:ss' and 'yyyy-MM-ddTHH:mm:ss.SSSZ' (the trailing Z is
# ignored and the clock is kept as written).
LOCAL_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{3}Z)?)$"

# Plain decimal number text: optional sign, digits with an optional fraction,
# optional exponent; surrounding spaces allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_ts(c: Column | str) -> Column:
    """Parse feed time text to TIMESTAMP_NTZ; anything else (bad shape,
    31 June, month 13, hour 25, 'TBD', empty) becomes NULL.

    The cast to TIMESTAMP_NTZ never consults the session time zone, so a
    wall-clock time inside a daylight-saving gap is kept as written.
    """
    c = col(c)
    return F.when(
        c.rlike(LOCAL_TS_PATTERN),
        F.regexp_replace(c, "Z$", "").try_cast("timestamp_ntz"),
    )


def to_number(c: Column | str) -> Column:
    """Text read as a double; non-numbers, empty text and NULL give NULL."""
    c = col(c)
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def round_half_even(c: Column | str, places: int) -> Column:
    """Round half to even at ``places`` decimals by scaling, as numpy does
    (2.5 -> 2.0, 2.675 -> 2.68, 1.115 -> 1.12). Spark's ``round`` is half-up."""
    c = col(c)
    if places == 0:
        return F.rint(c)
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def pct(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """100 * part / whole rounded half to even; NULL when whole is 0 or NULL."""
    return round_half_even(F.try_divide(col(part) * F.lit(100.0), col(whole)), places)


def kwh(c: Column | str) -> Column:
    """Delivered energy: absolute value of the text read as a number."""
    return F.abs(to_number(c))


def soc_repair(c: Column | str) -> Column:
    """State of charge from text. A reading above 100 is a typing slip: keep
    the integer formed by the first two characters of its plain decimal text
    (855 -> 85, 1000 -> 10, 105.5 -> 10); 100 and below stay as they are."""
    v = to_number(c)
    plain = v.try_cast("decimal(38,8)").cast("string")
    return F.when(v > 100, F.substring(plain, 1, 2).cast("double")).otherwise(v)


def normalise_plate(c: Column | str, cfg: FleetConfig) -> Column:
    """Upper-case the plate, apply the configured literal text corrections
    and remove one trailing suffix ('_R'). The plate fix table is applied by
    the caller as a join."""
    plate = F.upper(col(c))
    for wrong, right in cfg.plate_text_fixes:
        plate = F.replace(plate, F.lit(wrong), F.lit(right))
    return F.regexp_replace(plate, re.escape(cfg.plate_suffix) + "$", "")


def city_of_state(c: Column | str, cfg: FleetConfig) -> Column:
    """Customer state -> city zone by exact text; other states give NULL."""
    c = col(c)
    expr = None
    for state, city in cfg.state_to_city:
        expr = F.when(c == state, F.lit(city)) if expr is None else expr.when(c == state, F.lit(city))
    return expr


def reach_ts(charge_start: Column | str, cfg: FleetConfig) -> Column:
    """Van arrival: charge start (UTC clock) shifted to local wall clock."""
    return parse_local_ts(charge_start) + F.expr(f"INTERVAL '{cfg.reach_offset_minutes}' MINUTE")


def t15_flag(booked: Column | str, reached: Column | str, cfg: FleetConfig) -> Column:
    """Punctuality flag: 1 = reached at least 15 minutes before the booked
    time, 2 = late (gap below zero), 0 otherwise, including unknown times."""
    b, r = col(booked), col(reached)
    early = F.expr(f"INTERVAL '{cfg.early_minutes}' MINUTE")
    return (
        F.when(b >= r + early, F.lit(1))
        .when(b < r, F.lit(2))
        .otherwise(F.lit(0))
    )


def t30_flag(booked: Column | str, reached: Column | str, cfg: FleetConfig) -> Column:
    """Daily KPI flag: 2 = late, 3 = at least 30 minutes early, 1 = at least
    15 minutes early, 0 = the rest (on time or unknown)."""
    b, r = col(booked), col(reached)
    early = F.expr(f"INTERVAL '{cfg.early_minutes}' MINUTE")
    very_early = F.expr(f"INTERVAL '{cfg.very_early_minutes}' MINUTE")
    return (
        F.when(b < r, F.lit(2))
        .when(b >= r + very_early, F.lit(3))
        .when(b >= r + early, F.lit(1))
        .otherwise(F.lit(0))
    )


def is_daytime(ts: Column | str, cfg: FleetConfig) -> Column:
    """True when the hour lies in the day band (08:00-19:59 by default);
    NULL hours count as night."""
    h = F.hour(col(ts))
    return F.coalesce((h >= cfg.day_start_hour) & (h < cfg.night_start_hour), F.lit(False))


def operational_day(ts: Column | str, day_start_hour: int) -> Column:
    """Date of an operational day that starts at ``day_start_hour``."""
    return F.to_date(col(ts) - F.expr(f"INTERVAL '{day_start_hour}' HOUR"))


def station_type(station: Column | str, cfg: FleetConfig) -> Column:
    return F.when(col(station).startswith(cfg.wall_unit_prefix), F.lit("Wall Unit")).otherwise(F.lit("CPO"))


def dow(d: Column | str) -> Column:
    """ISO day of week: 1 = Monday .. 7 = Sunday."""
    return F.weekday(col(d)) + 1


def day_name(d: Column | str) -> Column:
    return F.date_format(col(d), "EEEE")


def month_name(d: Column | str) -> Column:
    return F.date_format(col(d), "MMMM")


def iso_year(d: Column | str) -> Column:
    """ISO-8601 week-numbering year: the year of the week's Thursday."""
    d = col(d)
    return F.year(F.date_add(d, F.lit(3) - F.weekday(d)))


def iso_week(d: Column | str) -> Column:
    return F.weekofyear(col(d))


def sub_type(c: Column | str) -> Column:
    """Subscription type: plan name with every '-' removed."""
    return F.replace(col(c), F.lit("-"), F.lit(""))


def hours_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(3.6e9)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(6e7)


EARTH_KM = 6371.0


def great_circle_km(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Distance on a sphere between places in degrees. The haversine form keeps its
    accuracy for places a metre apart. NULL when a coordinate is."""
    half_lat, half_lon = F.sin(F.radians(to_lat - lat) / 2), F.sin(F.radians(to_lon - lon) / 2)
    part = half_lat * half_lat + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * half_lon * half_lon
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(part > 1, 1.0).otherwise(part)))
