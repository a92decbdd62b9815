"""Where vans should wait, how far they drive, and which van should serve whom."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.functions.columns import EARTH_KM, great_circle_km
from fleetlens.plans.km import KM_LONG_SQL
from fleetlens.plans.sqltext import over_sessions

Points = dict[str, list[tuple[float, float]]]


def _unit(lat: float, lon: float) -> tuple[float, float, float]:
    """A place as a point on a sphere of radius 1: straight lines between such points are in
    the same order as distances along the sphere."""
    lat, lon = math.radians(lat), math.radians(lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def _nearest(places: DataFrame, points: Points) -> DataFrame:
    """Places with the number ``i`` of their city's nearest point, the smaller of equally near
    ones. The few points are a constant of the plan, not a table to join."""
    numbered = {city: [{"i": i, **dict(zip("xyz", _unit(*p)))} for i, p in enumerate(of_city, 1)] for city, of_city in points.items()}
    known = F.from_json(F.lit(json.dumps(numbered)), "map<string,array<struct<i:int,x:double,y:double,z:double>>>")

    def apart(p: Column) -> Column:
        dx, dy, dz = (F.col(c) - p[c] for c in "xyz")
        return F.struct(dx * dx + dy * dy + dz * dz, p["i"].alias("i"))

    return places.withColumn("i", F.array_min(F.transform(known[F.col("city")], apart))["i"])


def standby_points(places: DataFrame, k: int = 5, rounds: int = 20) -> DataFrame:
    """``k`` waiting points for each city: its sessions are divided among them by distance, and
    each point moves to the middle of its sessions, ``rounds`` times over.

    ``places`` (see ``session_places``) counts the sessions at each place; it is read once a round,
    so it should be a stored table. Between rounds only the points travel.
    Points start evenly spread from the south to the north end of the city. A point that is
    nearest to no session stays. Rows: city, point_no, lat, lon, sessions, mean_km.
    """
    start = places.groupBy("city").agg((F.sum(F.col("lon") * F.col("n")) / F.sum("n")).alias("lon"), F.min("lat").alias("low"), F.max("lat").alias("high"))
    points: Points = {r["city"]: [(r["low"] + (i - 0.5) / k * (r["high"] - r["low"]), r["lon"]) for i in range(1, k + 1)] for r in start.collect()}
    for _ in range(rounds):
        middle = [(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in ("lat", "lon")]
        for r in _nearest(places, points).groupBy("city", "i").agg(*middle).collect():
            points[r["city"]][r["i"] - 1] = (r["lat"], r["lon"])
    table = places.sparkSession.createDataFrame([(city, i, *p) for city, of_city in points.items() for i, p in enumerate(of_city, 1)],
                                                "of_city string, point_no int, to_lat double, to_lon double")
    near = _nearest(places, points).join(F.broadcast(table), (F.col("city") == F.col("of_city")) & (F.col("i") == F.col("point_no")), "right")  # a few points a city
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
    return near.groupBy(F.col("of_city").alias("city"), "point_no", F.col("to_lat").alias("lat"), F.col("to_lon").alias("lon")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("sessions"), (F.sum(km * F.col("n")) / F.sum("n")).alias("mean_km"))


def session_places(sessions: DataFrame) -> DataFrame:
    """Sessions at each known place of a city, with the place on a sphere of radius 1."""
    lat, lon = F.radians("lat"), F.radians("lon")
    counted = sessions.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).groupBy("city", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def van_route_km(sessions: DataFrame, km: DataFrame) -> DataFrame:
    """Per van and day, the straight distance between its customers in the order served,
    against the kilometres on the sheets. No van drives less than the straight line, so
    ``impossible`` marks sheets that say so. Of several sheets for a day, the last counts."""
    stops = sessions.filter("reach_ts is not null and lat is not null and lon is not null")
    in_order = Window.partitionBy("epod", "actual_date").orderBy("reach_ts", "export_row")
    drive = great_circle_km(F.lag("lat").over(in_order), F.lag("lon").over(in_order), F.col("lat"), F.col("lon"))
    routes = stops.withColumn("drive", drive).groupBy("epod", F.col("actual_date").alias("date")).agg(
        F.count(F.lit(1)).alias("stops"), F.coalesce(F.sum("drive"), F.lit(0.0)).alias("route_km"))
    by_sheet = km.filter("epod_name is not null").groupBy(F.col("epod_name").alias("epod"), F.col("km_date").alias("date"), "sheet_id").agg(F.sum("km").alias("km"))
    sheets = by_sheet.groupBy("epod", "date").agg(F.max(F.struct("sheet_id", "km"))["km"].alias("sheet_km"))
    return routes.join(sheets, ["epod", "date"]).withColumn("impossible", F.col("sheet_km") < F.col("route_km"))


#: Driving takes 0.12 seconds a metre, here in microseconds.
DRIVE_US = 120_000


def dispatch_plan(charges: DataFrame) -> DataFrame:
    """Which van serves which charge, if each starts as booked and lasts as long as it did.

    Charges of a city's day are dealt in order of the booked time: the nearest van that can
    be there in time takes one, else a new van does. Each choice depends on those before it,
    so one task plans one city's day, and holds only numbers of its charges.
    Rows: export_row, city, date, van_no, stop_no, drive_m (null for a van's first charge).
    """
    planned = charges.filter("booked_ts is not null and lat is not null and lon is not null").select(
        "export_row", "city", F.to_date("booked_ts").alias("date"), F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("booked_ts")).alias("start"),
        F.timestamp_diff("MICROSECOND", F.col("reach_ts"), F.col("end_ts")).alias("lasts"), "lat", "lon")

    def deal(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values(["start", "export_row"], ignore_index=True)
        free, lat, lon, stops = np.zeros(len(day), np.int64), np.zeros(len(day)), np.zeros(len(day)), np.zeros(len(day), np.int32)
        place, vans, rows = np.radians(day[["lat", "lon"]].to_numpy()), 0, []
        for start, lasts, (to_lat, to_lon) in zip(day["start"], day["lasts"], place):
            part = np.sin((to_lat - lat[:vans]) / 2) ** 2 + np.cos(lat[:vans]) * np.cos(to_lat) * np.sin((to_lon - lon[:vans]) / 2) ** 2
            metres = np.rint(2000 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(part, 1)))).astype(np.int64)
            able = np.flatnonzero(free[:vans] + metres * DRIVE_US <= start)
            van = able[np.argmin(metres[able])] if len(able) else vans
            rows.append((van + 1, stops[van] + 1, metres[van] if len(able) else None))
            vans = max(vans, van + 1)
            free[van], lat[van], lon[van], stops[van] = start + lasts, to_lat, to_lon, stops[van] + 1
        plan = pd.DataFrame(rows, columns=["van_no", "stop_no", "drive_m"])
        return pd.concat([day[["export_row", "city", "date"]], plan.astype({"drive_m": "Int64"})], axis=1)

    return planned.groupBy("city", "date").applyInPandas(deal, "export_row long, city string, date date, van_no int, stop_no int, drive_m long")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

VAN_ROUTE_KM_SQL = over_sessions(f""", km_long AS ({KM_LONG_SQL})
, stops AS (
    SELECT epod, actual_date AS date, radians(lat) AS p, radians(lon) AS q, lag(radians(lat)) OVER w AS p0, lag(radians(lon)) OVER w AS q0
    FROM session_fact WHERE reach_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    WINDOW w AS (PARTITION BY epod, actual_date ORDER BY reach_ts, export_row)
), routes AS (
    SELECT epod, date, count(*) AS stops, coalesce(sum(12742 * asin(sqrt(sin((p - p0) / 2) ** 2 + cos(p0) * cos(p) * sin((q - q0) / 2) ** 2))), 0) AS route_km
    FROM stops GROUP BY ALL
), sheets AS (SELECT epod_name AS epod, km_date AS date, sheet_id, sum(km) AS km FROM km_long GROUP BY ALL)
SELECT r.*, s.km AS sheet_km, s.km < r.route_km AS impossible
FROM routes r JOIN sheets s USING (epod, date)
WHERE s.sheet_id = (SELECT max(t.sheet_id) FROM sheets t WHERE t.epod = r.epod AND t.date = r.date)
""")
