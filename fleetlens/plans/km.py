"""Kilometre reports from uploaded daily-kilometre sheets.

An uploaded sheet is wide: one row per van, one ``(header, km)`` entry per
day column. ``km_long`` turns it into one row per (sheet row, date) without a
shuffle: each row's entries are parsed, filtered and summed per date inside
the row with higher-order array functions, then exploded. The reports then
join kilometres with session counts on (van, date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, FleetConfig
from fleetlens.functions import columns as C
from fleetlens.plans.sqltext import over_sessions

# A day header: day and month of one or two digits each, '/' between.
DAY_HEADER_PATTERN = r"^\d{1,2}/\d{1,2}$"


def header_date(header: Column, year: int) -> Column:
    """'d/m' header (spaces trimmed) -> date in ``year``; NULL when it is no
    real date of that year ('13/13', '31/6')."""
    h = F.trim(header)
    return F.when(h.rlike(DAY_HEADER_PATTERN), F.try_to_date(F.concat(h, F.lit(f"/{year}")), "d/M/yyyy"))


def cell_km(km: Column) -> Column:
    """Cell text -> kilometres: '-' is a day without trips (0); other text is
    read as a number; empty or non-numeric cells give NULL."""
    return F.when(km == "-", F.lit(0.0)).otherwise(C.to_number(km))


def _is_summary(name: Column) -> Column:
    return F.lower(name).eqNullSafe("total")


def km_long(sheets: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """One row per (sheet, row, date) of non-summary rows; cells on the same
    date in one row are summed; bad headers and unusable cells dropped."""
    year = cfg.km_year
    entries = F.transform("days", lambda e: F.struct(header_date(e["header"], year).alias("d"), cell_km(e["km"]).alias("km")))
    valid = F.filter(entries, lambda e: e["d"].isNotNull() & e["km"].isNotNull())

    def sums(cells: Column) -> Column:
        return F.transform(
            F.array_distinct(F.transform(cells, lambda e: e["d"])),
            lambda d: F.struct(
                d.alias("km_date"),
                F.aggregate(F.filter(cells, lambda e: e["d"] == d), F.lit(0.0), lambda acc, e: acc + e["km"]).alias("km"),
            ),
        )

    # Bound as the one element of an array, the cells are parsed once a row and not once a date.
    per_date = F.transform(F.array(valid), sums)[0]
    rows = sheets.filter(~_is_summary(F.col("name"))).select(
        "sheet_id", "row_no", F.col("name").alias("epod_name"), F.col("number").alias("plate"),
        F.explode(per_date).alias("cell"),
    )
    return rows.select("sheet_id", "row_no", "epod_name", "plate", "cell.km_date", "cell.km")


def km_sheet_audit(sheets: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per uploaded sheet: rows, summary rows, unnamed rows, distinct bad
    headers, '-' cells, dropped cells and whether a total column exists."""
    year = cfg.km_year
    summary = _is_summary(F.col("name"))
    dash = F.size(F.filter("days", lambda e: e["km"] == "-"))
    dropped = F.size(F.filter("days", lambda e: header_date(e["header"], year).isNotNull() & cell_km(e["km"]).isNull()))
    per_sheet = sheets.groupBy("sheet_id").agg(
        F.min("sheet_name").alias("sheet_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(summary).alias("summary_rows"),
        F.count_if(F.col("name").isNull()).alias("unnamed_rows"),
        F.sum(dash).cast("bigint").alias("dash_cells"),
        F.sum(F.when(summary, F.lit(0)).otherwise(dropped)).cast("bigint").alias("dropped_cells"),
        F.max(F.col("total").isNotNull()).alias("has_total_column"),
    )
    headers = sheets.select("sheet_id", F.explode("days").alias("e")).select(
        "sheet_id", F.trim(F.col("e.header")).alias("h"), header_date(F.col("e.header"), year).alias("d"))
    bad = headers.filter(F.col("d").isNull()).groupBy("sheet_id").agg(F.count_distinct("h").alias("bad_headers"))
    out = per_sheet.join(bad, "sheet_id", "left")
    return out.select(
        "sheet_id", "sheet_name", "rows", "summary_rows", "unnamed_rows",
        F.coalesce(F.col("bad_headers"), F.lit(0)).cast("bigint").alias("bad_headers"),
        "dash_cells", "dropped_cells", "has_total_column",
    )


def km_vehicle_day(km: DataFrame, sessions: DataFrame) -> DataFrame:
    """(van, date) pairs with both kilometres and sessions."""
    k = km.filter(F.col("epod_name").isNotNull()).groupBy(
        F.col("epod_name").alias("epod"), F.col("km_date").alias("date")).agg(F.sum("km").alias("km"))
    s = sessions.groupBy("epod", F.col("actual_date").alias("date")).agg(F.count(F.lit(1)).alias("sessions"))
    out = k.join(s, ["epod", "date"], "inner")
    return out.select("epod", "date", "km", "sessions", (F.col("km") / F.col("sessions")).alias("km_per_session"))


def km_by_date(vehicle_day: DataFrame) -> DataFrame:
    """Fleet kilometres, sessions and kilometres per session per date."""
    out = vehicle_day.groupBy("date").agg(F.sum("km").alias("total_km"), F.sum("sessions").cast("bigint").alias("total_sessions"))
    return out.withColumn("km_per_session", F.try_divide(F.col("total_km"), F.col("total_sessions")))


def km_matrix_long(vehicle_day: DataFrame, by_date: DataFrame) -> DataFrame:
    """(epod, metric, date, value) cells for each van plus three summary rows
    (epod 'Total': kilometres, sessions and kilometres per session)."""
    metrics = ["km", "sessions", "km_per_session"]
    vans = vehicle_day.select("epod", "date", *[F.col(m).cast("double").alias(m) for m in metrics])
    totals = by_date.select(F.lit("Total").alias("epod"), "date", F.col("total_km").alias("km"),
                            F.col("total_sessions").cast("double").alias("sessions"), "km_per_session")
    return vans.unionByName(totals).unpivot(["epod", "date"], metrics, "metric", "value")


def km_matrix(vehicle_day: DataFrame, by_date: DataFrame) -> DataFrame:
    """(epod, metric) x date matrix. Date columns are ordered as dates and named
    'yyyy-MM-dd'; sheet headers are read in one year, so there are 366 at most."""
    long = km_matrix_long(vehicle_day, by_date).withColumn("day", F.date_format("date", "yyyy-MM-dd"))
    days = [r["day"] for r in by_date.select(F.date_format("date", "yyyy-MM-dd").alias("day")).distinct().orderBy("day").collect()]
    wide = long.groupBy("epod", "metric").pivot("day", days).agg(F.first("value"))
    order = F.when(F.col("epod") == "Total", 1).otherwise(0)
    return wide.orderBy(order, "epod", "metric")


def km_efficiency(km: DataFrame, sessions: DataFrame) -> DataFrame:
    """Kilometres per session per van over the whole period, the fleet mean
    and the most (lowest) and least (highest) efficient van."""
    k = km.groupBy(F.col("epod_name").alias("epod")).agg(F.sum("km").alias("km"))
    s = sessions.groupBy("epod").agg(F.count(F.lit(1)).alias("sessions"))
    per_van = k.join(s, "epod", "inner").withColumn("km_per_session", F.col("km") / F.col("sessions"))
    fleet_mean = per_van.select(F.avg("km_per_session")).scalar()
    most = per_van.select(F.min(F.struct("km_per_session", "epod")).getField("epod")).scalar()
    least = per_van.select(F.min(F.struct(-F.col("km_per_session"), F.col("epod"))).getField("epod")).scalar()
    return per_van.select(
        "epod", "km", "sessions", "km_per_session", fleet_mean.alias("fleet_mean"),
        (F.col("epod") == most).alias("most_efficient"), (F.col("epod") == least).alias("least_efficient"),
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

KM_LONG_SQL = """
WITH e AS (
    SELECT sheet_id, row_no, name AS epod_name, number AS plate, unnest(days) AS d
    FROM km_sheets WHERE lower(name) IS DISTINCT FROM 'total'
), p AS (
    SELECT sheet_id, row_no, epod_name, plate,
           CASE WHEN regexp_full_match(trim(d.header), '[0-9]{1,2}/[0-9]{1,2}')
                THEN CAST(try_strptime(trim(d.header) || '/2024', '%d/%m/%Y') AS DATE) END AS km_date,
           CASE WHEN d.km = '-' THEN 0.0 ELSE TRY_CAST(d.km AS DOUBLE) END AS km
    FROM e
)
SELECT sheet_id, row_no, epod_name, plate, km_date, sum(km) AS km
FROM p WHERE km_date IS NOT NULL AND km IS NOT NULL
GROUP BY sheet_id, row_no, epod_name, plate, km_date
"""

KM_VEHICLE_DAY_SQL = over_sessions(f"""
, k AS (SELECT epod_name AS epod, km_date AS date, sum(km) AS km FROM ({KM_LONG_SQL})
        WHERE epod_name IS NOT NULL GROUP BY ALL)
, s AS (SELECT epod, actual_date AS date, count(*) AS sessions FROM session_fact GROUP BY ALL)
, vd AS (SELECT k.epod, k.date, k.km, s.sessions, k.km / s.sessions AS km_per_session
         FROM k JOIN s ON s.epod = k.epod AND s.date = k.date)
""")

KM_BY_DATE_SQL = KM_VEHICLE_DAY_SQL + """
SELECT date, sum(km) AS total_km, sum(sessions) AS total_sessions, sum(km) / sum(sessions) AS km_per_session
FROM vd GROUP BY date
"""

KM_VEHICLE_DAY_SQL = KM_VEHICLE_DAY_SQL + "SELECT * FROM vd"

KM_EFFICIENCY_SQL = over_sessions(f"""
, k AS (SELECT epod_name AS epod, sum(km) AS km FROM ({KM_LONG_SQL}) GROUP BY ALL)
, s AS (SELECT epod, count(*) AS sessions FROM session_fact GROUP BY ALL)
, v AS (SELECT k.epod, k.km, s.sessions, k.km / s.sessions AS km_per_session FROM k JOIN s ON s.epod = k.epod)
SELECT epod, km, sessions, km_per_session, avg(km_per_session) OVER () AS fleet_mean,
       epod = (SELECT epod FROM v ORDER BY km_per_session ASC, epod LIMIT 1) AS most_efficient,
       epod = (SELECT epod FROM v ORDER BY km_per_session DESC, epod LIMIT 1) AS least_efficient
FROM v
""")

KM_SHEET_AUDIT_SQL = """
WITH e AS (
    SELECT sheet_id, name, unnest(days) AS d FROM km_sheets
), c AS (
    SELECT sheet_id, name, trim(d.header) AS h,
           CASE WHEN regexp_full_match(trim(d.header), '[0-9]{1,2}/[0-9]{1,2}')
                THEN try_strptime(trim(d.header) || '/2024', '%d/%m/%Y') END AS dt,
           d.km AS km_text
    FROM e
), cells AS (
    SELECT sheet_id,
           count(DISTINCT h) FILTER (WHERE dt IS NULL) AS bad_headers,
           count(*) FILTER (WHERE km_text = '-') AS dash_cells,
           count(*) FILTER (WHERE lower(name) IS DISTINCT FROM 'total' AND dt IS NOT NULL
                            AND (km_text IS NULL OR (km_text <> '-' AND TRY_CAST(km_text AS DOUBLE) IS NULL)))
               AS dropped_cells
    FROM c GROUP BY sheet_id
), r AS (
    SELECT sheet_id, min(sheet_name) AS sheet_name, count(*) AS rows,
           count(*) FILTER (WHERE lower(name) = 'total') AS summary_rows,
           count(*) FILTER (WHERE name IS NULL) AS unnamed_rows,
           bool_or(total IS NOT NULL) AS has_total_column
    FROM km_sheets GROUP BY sheet_id
)
SELECT r.sheet_id, r.sheet_name, r.rows, r.summary_rows, r.unnamed_rows, coalesce(cells.bad_headers, 0) AS bad_headers,
       coalesce(cells.dash_cells, 0) AS dash_cells, coalesce(cells.dropped_cells, 0) AS dropped_cells, r.has_total_column
FROM r LEFT JOIN cells ON cells.sheet_id = r.sheet_id
"""
