"""Vans for plates that match none: new entries for the plate-fix list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, FleetConfig
from fleetlens.plans import facts

MOST_EDITS = 2


def plates_by_shift(shifts: DataFrame, plate_fixes: DataFrame, vehicles: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Export rows per shift and normalised plate, with the van of the plate (NULL for none)."""
    typed = shifts.filter("licensePlate is not null").groupBy(F.col("shiftUid").alias("shift_uid"), "licensePlate").agg(F.count(F.lit(1)).alias("n"))
    plated = facts.with_plate(typed, "licensePlate", plate_fixes, cfg).groupBy("shift_uid", "plate").agg(F.sum("n").alias("n"))
    return plated.join(facts.van_table(vehicles, cfg), F.col("plate") == F.col("license_plate"), "left").select("shift_uid", "plate", "epod", "n")


def _spelled_like(plates: DataFrame, vehicles: DataFrame) -> DataFrame:
    """(plate, spelled_epod, edits): the van with the most similar plate, if within ``MOST_EDITS``.

    A van's plate is cut into one piece more than there may be edits, so one piece stays
    whole, and moves by no more places than there are edits. Plates meet over equal pieces
    at such places; only those pairs are compared in full.
    """
    cuts = MOST_EDITS + 1
    size = F.length("license_plate")

    def bound(i: int):
        return F.floor(size * i / cuts).cast("int")

    pieces = F.explode(F.array(*[F.struct(bound(i).alias("at"), F.expr("license_plate").substr(bound(i) + 1, bound(i + 1) - bound(i)).alias("piece")) for i in range(cuts)]))
    known = vehicles.select("license_plate", "epod_name", pieces.alias("p")).select("license_plate", "epod_name", "p.*")
    wanted = known.select("at", F.length("piece").alias("size")).distinct()
    moved = wanted.withColumn("from", F.explode(F.sequence(F.greatest(F.col("at") - MOST_EDITS, F.lit(0)), F.col("at") + MOST_EDITS)))
    places = moved.agg(F.collect_set(F.struct("at", "size", "from")).alias("places"))  # some dozen: plates are short
    cut = plates.join(F.broadcast(places)).withColumn("w", F.explode("places"))
    tried = cut.select("plate", F.col("w.at").alias("at"), F.col("plate").substr(F.col("w.from") + 1, F.col("w.size")).alias("piece")).distinct()
    met = tried.join(known, ["at", "piece"]).select("plate", "license_plate", "epod_name").distinct()
    edits = met.withColumn("edits", F.levenshtein("plate", "license_plate")).filter(F.col("edits") <= MOST_EDITS)
    best = edits.groupBy("plate").agg(F.min(F.struct("edits", "epod_name")).alias("best"))
    return best.select(F.col("plate").alias("spelled"), F.col("best.epod_name").alias("spelled_epod"), F.col("best.edits").alias("edits"))


def plate_fix_suggestions(by_shift: DataFrame, vehicles: DataFrame) -> DataFrame:
    """For each plate without a van: the van that most of its shifts used otherwise, and the van
    whose plate is spelled most like it. ``by_shift`` (``plates_by_shift``) is read several
    times, so it should be a stored table. Ties go to the van first in code-point order."""
    lost = by_shift.filter("epod is null")
    of_van = by_shift.filter("epod is not null").groupBy("shift_uid", "epod").agg(F.sum("n").alias("n"))
    van = of_van.groupBy(F.col("shift_uid").alias("of")).agg(F.min(F.struct(-F.col("n"), F.col("epod").alias("epod")))["epod"].alias("van"))
    shared = lost.join(van, F.col("shift_uid") == F.col("of"), "left").groupBy("plate", "van").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("shifts"))
    most = F.min(F.when(F.col("van").isNotNull(), F.struct(-F.col("shifts"), F.col("van").alias("van"), F.col("shifts").alias("shifts"))))
    plates = shared.groupBy("plate").agg(F.sum("rows").alias("rows"), F.sum("shifts").alias("shifts"), most.alias("most"))
    spelled = _spelled_like(lost.select("plate").distinct(), vehicles)
    return plates.join(spelled, F.col("plate") == F.col("spelled"), "left").select(
        "plate", "rows", "shifts", F.col("most.van").alias("shift_epod"), F.coalesce("most.shifts", F.lit(0)).cast("bigint").alias("shared_shifts"),
        "spelled_epod", "edits", F.coalesce(F.col("most.van") == F.col("spelled_epod"), F.lit(False)).alias("agree"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

PLATE_FIX_SUGGESTIONS_SQL = """
WITH n AS (
    SELECT shiftUid AS s, coalesce(f.fixed_plate, regexp_replace(upper(licensePlate), '_R$', '')) AS plate
    FROM driver_shifts LEFT JOIN plate_fixes f ON f.raw_plate = regexp_replace(upper(licensePlate), '_R$', '') WHERE licensePlate IS NOT NULL
), t AS (SELECT s, plate, epod_name AS epod FROM n LEFT JOIN vehicles ON license_plate = plate),
vans AS (
    SELECT s, epod FROM (SELECT s, epod, count(*) AS k FROM t WHERE epod IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY s ORDER BY k DESC, epod) = 1
), lost AS (SELECT plate, count(*) AS rows, count(DISTINCT s) AS shifts FROM t WHERE epod IS NULL GROUP BY plate),
near AS (
    SELECT plate, epod, k FROM (SELECT t.plate, v.epod, count(DISTINCT t.s) AS k FROM t JOIN vans v ON v.s = t.s WHERE t.epod IS NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY plate ORDER BY k DESC, epod) = 1
), spelled AS (
    SELECT plate, epod_name AS epod, levenshtein(plate, license_plate) AS edits FROM lost, vehicles WHERE levenshtein(plate, license_plate) <= 2
    QUALIFY row_number() OVER (PARTITION BY plate ORDER BY levenshtein(plate, license_plate), epod_name) = 1
)
SELECT l.plate, l.rows, l.shifts, n.epod AS shift_epod, coalesce(n.k, 0) AS shared_shifts, s.epod AS spelled_epod, CAST(s.edits AS INT) AS edits,
       coalesce(n.epod = s.epod, false) AS agree
FROM lost l LEFT JOIN near n ON n.plate = l.plate LEFT JOIN spelled s ON s.plate = l.plate
"""
