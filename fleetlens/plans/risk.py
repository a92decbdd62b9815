"""How likely a booking is to be reached late, from what is known when it is made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Bookings that the experience of a wider group counts for in that of a narrower one.
PRIOR = 100.0


def _late(sessions: DataFrame) -> DataFrame:
    known = sessions.filter("booked_ts is not null and reach_ts is not null")
    return known.select("export_row", "actual_date", "city", F.hour("booked_ts").cast("int").alias("hour"),
                        F.trunc("actual_date", "month").alias("month"), (F.col("reach_ts") > F.col("booked_ts")).cast("int").alias("late"))


def lateness_by_month(sessions: DataFrame) -> DataFrame:
    """What is learned: sessions and late ones per month, city and booked hour. Some hundred
    rows a month, however many sessions there are; kept, they score new bookings."""
    return _late(sessions).groupBy("month", "city", "hour").agg(F.count(F.lit(1)).alias("n"), F.sum("late").alias("late"))


def late_chances(learned: DataFrame) -> DataFrame:
    """Rows (month, city, hour, p_late) for each month after the first, each city and hour:
    the share of late sessions in all months before.

    Shares of few sessions lean on those of wider groups: a city's on that of all, and an
    hour's in a city on the city's, shifted as that hour differs from the others everywhere.
    The month after the last one learned is there too, for bookings to come.
    """
    months = learned.select("month").unionByName(learned.agg(F.add_months(F.max("month"), 1).alias("month"))).distinct()
    cells = learned.select("city").distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    grid = F.broadcast(months).join(cells).join(learned, ["month", "city", "hour"], "left").na.fill(0, ["n", "late"])  # months x cities x 24

    def before(keys: list) -> tuple[Column, Column]:
        past = Window.partitionBy(*keys).orderBy("month").rangeBetween(Window.unboundedPreceding, -1)
        return F.sum("n").over(past), F.sum("late").over(past)

    numbered = grid.withColumn("month_start", F.col("month")).withColumn("month", F.months_between("month", F.lit("2000-01-01")).cast("int"))
    sums = numbered.select("month_start", "city", "hour", *[c.alias(f"{name}_{part}") for name, keys in {
        "all": [F.lit(0)], "city": ["city"], "hour": ["hour"], "cell": ["city", "hour"]}.items() for c, part in zip(before(keys), ("n", "late"))])

    def leaning(name: str, on: Column) -> Column:
        return (F.col(f"{name}_late") + PRIOR * on) / (F.col(f"{name}_n") + PRIOR)

    plain = F.col("all_late") / F.col("all_n")
    expected = leaning("city", plain) + leaning("hour", plain) - plain
    chance = leaning("cell", F.greatest(F.lit(0.0), F.least(F.lit(1.0), expected)))
    return sums.filter("all_n > 0").select(F.col("month_start").alias("month"), "city", "hour", chance.alias("p_late"))


def late_risk(sessions: DataFrame, chances: DataFrame) -> DataFrame:
    """Sessions of all months but the first with the chance to be late, as it stood before
    their month, and whether they were: rows (export_row, actual_date, late, p_late)."""
    return _late(sessions).join(chances, ["month", "city", "hour"]).select("export_row", "actual_date", "late", "p_late")
