"""Reusable DataFrame operators.

Each helper is a composition of built-in DataFrame operations. They are the
building blocks the reports share: pick the first row of a group by a stable
order, choose the best and worst key of a ranking, turn flag columns into
counts, shares within a group, a weekday calendar, long form, and a
size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.functions.columns import col, pct


class EmptySourceError(ValueError):
    """Raised when an input feed has no rows, so no report would be valid."""


def require_rows(df: DataFrame, name: str) -> DataFrame:
    """Fail fast on an empty source. ``isEmpty`` reads at most one row."""
    if df.isEmpty():
        raise EmptySourceError(f"source '{name}' has no rows")
    return df


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it: a dimension that grew
    past ``max_rows`` is joined with a shuffle instead of being copied to
    every task."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def first_by(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of ``cols`` on the row with the
    smallest ``order`` (which must be unique, e.g. an export position).

    Expressed as ``min(struct(order, cols))`` so Spark aggregates partially
    before the shuffle; a hot key never gathers its rows in one place.
    """
    packed = F.min(F.struct(F.col(order).alias("__o"), *[F.col(c) for c in cols])).alias("__first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"__first.{c}").alias(c) for c in cols])


def best_and_worst(
    counts: DataFrame,
    label: str,
    n: str,
    roles: tuple[str, str] = ("best", "worst"),
    keys: Sequence[str] = (),
    label_alias: str | None = None,
) -> DataFrame:
    """Two rows per ``keys`` group: the label with the largest ``n`` and the
    one with the smallest; ties go to the label first in code-point order.

    ``counts`` is already aggregated (one row per key and label), so this is a
    small second aggregation; no window over raw rows.
    """
    out_label = label_alias or label
    agg = counts.groupBy(*keys).agg(
        F.min(F.struct((-F.col(n)).alias("k"), F.col(label).alias("l"), F.col(n).alias("n"))).alias("hi"),
        F.min(F.struct(F.col(n).alias("k"), F.col(label).alias("l"), F.col(n).alias("n"))).alias("lo"),
    ).filter(F.col("hi").isNotNull())
    hi = agg.select(*keys, F.lit(roles[0]).alias("role"), F.col("hi.l").alias(out_label), F.col("hi.n").alias(n))
    lo = agg.select(*keys, F.lit(roles[1]).alias("role"), F.col("lo.l").alias(out_label), F.col("lo.n").alias(n))
    return hi.unionByName(lo)


def flag_counts(flag: Column | str, values: Iterable[int], prefix: str = "n") -> list[Column]:
    """``count_if(flag = v)`` for each value, named ``{prefix}{v}``; a value
    that never occurs counts 0 instead of being a missing pivot column."""
    f = col(flag)
    return [F.count_if(f == F.lit(v)).alias(f"{prefix}{v}") for v in values]


def share_within(df: DataFrame, n: str, keys: Sequence[str], name: str = "pct", places: int = 2) -> DataFrame:
    """Add ``name`` = 100 * n / sum(n) within ``keys``. Run it on aggregated
    rows only: the window partitions a handful of rows per key. Without keys
    the total is a scalar subquery (no single-partition window)."""
    total = F.sum(n).over(Window.partitionBy(*keys)) if keys else df.select(F.sum(n)).scalar()
    return df.withColumn(name, pct(F.col(n), total, places))


def exact_medians(df: DataFrame, keys: Sequence[str], values: dict[str, str]) -> DataFrame:
    """Exact medians of several columns per ``keys`` in one pass: ``values``
    maps an output name to an input column. The median of an even count is
    the mean of the two middle values. One row per group with at least one
    non-NULL value in any of the columns (left-join it to the groups to give
    the others NULL).

    Built from a value histogram: rows are unpivoted to (keys, measure,
    value) and counted per distinct value with partial aggregation, so a
    group holding a third of all rows is reduced map-side to its distinct
    values; a running count over the sorted distinct values then finds the
    middle ranks. No group's raw values are ever gathered in one place.
    """
    items = F.array(*[F.struct(F.lit(out).alias("__m"), F.col(c).cast("double").alias("__v"))
                      for out, c in values.items()])
    long = df.select(*keys, F.inline(items)).filter(F.col("__v").isNotNull())
    part = [*keys, "__m"]
    hist = long.groupBy(*part, "__v").agg(F.count(F.lit(1)).alias("__c"))
    by_value = Window.partitionBy(*part).orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("__cum", F.sum("__c").over(by_value)).withColumn("__n", F.sum("__c").over(Window.partitionBy(*part)))
    lo = F.min(F.when(F.col("__cum") >= F.floor((F.col("__n") + 1) / 2), F.col("__v")))
    hi = F.min(F.when(F.col("__cum") >= F.floor(F.col("__n") / 2) + 1, F.col("__v")))
    med = hist.groupBy(*part).agg(((lo + hi) / 2).alias("__med"))
    return med.groupBy(*keys).agg(*[F.max(F.when(F.col("__m") == out, F.col("__med"))).alias(out) for out in values])


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Exact median of one column per ``keys`` (see ``exact_medians``)."""
    return exact_medians(df, keys, {out: value})


# English weekday names, dow 1 = Monday .. 7 = Sunday.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def weekday_calendar(spark: SparkSession) -> DataFrame:
    """The seven weekdays, dow 1 = Monday .. 7 = Sunday, with English names."""
    return with_all_weekdays(spark.range(1).select())


def with_all_weekdays(keys: DataFrame) -> DataFrame:
    """Each row of ``keys`` repeated for the seven weekdays (dow, day). A
    generator, not a join: the output is exactly seven rows per key row."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return keys.withColumn("dow", F.explode(F.sequence(F.lit(1), F.lit(7)))).withColumn(
        "day", F.element_at(names, F.col("dow")))


def to_long(df: DataFrame, ids: Sequence[str], metrics: Sequence[str], name: str = "metric", value: str = "value") -> DataFrame:
    """Wide -> long: one row per id and metric, values as double."""
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot(list(ids), list(metrics), name, value)


def sorted_distinct(c: Column | str) -> Column:
    """Distinct non-null values of a column as an ascending array (an
    aggregate expression)."""
    return F.array_sort(F.collect_set(col(c)))
