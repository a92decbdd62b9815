"""Mix sources to target weights by Pareto order sampling.

Each source has a target number of words. A document's expected number of copies is
its source's target over its source's size, adjusted by a preference where one is
given. Whole copies are certain; for the remaining fraction p, documents are ranked by
their random odds u / (1 - u) over their inclusion odds p / (1 - p), and the first ones
are taken until the source's target is met.

What is known of each source is stored as a table with one row a source. Spark knows the
size of stored tables: small ones go to the documents, so no source's documents have to
meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.saved import saved, stored

WORDS = r"[^\x20\x09-\x0D]+"
#: Ranks are first summed over this many ranges a source, then one by one in the range that meets the target.
RANGES = 4096


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: int) -> DataFrame:
    """Add each source's target (double) to ``sizes`` (source, source_size), one row a source.

    The sources, in order of code points with the empty name last, weigh ``weights`` in
    turn and share ``share`` times all words. A target stops at ``most_copies`` times the
    source's size; what is over goes to the others by weight. In the order of size over
    weight, the common level is the first one that its own source can take.
    """
    by_name = Window.orderBy(F.col("source") == "", "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = sizes.withColumn("cap", F.col("source_size") * float(most_copies)).withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    everything = Window.partitionBy()
    levels = weighed.select(
        "*",
        F.row_number().over(by_level).alias("place"),
        (
            (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
        ).alias("level"),
    )
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("place", "level"))
    level = F.min(fits).over(everything)["level"]
    return levels.select("source", "source_size", F.least("cap", F.coalesce(level * F.col("weight"), "cap")).alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    preference_col: str | None = None,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_copies: int = 2,
    seed: int = 7,
) -> DataFrame:
    """Rows (``id_col``, size, source_size, target, copies, taken), one for each row of ``docs``.

    size: words of the text, 0 if null. copies: how often the mix holds the document,
    ``most_copies`` at most; taken: copies times size. ``preference_col`` names positive
    numbers that raise or lower a document's chance within its source (null: 1). A null
    source is a source of its own. Draws depend on ``seed`` and the id alone, so reruns
    agree; rows that repeat an id share one draw. Other columns are ignored.
    """
    draw = (F.xxhash64(F.lit(seed), F.col(id_col)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    preference = F.coalesce(F.col(preference_col), F.lit(1.0)) if preference_col else F.lit(1.0)
    sized = saved(
        docs.select(
            F.col(id_col).alias("id"),
            # Source names get a prefix, which leaves the empty string for null.
            F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"),
            word_count(text_col).alias("size"),
            preference.cast("double").alias("preference"),
            draw.alias("u"),
        )
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("preference")).alias("preferred"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = source_targets(sizes.drop("preferred"), weights, share, most_copies).join(sizes.select("source", F.try_divide("preferred", "source_size").alias("mean")), "source")
    plan = stored(plan.withColumn("whole", F.floor(rate + 1e-12)).withColumn("part", F.greatest(rate - F.col("whole"), F.lit(0.0))))

    chance = F.least(F.col("part") * F.try_divide("preference", "mean"), F.lit(1 - 1e-9))
    rank = F.when(F.col("part") > 1e-12, F.col("u") / (1 - F.col("u")) * (1 - chance) / chance)
    ranked = sized.join(plan, "source").withColumn("rank", rank).withColumn("range", F.floor(F.col("rank") / (1 + F.col("rank")) * RANGES))

    # The range of ranks in which each source meets its target, then the rank.
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    wanted = plan.select("source", (F.col("part") * F.col("source_size")).alias("wanted"))
    ranges = ranked.where("rank is not null").groupBy("source", "range").agg(F.sum("size").alias("words"))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).join(wanted, "source")
    meeting = stored(ranges.where("before <= wanted and before + words > wanted").select("source", F.col("range").alias("last_range"), "before", "wanted"))
    one_by_one = Window.partitionBy("source").orderBy("rank")
    reached = ranked.join(meeting, "source").where("range = last_range").withColumn("words", F.col("before") + F.sum("size").over(one_by_one))
    fits = F.col("words") <= F.col("wanted")
    cuts = stored(
        reached.groupBy("source").agg(
            F.first("last_range").alias("last_range"),
            F.max(F.when(fits, F.col("rank"))).alias("last_rank"),
            (F.first("wanted") - F.coalesce(F.max(F.when(fits, F.col("words"))), F.first("before"))).alias("gap"),
        )
    )
    first_ones = (F.col("range") < F.col("last_range")) | (F.coalesce(F.col("range") == F.col("last_range"), F.lit(False)) & F.coalesce(F.col("rank") <= F.col("last_rank"), F.lit(False)))
    drawn = ranked.join(cuts, "source", "left").withColumn("drawn", F.coalesce(F.col("rank").isNotNull() & first_ones, F.lit(False)))

    # The last place goes to the document that closes the gap best, if one does.
    misses = F.abs(F.col("size") - F.col("gap"))
    closing = drawn.where(~F.col("drawn") & F.col("rank").isNotNull() & (misses < F.col("gap"))).groupBy("source")
    closing = stored(closing.agg(F.min(F.struct(misses.alias("misses"), "rank", "id")).alias("closing")))
    is_closing = F.coalesce((F.col("closing.rank") == F.col("rank")) & (F.col("closing.id") == F.col("id")), F.lit(False))
    copies = (F.col("whole") + (F.col("drawn") | is_closing).cast("long")).alias("copies")
    mixed = drawn.join(closing, "source", "left").select(F.col("id").alias(id_col), "size", "source_size", "target", copies)
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))
