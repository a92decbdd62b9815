"""Draw documents that resemble a target corpus, by importance over hashed word n-grams.

Every word n-gram of a text falls into one of a fixed number of buckets by its CRC-32.
How much more common a bucket is in the target than in the documents is its gain; a
document weighs the mean gain of its n-grams. Adding Gumbel noise, which a keyed hash of
the id fixes, to the weights and keeping the highest sums draws documents without
replacement in proportion to the exponential of their weights.

A text is scanned once: its words, each after one separator, give a running CRC at every
word. The CRC of any n-gram follows from the CRCs before and after it: advancing the
former over the n-gram's length, which is linear over GF(2), leaves their difference.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.plain_words import plain_words
from fleetlens.llm.saved import saved


def _advance(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Apply a linear map of 32 bits, given by its values for each byte at each place."""
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


def _advance_tables(powers: int = 40) -> np.ndarray:
    """For each power of two, the map that takes a CRC over that many zero bytes."""
    register = np.array([crc32(bytes([255 ^ b])) ^ 0xFF000000 for b in range(256)], np.uint32)
    places = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    tables = [register[places & 255] ^ places >> 8]
    while len(tables) < powers:
        tables.append(_advance(tables[-1], tables[-1]))
    return np.array(tables)


TABLES = _advance_tables()


def over_zeros(crcs: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Each CRC taken over its number of zero bytes."""
    crcs = crcs.copy()
    for power in range(int(zeros.max(initial=0)).bit_length()):
        due = np.flatnonzero(zeros >> power & 1)
        crcs[due] = _advance(crcs[due], TABLES[power])
    return crcs


def ngram_crcs(words: list[bytes], shortest: int, longest: int) -> np.ndarray:
    """CRC-32 of every run of ``shortest`` to ``longest`` words joined by one space, repeats included."""
    running = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    end = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    before = _advance(running, TABLES[0]) ^ np.uint32(crc32(b" "))
    runs = [running[n:] ^ over_zeros(before[:-n], end[n:] - end[:-n] - 1) for n in range(shortest, min(longest, len(words)) + 1)]
    return np.concatenate(runs) if runs else running[:0]


def bucket_counts(docs: DataFrame, text_col: str, buckets: int, shortest: int, longest: int) -> np.ndarray:
    """N-grams in each bucket over all rows. One row a bucket reaches the driver, however large the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            found = [ngram_crcs(plain_words(text.as_py()), shortest, longest) for text in batch.column(0)]
            total += np.bincount(np.concatenate(found) % buckets, minlength=buckets) if found else 0
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    counted = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the
    corpus, rounded down. Every bucket counts one n-gram more than it holds."""
    s, t, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    ratios = (target + 1.0) * (s + buckets) / ((corpus + 1.0) * (t + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def importance_draw(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shortest: int = 1,
    longest: int = 2,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Rows (``id_col``, n_features, weight, score, rank), one for each row of ``docs``.

    ``target`` has texts in ``text_col`` too. N-grams run from ``shortest`` to ``longest``
    words. weight is the mean gain of a document's n_features n-grams, rounded down, 0
    without any; score adds noise, fixed by ``seed`` and the id. Of the documents with
    ``least_words`` words or more, ``percent`` in a hundred with the highest scores are
    drawn: rank counts them from 1, ties to the smaller id, and is null for all others.

    Null and empty texts have no words. Rows that repeat an id get the same noise, and each
    is drawn or not by itself. Rows without an id share one noise and come first among
    ties. Other columns are ignored. An empty ``target`` favours what is rare in ``docs``.
    """
    gains = bucket_gains(*[bucket_counts(rows, text_col, buckets, shortest, longest) for rows in (docs, target)])
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number a bucket

    @F.arrow_udf("words long, features long, weight long")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gains = shared.value
        for texts in batches:
            found = []
            for text in texts:
                words = plain_words(text.as_py())
                crcs = ngram_crcs(words, shortest, longest)
                found.append((len(words), len(crcs), int(gains[crcs % buckets].sum()) // max(len(crcs), 1)))
            columns = zip(*found) if found else ([], [], [])
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["words", "features", "weight"])

    weighed = docs.select(F.col(id_col).alias("id"), weigh(F.col(text_col).cast("binary")).alias("w"))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = saved(weighed.select("id", "w.features", "w.weight", (F.col("w.words") >= least_words).alias("open"), (F.col("w.weight") + noise).alias("score")))
    # Gains and noise span some ten thousands of whole numbers, so this table is small at any size.
    by_score = scored.groupBy("score").agg(F.count_if("open").alias("here"))
    higher = F.sum("here").over(Window.orderBy(F.col("score").desc())) - F.col("here")
    limit = F.floor(F.sum("here").over(Window.partitionBy()) * percent / 100)
    places = by_score.select("score", higher.alias("higher"), limit.alias("drawn"))
    tied = Window.partitionBy("score", "open").orderBy("id", "features", "weight")
    place = F.col("higher") + F.row_number().over(tied)
    ranked = scored.join(F.broadcast(places), "score").withColumn("place", place)
    rank = F.when(F.col("open") & (F.col("place") <= F.col("drawn")), F.col("place"))
    return ranked.select(F.col("id").alias(id_col), F.col("features").alias("n_features"), "weight", "score", rank.alias("rank"))
