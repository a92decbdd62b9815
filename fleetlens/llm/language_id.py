"""Predict the language of texts, word first, with backoff to character n-grams.

For each language the model knows how frequent its common words and its character
n-grams are. A word that some language knows is scored by its log frequency in each.
An unseen word falls back to its n-grams, the longest ones first, down to single
letters. A text's language has the highest sum over all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LETTERS = r"\p{L}+"
UNKNOWN = "und"
#: Longest n-gram.
GRAM = 5
#: Added to the log10 frequency of an entry that a language lacks, below its rarest one.
ABSENT = -1.0
#: Words whose scores a worker remembers.
CACHE_WORDS = 100_000


@dataclass(frozen=True)
class LanguageModel:
    """``scores``: for words, and for n-grams by length, log10 frequencies in each of ``languages``."""

    languages: tuple[str, ...]
    words: dict[str, tuple[float, ...]]
    grams: dict[int, dict[str, tuple[float, ...]]]

    def word_score(self, word: str) -> tuple[float, ...]:
        known = self.words.get(word)
        if known is not None:
            return known
        padded = f" {word} "
        for n in range(GRAM, 0, -1):
            table = self.grams.get(n, {})
            found = [s for i in range(len(padded) - n + 1) if (s := table.get(padded[i : i + n]))]
            if found:
                return tuple([sum(s) / len(found) for s in zip(*found)])
        return (0.0,) * len(self.languages)


#: Letters a-z in lower case; white space for other ASCII characters. The rest is looked at word by word.
TO_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


class WordScores(dict):
    """Rows of ``table`` for words of texts: summed scores of the word's letter runs, and how many runs it has."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.letters = model, regex.compile(LETTERS).findall
        self.table, self.new = np.zeros((0, len(model.languages) + 1)), []

    def __missing__(self, word: bytes) -> int:
        row = self[word] = len(self)
        if word.isascii():
            self.new.append((*self.model.word_score(word.decode()), 1))
        else:
            runs = self.letters(word.decode().lower())
            scores = map(sum, zip(*map(self.model.word_score, runs))) if runs else (0,) * len(self.model.languages)
            self.new.append((*scores, len(runs)))
        return row

    def predict(self, text: bytes | None) -> tuple[str, float]:
        if len(self) > CACHE_WORDS:
            self.clear()
            self.table = self.table[:0]
        words = (text or b"").translate(TO_LETTERS).split()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            used = len(self) - len(self.new)
            if len(self) > len(self.table):
                self.table = np.concatenate([self.table[:used], np.zeros((len(self), self.table.shape[1]))])
            self.table[used : len(self)] = self.new
            self.new = []
        *sums, runs = self.table[rows].sum(axis=0)
        if not runs or not sums:
            return UNKNOWN, 0.0
        best = int(np.argmax(sums))
        return self.model.languages[best], float(1 / np.sum(10.0 ** np.minimum(np.array(sums) - sums[best], 0)))


def train_languages(labelled: DataFrame, text_col: str, lang_col: str, most_docs: int = 5_000, most_words: int = 20_000, most_grams: int = 5_000) -> LanguageModel:
    """Learn from rows with a text and a language.

    Of each language, about ``most_docs`` different texts are used, or all if there are
    fewer, so rare languages are learnt too. They are picked by a hash of the text, so
    reruns agree, and count as often as they occur. Each language keeps its ``most_words`` most frequent words and
    ``most_grams`` most frequent n-grams of each length, which bounds what is collected.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    # The estimate is off by a few percent, and so is the size of the sample.
    shares = rows.groupBy(F.col("lang").alias("of")).agg((most_docs / F.approx_count_distinct(F.xxhash64("text"), 0.02)).alias("share"))
    chance = F.shiftrightunsigned(F.xxhash64("text"), 11) * 2.0**-53
    picked = rows.join(F.broadcast(shares), F.col("lang") == F.col("of")).where(chance < F.col("share")).groupBy("lang", "text").agg(F.count("*").alias("copies"))
    entries = picked.select("lang", "copies", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0))).alias("entry"))
    words = entries.groupBy("lang", "entry").agg(F.sum("copies").alias("count"))
    padded = F.concat(F.lit(" "), "entry", F.lit(" "))
    lengths = F.array(*map(F.lit, range(1, GRAM + 1)))
    grams = F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1))), lambda i: F.struct(n.alias("n"), F.substring(padded, i, n).alias("entry")))))
    counted = words.select("lang", F.explode(grams).alias("g"), "count").groupBy("lang", "g.n", "g.entry").agg(F.sum("count").alias("count"))
    table = words.select("lang", F.lit(0).alias("n"), "entry", "count").unionByName(counted.where(F.length("entry") == F.col("n")))
    group = Window.partitionBy("lang", "n")
    place = F.row_number().over(group.orderBy(F.col("count").desc(), "entry"))
    kept = table.withColumn("place", place).where(F.col("place") <= F.when(F.col("n") == 0, most_words).otherwise(most_grams)).join(table.groupBy("lang", "n").agg(F.sum("count").alias("total")), ["lang", "n"])
    found = kept.select("lang", "n", "entry", F.log10(F.col("count") / F.col("total")).alias("score")).toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    tables: dict[int, dict[str, np.ndarray]] = {}
    for n, part in found.groupby("n"):
        wide = part.pivot(index="entry", columns="lang", values="score").reindex(columns=languages)
        filled = wide.fillna(wide.min().fillna(0) + ABSENT).itertuples(index=False, name=None)
        tables[int(n)] = dict(zip(wide.index, filled))
    return LanguageModel(languages, tables.pop(0, {}), tables)


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A struct (lang, score) for the whole text in ``text_col``, which is all that is read.

    lang is one of the model's languages, or ``und`` if the text is null, has no letter,
    or nothing was learnt; score is the language's share of the likelihood, 0 for ``und``.
    Of equal languages, the first in order of code points is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(shared.value)
        for texts in batches:
            # Only one text at a time is copied out of the batch.
            found = [scores.predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    # Else a filter on the result would predict every text a second time, in workers of its own.
    return predict.asNondeterministic()(F.col(text_col).cast("binary"))
