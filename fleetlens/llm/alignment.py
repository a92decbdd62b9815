"""Align the tokens of two tokenizers on the same texts.

Each token covers a range of bytes. All ranges of a text, from both tokenizers, are
sorted by start, with a running maximum of their ends: where a start reaches it, no token
of either side goes on, and a new group begins. Within a group, every pair of overlapping
tokens is a link. How often two ids are linked in the whole corpus tells how good a link is.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetlens.llm.saved import stored

#: Where words part: at a single space between two characters that are no white space.
BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")
#: Words that a worker remembers.
MOST_KEPT_WORDS = 400_000
#: Words that SentencePiece takes as one text.
STEP_WORDS = 1_000
#: Characters of the texts that are aligned together.
STEP_CHARACTERS = 2_000_000
#: Pairs of ids with their counts that are sent to every task; more are joined by a shuffle.
MOST_SENT_PAIRS = 2_000_000


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevelTokens:
    """Ids and their bytes under a byte-level vocabulary file (its content)."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        symbols = _byte_of_symbol()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.bytes = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(symbols[c] for c in token)

        rule = json.loads(definition)["pre_tokenizer"] or {}
        #: Whether a space before a word always starts a new token.
        self.by_words = rule.get("type") == "ByteLevel" and rule.get("use_regex", True)

    def ids(self, words: list[str]) -> list[int]:
        """The ids of the words, with a space before each."""
        return self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids


class PieceTokens:
    """Ids and their bytes under a SentencePiece model (its content), which adds a leading space."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

        self.by_words = all("▁" not in p.lstrip("▁") for p in pieces)

    def ids(self, words: list[str]) -> list[int]:
        """The ids of the words, with a space before each. The library slows down on long texts."""
        texts = [" ".join(words[i : i + STEP_WORDS]) for i in range(0, len(words), STEP_WORDS)]
        return [*chain.from_iterable(self.model.encode(texts, num_threads=1))]


def groups_and_links(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group of each A token and each B token, and the links as positions (a, b).

    Sizes are in bytes, at least 1 each, and have the same sum on both sides.
    """
    a_end, b_end = np.cumsum(a_sizes), np.cumsum(b_sizes)
    start, end = np.concatenate([a_end - a_sizes, b_end - b_sizes]), np.concatenate([a_end, b_end])
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.r_[False, start[order][1:] >= reached[:-1]]) if len(order) else 0
    # Inside its group, a token of A overlaps the B tokens from the first that ends behind its start to the last that starts before its end.
    first = np.searchsorted(b_end, a_end - a_sizes, side="right")
    count = np.searchsorted(b_end - b_sizes, a_end, side="left") - first
    a = np.repeat(np.arange(len(a_sizes)), count)
    b = np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + first[a]
    return group[: len(a_sizes)], group[len(a_sizes) :], a, b


class Aligner:
    """Aligns the words of many texts at once and remembers them, since tokens of either side
    never reach from one word into the next."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens):
        self.a, self.b = a, b
        self.a_sizes, self.b_sizes = (np.array([*map(len, t.bytes)], np.int64) for t in (a, b))
        # Each id written with what follows it: another token of its side, the other side, another group, or another word.
        self.written = [f"{i}{mark}" for i in range(max(len(a.bytes), len(b.bytes))) for mark in (",", "|", ";", "\n")]
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.groups: list[str] = []
        #: For each word its tokens of A and of B, groups and links; where its links start; all links as pairs of ids.
        self.numbers, self.starts, self.links = np.zeros((0, 4), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def words(self, text: str) -> list[str]:
        return BETWEEN_WORDS.split(text) if self.a.by_words and self.b.by_words else [text]

    def align(self, texts: list[str | None]) -> list[tuple | None]:
        """For each text (tokens of A, of B, groups, links, groups as text, distinct links as
        pairs of ids, how often each); None where the tokens don't give back the text."""
        if len(self.rows) > MOST_KEPT_WORDS:
            self.clear()
        cut = [self.words(t) if t else [] for t in texts]
        new = [w for w in dict.fromkeys(chain.from_iterable(cut)) if w not in self.rows]
        # White space at the end of a text would run into the space of the next word.
        self._add([w for w in new if not w[-1].isspace()])
        for word in new:
            if word[-1].isspace():
                self._add([word])
        return [self._whole(words) for words in cut]

    def _whole(self, words: list[str]) -> tuple | None:
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        numbers = self.numbers[rows]
        if not len(rows) or not numbers[:, 0].all():
            return None
        count = numbers[:, 3]
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - self.starts[rows], count)
        groups = ";".join(map(self.groups.__getitem__, rows.tolist()))
        return *numbers.sum(axis=0).tolist(), groups, *np.unique(self.links[at], return_counts=True)

    def _add(self, words: list[str]) -> None:
        """Align new words as one text. If one of them isn't given back, halves are tried."""
        if not words:
            return
        whole = f" {' '.join(words)}".encode()
        a, b = self.a.ids(words), self.b.ids(words)
        if b"".join(map(self.a.bytes.__getitem__, a)) == whole == b"".join(map(self.b.bytes.__getitem__, b)):
            self._keep(words, *self._aligned(words, np.array(a, np.int64), np.array(b, np.int64)))
        elif len(words) == 1:
            self._keep(words, [""], np.zeros((1, 4), np.int64), self.links[:0])
        else:
            self._add(words[: len(words) // 2])
            self._add(words[len(words) // 2 :])

    def _keep(self, words: list[str], groups: list[str], numbers: np.ndarray, links: np.ndarray) -> None:
        self.rows.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += groups
        self.starts = np.r_[self.starts, len(self.links) + np.cumsum(numbers[:, 3]) - numbers[:, 3]]
        self.numbers, self.links = np.concatenate([self.numbers, numbers]), np.concatenate([self.links, links])

    def _aligned(self, words: list[str], a: np.ndarray, b: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Groups as text, numbers and links of words that the tokens ``a`` and ``b`` spell in turn."""
        a_group, b_group, a_at, b_at = groups_and_links(self.a_sizes[a], self.b_sizes[b])
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        a_word, b_word = (np.searchsorted(ends, np.cumsum(sizes)) for sizes in (self.a_sizes[a], self.b_sizes[b]))
        n_a, n_b, n_links = (np.bincount(w, minlength=len(words)) for w in (a_word, b_word, a_word[a_at]))
        n_groups = np.diff(a_group[np.cumsum(n_a) - 1], prepend=-1)
        side = np.concatenate([a_group * 2, b_group * 2 + 1])
        order = np.argsort(side, kind="stable")
        ids, side, word = np.concatenate([a, b])[order], side[order], np.concatenate([a_word, b_word])[order]
        mark = np.where(side[1:] == side[:-1], 0, np.where(side[:-1] % 2 == 0, 1, np.where(word[1:] == word[:-1], 2, 3)))
        text = "".join(map(self.written.__getitem__, (ids * 4 + np.r_[mark, 3]).tolist()))
        return text.split("\n")[:-1], np.column_stack([n_a, n_b, n_groups, n_links]), a[a_at] << 32 | b[b_at]


_COLUMNS = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string()}
_LISTS = {"a": pa.list_(pa.int32()), "b": pa.list_(pa.int32()), "times": pa.list_(pa.int32())}


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """Rows (``id_col``, n_a, n_b, n_groups, n_links, n_best, count_sum, groups), one for each row of ``docs``.

    ``byte_level``: path, on the driver, of a byte-level vocabulary (tokens of A);
    ``pieces``: that of a SentencePiece model that adds a leading space (tokens of B). Both
    cut the text with a space before it; strings of special tokens are plain text.

    groups lists the ids of each group, A's before B's: ``a1,a2|b1;a3|b2,b3``, or with
    ``digest`` the SHA-256 of that. n_links counts pairs of overlapping tokens, count_sum
    adds up how often each pair of ids is linked in all texts, and n_best counts the links
    whose pair is the most frequent one of its B id, ties included.

    Texts that are null or empty, or that the tokens of one side don't give back byte by
    byte, have no tokens: zeros and an empty ``groups``. Repeated rows count each. Other
    columns are ignored.
    """
    with open(byte_level, encoding="utf-8") as f, open(pieces, "rb") as g:
        # Both have the size of their files, whatever the corpus.
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    fields = ", ".join([f"{c} {'string' if t == pa.string() else 'long'}" for c, t in _COLUMNS.items()] + [f"{c} array<int>" for c in _LISTS])

    @F.arrow_udf(fields)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        definition, model = shared.value
        aligner = Aligner(ByteLevelTokens(definition), PieceTokens(model))
        for texts in batches:
            yield _packed(_in_steps(aligner, texts), digest)

    aligned = stored(docs.select(F.col(id_col).alias("id"), align(text_col).alias("t")).select("id", "t.*").withColumn("row", F.monotonically_increasing_id()))
    links = aligned.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("l")).select("row", "l.*")
    counts = stored(links.groupBy("a", "b").agg(F.sum("times").alias("count")))
    most = counts.groupBy(F.col("b").alias("of")).agg(F.max("count").alias("most"))
    rated = counts.join(most, F.col("b") == F.col("of")).select(F.col("a").alias("id_a"), F.col("b").alias("id_b"), "count", (F.col("count") == F.col("most")).alias("best"))
    if counts.count() <= MOST_SENT_PAIRS:
        rated = F.broadcast(rated)
    met = links.join(rated, (F.col("a") == F.col("id_a")) & (F.col("b") == F.col("id_b")))
    sums = met.groupBy(F.col("row").alias("of_row")).agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    whole = aligned.join(sums, F.col("row") == F.col("of_row"), "left")
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return whole.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", *zero, "groups")


def _in_steps(aligner: Aligner, texts: pa.Array) -> Iterator[tuple | None]:
    """Align texts in steps of bounded size, so that only a few are copied out of the batch."""
    step, size = [], 0
    for text in texts:
        step.append(text.as_py())
        size += len(step[-1] or "")
        if size >= STEP_CHARACTERS:
            yield from aligner.align(step)
            step, size = [], 0
    yield from aligner.align(step)


def _packed(found: Iterator[tuple | None], digest: bool) -> pa.Array:
    """Results of texts as one array of structs; ids leave Python's own objects text by text."""
    single: Sequence[list] = [[] for _ in _COLUMNS]
    lists: Sequence[list] = [[] for _ in _LISTS]
    for result in found:
        *numbers, groups, pairs, times = result or (0, 0, 0, 0, "", np.zeros(0, np.int64), ())
        groups = hashlib.sha256(groups.encode()).hexdigest() if digest and groups else groups
        for column, value in zip(single, (*numbers, groups)):
            column.append(value)
        for column, values in zip(lists, (pairs >> 32, pairs & 0xFFFFFFFF, times)):
            column.append(np.asarray(values, np.int32))
    arrays = [pa.array(c, t) for c, t in zip(single, _COLUMNS.values())] + [pa.array(c, t) for c, t in zip(lists, _LISTS.values())]
    return pa.StructArray.from_arrays(arrays, [*_COLUMNS, *_LISTS])
