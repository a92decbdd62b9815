"""Remove word passages that already occur earlier in the corpus.

A passage repeats if a window of consecutive words starts a second time. Equal
windows are found in suffix trees. No task can hold the tree of a whole corpus, so
its suffixes are dealt out in groups that fit in memory:

* Every window holds one word group with the smallest hash. Equal windows share it,
  so it decides the task a window goes to, and neighbouring windows that share it
  travel as one run of words instead of one copy of the words for each window.
* A task grows the trees of its suffixes from the root, word by word. A branch with
  one suffix is a leaf and is dropped, so each branch is followed only as far as its
  prefix repeats. Nodes as deep as the window are the repeats; overlapping ones make
  up the maximal repeats.

Runs that occur often are reduced to the earliest one before they are sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in the group that decides where a window goes.
GRAM = 4
#: Words that one task reads before it sends its runs.
STEP_WORDS = 4_000_000
#: Bytes of text whose windows one group of suffixes holds.
GROUP_BYTES = 12_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))


def _smallest_gram(codes: np.ndarray, window: int) -> np.ndarray:
    """For each window start, hash (high half) and place (low half) of its smallest word group."""
    grams = len(codes) - GRAM + 1
    mixed = np.zeros(grams, np.uint64)
    for i in range(GRAM):
        mixed = (mixed + codes[i : i + grams]) * _FACTOR
        mixed ^= mixed >> np.uint64(29)
    low = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(grams, dtype=np.uint64)
    span, width = 1, window - GRAM + 1
    while span < width:
        step = min(span, width - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    return low


def window_runs(codes: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that share their smallest word group: first
    start, number of windows, hash of the group. ``ends``: where each document ends."""
    if len(codes) < window:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64)
    low = _smallest_gram(codes, window)
    starts = np.arange(len(low))
    document = np.searchsorted(ends, starts, side="right")
    inside = starts + window <= ends[document]
    starts, low, document = starts[inside], low[inside], document[inside]
    new = np.ones(len(starts), bool)
    new[1:] = (low[1:] != low[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(new)
    return starts[first], np.diff(np.r_[first, len(starts)]), low[first] >> np.uint64(32)


def _earliest_equal(codes: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For each run of words, the index of the first run with the same words."""
    powers = np.full(len(codes) + 1, _FACTOR, np.uint64)
    powers[0] = 1
    inverse = np.full(len(codes) + 1, pow(int(_FACTOR), -1, 1 << 64), np.uint64)
    inverse[0] = 1
    sums = np.r_[np.uint64(0), np.cumsum(codes * np.cumprod(powers)[:-1], dtype=np.uint64)]
    key = (sums[start + length] - sums[start]) * np.cumprod(inverse)[start] + length.astype(np.uint64)
    _, first, which = np.unique(key, return_index=True, return_inverse=True)
    return first[which]


def _gather(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All places of the ranges [start, start + length), one range after the other."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def _pack(doc: np.ndarray, at: np.ndarray, windows: np.ndarray, codes: np.ndarray) -> bytes:
    head = np.array([len(doc)], np.int64)
    parts = (head, doc.astype(np.int64), at.astype(np.int64), windows.astype(np.int64), codes)
    return zstandard.compress(b"".join(x.tobytes() for x in parts), 3)


def _unpack(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    raw = zstandard.decompress(data)
    n = int(np.frombuffer(raw, np.int64, 1)[0])
    doc, at, windows = np.frombuffer(raw, np.int64, 3 * n, 8).reshape(3, n)
    return doc, at, windows, np.frombuffer(raw, np.uint32, offset=8 + 24 * n)


def repeated_windows(doc: np.ndarray, at: np.ndarray, place: np.ndarray, codes: np.ndarray, window: int) -> np.ndarray:
    """Indices of the windows whose words also start at an earlier (doc, at).

    ``place``: where each window's words start in ``codes``.
    """
    live = np.arange(len(place))
    node = np.zeros(len(place), np.uint64)
    for depth in range(window):
        branch = node[: len(live)] << np.uint64(32) | codes[place[live] + depth]
        _, child, size = np.unique(branch, return_inverse=True, return_counts=True)
        inner = size[child] > 1
        live, node = live[inner], child[inner].astype(np.uint64)
    order = np.lexsort((at[live], doc[live], node))
    live, node = live[order], node[order]
    head = np.flatnonzero(np.r_[True, node[1:] != node[:-1]]) if len(live) else live
    earliest = live[np.repeat(head, np.diff(np.r_[head, len(live)]))]
    return live[(doc[live] != doc[earliest]) | (at[live] != at[earliest])]


def _ranges(doc: np.ndarray, at: np.ndarray) -> pd.DataFrame:
    """Neighbouring windows of a document as one row (id, at, windows)."""
    if not len(doc):
        return pd.DataFrame({"id": doc, "at": at, "windows": at})
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1)]
    head = np.flatnonzero(new)
    tail = np.r_[head[1:], len(doc)] - 1
    return pd.DataFrame({"id": doc[head], "at": at[head], "windows": at[tail] - at[head] + 1})


def _send_runs(documents: list[tuple[int, np.ndarray]], window: int, groups: int) -> pd.DataFrame:
    """Rows (group, runs, known) for some documents: the packed runs for each group of
    suffixes, and the packed places of runs that repeat one of these documents' runs."""
    documents.sort(key=lambda x: x[0])
    codes = np.concatenate([x[1] for x in documents])
    ids = np.array([x[0] for x in documents], np.int64)
    ends = np.cumsum([len(x[1]) for x in documents])
    start, windows, gram = window_runs(codes, ends, window)
    which = np.searchsorted(ends, start, side="right")
    doc, at = ids[which], start - np.r_[0, ends][which]
    first = _earliest_equal(codes, start, windows + window - 1)
    sent = first == np.arange(len(first))
    later = ~sent & ((doc != doc[first]) | (at != at[first]))
    group = ((gram * _FACTOR) >> np.uint64(33)) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    packed = []
    for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        new, known = part[sent[part]], part[later[part]]
        words = codes[_gather(start[new], windows[new] + window - 1)]
        packed.append((int(group[part[0]]), _pack(doc[new], at[new], windows[new], words), _pack(doc[known], at[known], windows[known], words[:0])))
    return pd.DataFrame(packed, columns=["group", "runs", "known"])


def repeated_ranges(docs: DataFrame, window: int) -> DataFrame:
    """Rows (id, at, windows): ``windows`` consecutive windows of document ``id``, the
    first at word ``at``, whose words start earlier in the corpus too. docs: id, text."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // GROUP_BYTES + 1)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, words = [], 0
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                codes = word_codes(text.split())
                if len(codes) >= window:
                    waiting.append((doc, codes))
                    words += len(codes)
                if words >= STEP_WORDS:
                    yield _send_runs(waiting, window, groups)
                    waiting, words = [], 0
        if waiting:
            yield _send_runs(waiting, window, groups)

    def grow(batch: pd.DataFrame) -> pd.DataFrame:
        doc, at, windows, codes = (np.concatenate(x) for x in zip(*map(_unpack, batch["runs"])))
        length = windows + window - 1
        place = _gather(np.cumsum(length) - length, windows)
        doc, at = np.repeat(doc, windows), _gather(at, windows)
        found = repeated_windows(doc, at, place, codes, window)
        known_doc, known_at, known, _ = (np.concatenate(x) for x in zip(*map(_unpack, batch["known"])))
        return _ranges(np.r_[doc[found], np.repeat(known_doc, known)], np.r_[at[found], _gather(known_at, known)])

    usable = docs.where("id is not null and text is not null").select("id", F.col("text").cast("binary").alias("text"))
    sent = usable.mapInPandas(send, "`group` long, runs binary, known binary")
    return sent.groupBy("group").applyInPandas(grow, "id long, at long, windows long")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Rows (``id_col``, n_words, n_removed, kept_text), one for each row of ``docs``.

    Every word goes that lies in a window of ``window`` consecutive words which also
    starts earlier: in a document with a smaller id, or earlier in the same one.
    Windows are judged on the input. Kept words are joined by one space. Null and
    empty texts have no words. A row without an id keeps all its words and removes
    none elsewhere; rows that repeat an id are judged alike. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ranges = repeated_ranges(rows, window).groupBy("id").agg(F.collect_list("at").alias("at"), F.collect_list("windows").alias("windows"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, at, windows in zip(batch["text"], batch["at"], batch["windows"]):
                words = (text or b"").split()
                kept = words
                if at is not None:
                    # Rows that share an id may differ in length.
                    at = np.minimum(at, len(words))
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, np.minimum(at + windows + window - 1, len(words)), -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"]).assign(id=batch["id"])

    whole = rows.select("id", F.col("text").cast("binary").alias("text")).join(ranges, "id", "left")
    return whole.mapInPandas(keep, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
