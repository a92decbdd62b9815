"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered index.

Each text becomes a 64-bit fingerprint. Fingerprints that differ in few bits are
found in groups that agree on a masked bit pattern: with d differing bits allowed,
the free bits are cut into d + 1 parts, and any two close fingerprints agree on
one of them. A group that is still too large for one task is cut again on its
remaining free bits, so a mass of near copies is spread over many groups.

Within a group the fingerprints stand in Gray order, which puts similar ones side
by side. Upper nodes of the index hold the bits that all fingerprints below them
share; a search adds up differences on the way down and leaves a node as soon as
they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components, local_roots
from fleetlens.llm.saved import saved

SEED = 42
#: Children of an index node.
FAN = 8
#: Fingerprints of one group that a task searches together; larger groups are cut.
GROUP_LIMIT = 4096
#: Fingerprints that one task gathers.
TASK_ROWS = 200_000
#: Pairs that one step of a search holds at most.
STEP_PAIRS = 4_000_000
#: Shingles that are counted at once.
STEP_SHINGLES = 500_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the word shingles of a UTF-8 text, A-Z lower-cased; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [tuple(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), STEP_SHINGLES):
        part = hashes[i : i + STEP_SHINGLES].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text: str, shingle: int, name: str) -> DataFrame:
    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Only one text at a time is copied out of the batch.
            yield pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return docs.withColumn(name, simhash(F.col(text).cast("binary")))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_links(group: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) between positions that join all codes of one group number
    that lie within ``max_bits`` of each other, directly or over others."""
    order = np.lexsort((gray_rank(codes), group))
    group, codes = group[order], codes[order]
    n = len(codes)
    first = np.r_[True, group[1:] != group[:-1]] if n else np.zeros(0, bool)
    start = np.flatnonzero(first)
    size = np.diff(np.r_[start, n])
    # Level by level upwards: shared ones, shared zeros' complement, children, last position below.
    ones, any_ones, last, within = codes, codes, np.arange(n), np.arange(n) - np.repeat(start, size)
    levels = []
    while len(ones) > len(start):
        cut = np.flatnonzero(within % FAN == 0)
        children = np.diff(np.r_[cut, len(ones)])
        levels.append((ones, ones ^ any_ones, last, cut, children))
        ones, any_ones = np.bitwise_and.reduceat(ones, cut), np.bitwise_or.reduceat(any_ones, cut)
        last, within = last[cut + children - 1], within[cut] // FAN
    if not levels:
        return order[:0], order[:0]
    top_open = ones ^ any_ones
    found_a, found_b = [order[:0]], [order[:0]]
    reach = np.cumsum(np.repeat(size, size))
    queries = np.arange(n)
    for part in np.split(queries, np.searchsorted(reach, np.arange(STEP_PAIRS, reach[-1], STEP_PAIRS), side="right")):
        query, node, differing = part, np.repeat(np.arange(len(start)), size)[part], np.zeros(len(part), np.int64)
        open_bits = top_open
        for ones_below, open_below, last_below, cut, children in reversed(levels):
            count = children[node]
            parent = np.repeat(np.arange(len(node)), count)
            child = np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count) + cut[node][parent]
            query, above, differing = query[parent], open_bits[node[parent]], differing[parent]
            later = last_below[child] > query
            query, above, differing, child = query[later], above[later], differing[later], child[later]
            newly_shared = above & ~open_below[child]
            differing = differing + np.bitwise_count((codes[query] ^ ones_below[child]) & newly_shared)
            near = differing <= max_bits
            query, node, differing, open_bits = query[near], child[near], differing[near], open_below
        root = local_roots(n, query, node)
        moved = np.flatnonzero(root != queries)
        found_a.append(moved)
        found_b.append(root[moved])
    root = local_roots(n, np.concatenate(found_a), np.concatenate(found_b))
    moved = np.flatnonzero(root != queries)
    return order[moved], order[root[moved]]


def _parts(mask: int, n: int) -> list[int]:
    """The fixed bits of ``mask`` plus each of ``n`` parts of its free bits."""
    free = [i for i in range(64) if not mask >> i & 1]
    return [mask | sum(1 << i for i in part.tolist()) for part in np.array_split(free, n)]


def _long(mask: int) -> Column:
    """A mask of 64 bits as Spark's signed long."""
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def close_fingerprints(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the ids of ``codes`` (id, code; codes distinct) that
    connect all codes at ``max_bits`` or fewer differing bits."""

    def search(batch: pa.Table) -> pa.Table:
        fixed = np.column_stack([batch["mask"].to_numpy(), batch["pattern"].to_numpy()])
        order = np.lexsort((fixed[:, 1], fixed[:, 0]))
        new = np.r_[True, (fixed[order][1:] != fixed[order][:-1]).any(axis=1)]
        group = np.empty(len(fixed), np.int64)
        group[order] = np.cumsum(new)
        a, b = close_links(group, batch["code"].to_numpy().view(np.uint64), max_bits)
        ids = batch["id"].to_numpy()
        return pa.table({"a": ids[a], "b": ids[b]})

    spark = codes.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), codes.count() * (max_bits + 1) // TASK_ROWS + 1)
    masks, links, open_groups = [0], None, codes.withColumn("mask", F.lit(0).cast("long"))
    while True:
        finer = {m: _parts(m, max_bits + 1) for m in masks}
        choices = F.create_map(*[c for m, parts in finer.items() for c in (_long(m), F.array(*map(_long, parts)))])
        masks = sorted({p for parts in finer.values() for p in parts})
        groups = open_groups.select("id", "code", F.explode(choices[F.col("mask")]).alias("mask")).withColumn("pattern", F.col("code").bitwiseAND(F.col("mask")))
        large = saved(groups.groupBy("mask", "pattern").count().where(F.col("count") > GROUP_LIMIT).drop("count"))
        can_cut = bin(min(masks, key=lambda m: bin(m).count("1"))).count("1") < 52 and not large.isEmpty()
        ready = groups.join(large, ["mask", "pattern"], "left_anti") if can_cut else groups
        task = F.pmod(F.xxhash64("mask", "pattern"), F.lit(tasks))
        found = ready.groupBy(task.alias("task")).applyInArrow(search, "a long, b long")
        links = found if links is None else links.unionByName(found)
        if not can_cut:
            return links
        open_groups = groups.join(large, ["mask", "pattern"]).select("id", "code", "mask")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Rows (``id_col``, fingerprint, component_id), one for each row of ``docs``.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are linked;
    component_id is the smallest id reachable over links. Null and empty texts have
    the fingerprint zero and are linked like any other. Rows that repeat an id or a
    text are all returned. A row without an id gets a fingerprint, but no component.
    Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    coded = saved(with_fingerprint(rows, "text", shingle, "code").select("id", "code"))
    classes = saved(coded.where("id is not null").groupBy("code").agg(F.min("id").alias("id")))
    # Rows that repeat an id under other texts make several codes share it: their codes are linked.
    reached = connected_components(close_fingerprints(classes, max_bits))
    grouped = classes.join(reached, classes["id"] == reached["node"], "left").select("code", F.coalesce("component", "id").alias("component_id"))
    return coded.join(grouped, "code", "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
