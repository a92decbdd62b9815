"""Near-duplicate vectors of one label, found through product quantisation.

The index is fitted on a sample: coarse centres, each with an inverted list of the
vectors next to it, and for the residuals a small codebook in each of several
subspaces. A vector looks for partners in its own list and in all lists whose border is
at most half as far as a partner can be: of two partners in different lists, one is always
that near to the border. There, its inner products with all codewords are tabled once,
and a partner's score is the sum of a few table entries. As the length of what the codes
leave out is stored, no partner is missed by them; those that can reach the threshold
are compared exactly.

A label's vectors lie in one task, its cell. Only a label with more vectors than a task shall
hold has several cells, of neighbouring lists. These are stored once, and each task that
compares two of them reads both, so disk grows with the vectors and not with the cells that
they search. A task holds the members of one cell at a time, and the vectors that search it
pass by in steps.

Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from io import BytesIO
from itertools import groupby
from math import isqrt, sqrt
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components, local_roots
from fleetlens.llm.saved import saved, stored
from fleetlens.llm.vectors import main_dimensions, matrix, usable

#: Vectors on which the index is fitted, about.
SAMPLE = 20_000
#: Centres, subspaces and codewords of each.
MOST_LISTS, SUBSPACES, CODEWORDS = 1024, 8, 256
#: Members of a cell, and numbers in their vectors, at most.
CELL_VECTORS, CELL_NUMBERS = 65_536, 8_000_000
#: Cells of large labels that are paired in one join, about; a label's cells stay together.
PART_CELLS = 16
#: Scores that are held at once, and vectors that search at once.
STEP_SCORES, STEP_VECTORS = 4_000_000, 4096


def cluster(points: np.ndarray, k: int, rng: np.random.Generator, passes: int = 8) -> np.ndarray:
    """Centres by k-means; fewer than ``k`` if there are fewer points."""
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(passes):
        nearest = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        count = np.bincount(nearest, minlength=len(centres))
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def rounded(numbers: np.ndarray) -> np.ndarray:
    """To 25 binary places. Inner products of such vectors up to unit length are exact, so they
    don't depend on the order of summation, and equal vectors get equal ones in every task."""
    return np.round(numbers * 2.0**25) / 2.0**25


@dataclass(frozen=True)
class Quantiser:
    centres: np.ndarray
    #: For each subspace its dimensions and its codewords.
    books: tuple[tuple[np.ndarray, np.ndarray], ...]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, seed: int) -> Quantiser:
        rng = np.random.default_rng(seed)
        centres = cluster(sample, lists, rng)
        # Along their main direction, so that lists with near numbers are mostly neighbours.
        middle = centres - centres.mean(axis=0)
        centres = rounded(centres[np.argsort(middle @ np.linalg.svd(middle, full_matrices=False)[2][0])])
        rest = sample - centres[cls(centres, ()).home(sample)]
        parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        return cls(centres, tuple((p, cluster(rest[:, p], CODEWORDS, rng)) for p in parts))

    def home(self, vectors: np.ndarray) -> np.ndarray:
        return (rounded(vectors) @ self.centres.T - (self.centres**2).sum(axis=1) / 2).argmax(axis=1)

    @cached_property
    def apart(self) -> np.ndarray:
        """Distances between the centres."""
        size = (self.centres**2).sum(axis=1)
        return np.sqrt(np.maximum(size[:, None] + size - 2 * self.centres @ self.centres.T, 0))

    def probes(self, vectors: np.ndarray, home: np.ndarray, reach: float) -> np.ndarray:
        """For each vector and list, whether the border to the list lies within ``reach``; it does for its own list."""
        power = vectors @ self.centres.T - (self.centres**2).sum(axis=1) / 2
        # Rounding must not leave out a list.
        return power[np.arange(len(vectors)), home][:, None] - power <= reach * self.apart[home] + 1e-5

    def nearer(self, queries: np.ndarray, members: np.ndarray, query: np.ndarray, member: np.ndarray, home: np.ndarray, centre: int) -> np.ndarray:
        """For pairs of a query from the list ``home`` and a member of the list ``centre``,
        whether the query is the one nearer to the border. Seen from the other list, the
        answer is the opposite, so each pair counts in one list."""
        size, found = (self.centres**2).sum(axis=1), np.zeros(len(query), bool)
        low, high = np.minimum(home, centre), np.maximum(home, centre)
        step = STEP_SCORES // queries.shape[1] // 4 + 1
        for at in range(0, len(query), step):
            part = slice(at, at + step)
            a, b = low[part], high[part]
            # The side on which the middle of the pair lies.
            beyond = ((queries[query[part]] + members[member[part]]) * (self.centres[b] - self.centres[a])).sum(axis=1) > size[b] - size[a]
            found[part] = beyond == (b == centre)
        return found

    def encode(self, vectors: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A codeword for each subspace, and the length of what the codes leave out."""
        rest = vectors - self.centres[home]
        codes = np.stack([(rest[:, p] @ book.T - (book**2).sum(axis=1) / 2).argmax(axis=1) for p, book in self.books], axis=1)
        left = rest.copy()
        for s, (p, book) in enumerate(self.books):
            left[:, p] -= book[codes[:, s]]
        return codes, np.linalg.norm(left, axis=1)

    def close(self, queries: np.ndarray, centre: int, members: np.ndarray, codes: np.ndarray, left: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, member) of unit vectors with a cosine of at least ``threshold``."""
        step = max(1, STEP_SCORES // max(len(members), 1))
        for start in range(0, len(queries), step):
            part = queries[start : start + step]
            score = np.repeat((part @ self.centres[centre])[:, None], len(members), axis=1)
            for s, (p, book) in enumerate(self.books):
                score += (part[:, p] @ book.T)[:, codes[:, s]]
            a, b = np.nonzero(score + left >= threshold - 1e-9)
            for at in range(0, len(a), STEP_SCORES // 8):
                x, y = a[at : at + STEP_SCORES // 8], b[at : at + STEP_SCORES // 8]
                exact = (part[x] * members[y]).sum(axis=1) >= threshold
                yield x[exact] + start, y[exact]


def unit(column: pd.Series, dimensions: int) -> np.ndarray:
    return at_length_one(matrix(column, dimensions))


def at_length_one(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


#: What is known of a vector besides its components; the first three name it in the results.
KNOWN = ["same1", "same2", "id", "copies", "home"]


def copies_joined(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for equal vectors, with the smallest id and the number of all."""
    alike = rows.groupby(["same1", "same2"], sort=False)
    return rows.drop_duplicates(["same1", "same2"]).assign(id=alike["id"].min().to_numpy(), copies=alike["copies"].sum().to_numpy())


def packed(rows: pd.DataFrame) -> bytes:
    """All vectors of a cell in one value, as short as they are."""
    out = BytesIO()
    np.savez(out, v=np.stack(rows["v"].to_numpy()), **{c: rows[c].to_numpy() for c in [*KNOWN, "roams"]})
    return out.getvalue()


def unpacked(cell: bytes) -> tuple[pd.DataFrame, np.ndarray]:
    """What is known of the vectors of a cell, and their components."""
    with np.load(BytesIO(cell)) as found:
        return pd.DataFrame({c: found[c] for c in [*KNOWN, "roams"]}), found["v"]


class Cell:
    """Members of one label, by list, and the links found so far."""

    def __init__(self, quantiser: Quantiser, threshold: float, rows: pd.DataFrame, vectors: np.ndarray):
        """``vectors`` have length one."""
        self.quantiser, self.threshold = quantiser, threshold
        self.reach = sqrt(2 - 2 * threshold) / 2
        order = np.argsort(rows["home"].to_numpy(), kind="stable")
        self.rows, self.vectors = rows[KNOWN].iloc[order], vectors[order]
        self.ids, self.copies, self.home = (self.rows[c].to_numpy() for c in ("id", "copies", "home"))
        steps = [slice(at, at + STEP_VECTORS) for at in range(0, len(order), STEP_VECTORS)]
        self.codes, self.left = map(np.concatenate, zip(*(quantiser.encode(self.vectors[part], self.home[part]) for part in steps)))
        self.links, self.root = np.zeros(len(order), np.int64), np.arange(len(order))

    def members(self) -> Iterator[pd.DataFrame]:
        """Links among the members themselves, and among the copies of each."""
        self.links += self.copies - 1
        yield from self.search(self.rows, self.vectors)

    def search(self, rows: pd.DataFrame, vectors: np.ndarray) -> Iterator[pd.DataFrame]:
        """Links of other vectors with members; the members' side is kept until ``rest``."""
        for at in range(0, len(rows), STEP_VECTORS):
            yield self._step(rows.iloc[at : at + STEP_VECTORS], vectors[at : at + STEP_VECTORS])

    def _step(self, rows: pd.DataFrame, vectors: np.ndarray) -> pd.DataFrame:
        ids, copies, home = (rows[c].to_numpy() for c in ("id", "copies", "home"))
        links, n = np.zeros(len(ids), np.int64), len(self.ids)
        # Members come first, so that each vector hangs below a member.
        root, open_, n_open = np.r_[self.root, n + np.arange(len(ids))], [], 0
        reached = self.quantiser.probes(vectors, home, self.reach)
        lists, starts = np.unique(self.home, return_index=True)
        for centre, start, end in zip(lists.tolist(), starts, [*starts[1:], n]):
            asks = np.flatnonzero(reached[:, centre])
            for q, m in self.quantiser.close(vectors[asks], centre, self.vectors[start:end], self.codes[start:end], self.left[start:end], self.threshold):
                q, m = asks[q], m + start
                # Both vectors of a pair find it; it counts once.
                once, far = ids[q] > self.ids[m], np.flatnonzero(home[q] != centre)
                once[far] = self.quantiser.nearer(vectors, self.vectors, q[far], m[far], home[q[far]], centre)
                q, m = q[once], m[once]
                np.add.at(links, q, self.copies[m])
                np.add.at(self.links, m, copies[q])
                open_.append((n + q, m))
                n_open += len(q)
                if n_open > STEP_SCORES // 8:
                    root, open_, n_open = self._joined(root, open_), [], 0
        root = self._joined(root, open_) if n_open else root
        self.root, seen = root[:n], links > 0
        return rows.loc[seen, KNOWN[:3]].assign(links=links[seen], root=self.ids[root[n:][seen]])

    @staticmethod
    def _joined(root: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        now = np.flatnonzero(root != np.arange(len(root)))
        a, b = map(np.concatenate, zip((now, root[now]), *pairs))
        return local_roots(len(root), a, b)

    def rest(self) -> pd.DataFrame:
        seen = self.links > 0
        return self.rows.loc[seen, KNOWN[:3]].assign(links=self.links[seen], root=self.ids[self.root[seen]])


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.93, seed: int = 7
) -> DataFrame:
    """Rows (``id_col``, n_links, component_id, kept), one for each row of ``vectors``.

    Rows with the same label link at a cosine of ``threshold`` or more. n_links: other
    rows linked directly; component_id: smallest id reachable over links; kept: whether
    that is the row's own. Rows with a null label link with nothing, nor do vectors that
    are null, zero, of another length than most, or hold null or non-finite components.
    No link is missed, however many dimensions there are.
    """
    dimensions = main_dimensions(vectors, vector_col)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
    if rows.schema["v"].dataType.elementType.typeName() != "float":  # these stay as short as they are
        rows = rows.withColumn("v", F.col("v").cast("array<double>"))
    good = usable(F.col("v"), dimensions) & F.col("label").isNotNull() & F.col("id").isNotNull()
    # Two hashes of label and vector stand for both.
    same = [F.when(good, F.xxhash64(F.lit(i), "label", F.col("v").cast("array<double>"))).alias(f"same{i}") for i in (1, 2)]
    keyed = rows.select("*", *same)
    alike = keyed.where("same1 is not null")
    total = alike.agg(F.approx_count_distinct("same1")).first()[0]
    if not total:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    quantiser = _fitted(alike, total, dimensions, seed)
    found = _class_links(_at_home(alike.withColumn("label", F.xxhash64("label")), quantiser), total, quantiser, threshold)
    reached = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("same1", "same2").agg(F.min("id").alias("first"), F.sum("links").alias("n_links"))
    known = links.join(reached, F.col("first") == F.col("node"), "left").select("same1", "same2", "n_links", F.coalesce("component", "first").alias("component_id"))
    out = keyed.select("id", "same1", "same2").join(known, ["same1", "same2"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _fitted(rows: DataFrame, total: int, dimensions: int, seed: int) -> Quantiser:
    """An index fitted on a sample of the different vectors."""
    share = F.pmod(F.xxhash64(F.lit(seed), "same1"), F.lit(1_000_000)) < 1_000_000 * SAMPLE / total
    picked = rows.where(share).groupBy("same1", "same2").agg(F.first("v").alias("v")).select("v").toPandas()
    sample = unit(picked["v"] if len(picked) else rows.select("v").limit(1).toPandas()["v"], dimensions)
    return Quantiser.fit(sample, min(isqrt(total) + 1, MOST_LISTS), seed)


def _at_home(rows: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Vectors with the list next to each. Copies that are read together become one row, so
    that a very frequent vector is no burden to the task that holds it."""
    shared, dimensions = rows.sparkSession.sparkContext.broadcast(quantiser), quantiser.centres.shape[1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = copies_joined(batch)
            homes = [shared.value.home(unit(batch["v"].iloc[i : i + STEP_VECTORS], dimensions)) for i in range(0, len(batch), STEP_VECTORS)]
            if homes:
                yield batch.assign(home=np.concatenate(homes))

    kind = rows.schema["v"].dataType.simpleString()
    return rows.select("same1", "same2", "id", F.lit(1).cast("long").alias("copies"), "label", "v").mapInPandas(place, f"same1 long, same2 long, id long, copies long, label long, v {kind}, home int")


def cell_size(dimensions: int) -> int:
    return max(1, min(CELL_VECTORS, CELL_NUMBERS // dimensions))


def in_cells(classes: DataFrame, quantiser: Quantiser, threshold: float) -> DataFrame:
    """Each vector once, with the cell of its label that holds it.

    part: 0 for a label with one cell, else a number that few labels share; roams: whether
    the vector searches other cells too."""
    shared, dimensions = classes.sparkSession.sparkContext.broadcast(quantiser), quantiser.centres.shape[1]
    most = cell_size(dimensions)
    sizes = saved(classes.groupBy("label", "home").count())
    large = [r["label"] for r in sizes.groupBy("label").agg(F.sum("count").alias("count")).where(F.col("count") > most).collect()]
    if not large:
        return classes.select("*", F.lit(0).alias("cell"), F.lit(0).alias("part"), F.lit(False).alias("roams"))
    # The vectors of a large label stand in a row, list by list; each cell is a stretch of it.
    starts = {label: np.zeros(len(quantiser.centres) + 1, np.int64) for label in large}
    for r in sizes.where(F.col("label").isin(large)).collect():
        starts[r["label"]][r["home"] + 1] = r["count"]
    starts = {label: np.cumsum(counts) for label, counts in starts.items()}
    before = np.cumsum([0, *((start[-1] - 1) // most + 1 for start in starts.values())])
    parts = {label: 1 + n // PART_CELLS for label, n in zip(starts, before.tolist())}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            is_large = batch["label"].isin(large)
            yield batch[~is_large].assign(cell=0, part=0, roams=False).drop(columns="place")
            for label, rows in batch[is_large].groupby("label"):
                start = starts[label]
                for at in range(0, len(rows), STEP_VECTORS):
                    part = rows.iloc[at : at + STEP_VECTORS]
                    home = part["home"].to_numpy()
                    cell = (start[home] + part["place"].to_numpy() % (start[home + 1] - start[home])) // most
                    reached = shared.value.probes(unit(part["v"], dimensions), home, sqrt(2 - 2 * threshold) / 2)
                    # Lists that have members in other cells.
                    beyond = (start[:-1] < start[1:]) & ((start[:-1] < cell[:, None] * most) | (start[1:] > (cell[:, None] + 1) * most))
                    yield part.assign(cell=cell, part=parts[label], roams=(reached & beyond).any(axis=1)).drop(columns="place")

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    # Equal vectors have the same place, whichever their ids.
    placed = classes.withColumn("place", F.pmod(F.xxhash64("v"), F.lit(2**62)))
    return placed.mapInPandas(deal, f"{columns}, cell int, part int, roams boolean")


def _class_links(classes: DataFrame, total: int, quantiser: Quantiser, threshold: float) -> DataFrame:
    """Rows (same1, same2, id, links, root): linked rows that a task found for a class, and a class it is joined with."""
    spark, dimensions = classes.sparkSession, quantiser.centres.shape[1]
    shared, links = spark.sparkContext.broadcast(quantiser), "same1 long, same2 long, id long, links long, root long"

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links inside each cell. Cells of large labels follow as a whole."""
        steps = (step for batch in batches for step in copies_joined(batch).groupby(["part", "label", "cell"], sort=False))
        for (part, label, number), found in groupby(steps, itemgetter(0)):
            rows = copies_joined(pd.concat(map(itemgetter(1), found)))
            cell = Cell(shared.value, threshold, rows, unit(rows["v"], dimensions))
            for some in cell.members():
                yield some.assign(part=0, label=label, cell=number, vectors=None)
            yield cell.rest().assign(part=0, label=label, cell=number, vectors=None)
            if part:
                yield pd.DataFrame({"same1": [0], "same2": 0, "id": 0, "links": 0, "root": 0, "part": part, "label": label, "cell": number, "vectors": [packed(rows)]})

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links of the vectors of one cell with those of another."""
        cell, of = None, None
        for batch in batches:
            for label, number, members, others in batch.itertuples(index=False):
                if (label, number) != of:
                    if cell:
                        yield cell.rest()
                    rows, vectors = unpacked(members)
                    cell, of = Cell(shared.value, threshold, rows, at_length_one(vectors)), (label, number)
                rows, vectors = unpacked(others)
                roams = rows["roams"].to_numpy()
                yield from cell.search(rows[roams], at_length_one(vectors[roams]))
        if cell:
            yield cell.rest()

    # Many partitions, so that large cells seldom share one.
    tasks = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * total // cell_size(dimensions))
    cells = in_cells(classes, quantiser, threshold).repartition(tasks, "label", "cell")
    # Copies come one after another, so that few are held at once.
    cells = cells.sortWithinPartitions("label", "cell", "same1", "same2")
    found = stored(cells.mapInPandas(within, f"{links}, part int, label long, cell int, vectors binary"), "part")
    pairs = []
    for r in found.where("part > 0").select("part").distinct().collect():
        held = found.where(F.col("part") == r["part"]).select("label", "cell", "vectors")
        others = held.select(F.col("label").alias("label2"), F.col("cell").alias("cell2"), F.col("vectors").alias("others"))
        # Each task reads the cells that it compares; a shuffle would write each as often as it is compared.
        both = held.join(others.hint("shuffle_replicate_nl"), (F.col("label") == F.col("label2")) & (F.col("cell") != F.col("cell2")))
        pairs.append(both.select("label", "cell", "vectors", "others").mapInPandas(across, links))
    inside = found.where("part = 0").select("same1", "same2", "id", "links", "root")
    return inside.unionByName(saved(reduce(DataFrame.unionByName, pairs))) if pairs else inside
