"""Vector operators against brute force, with vectors that take no part."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import vector_dedup
from fleetlens.llm.components import local_roots
from fleetlens.llm.vector_dedup import near_duplicate_vectors
from fleetlens.llm.vector_search import nearest_neighbours

ODD = [None, [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] + [1.0] * 31, [1.0] * 5, []]


@pytest.fixture(scope="module")
def table(spark):
    """Loose vectors, tight groups, equal ones, and vectors without a label."""
    rng = np.random.default_rng(2)
    v = rng.normal(size=(400, 32))
    v[200:300] = v[np.arange(100) % 9] + rng.normal(size=(100, 32)) * 0.2
    v[300:350] = v[3]
    label = [None if i % 50 == 49 else i % 3 for i in range(400)]
    rows = [(i, x, y) for i, (x, y) in enumerate(zip(v.tolist(), label))] + [(1000 + i, x, 1) for i, x in enumerate(ODD)]
    return v, label, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)


def test_near_duplicate_vectors(table):
    v, label, rows = table
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in label] for a in label])
    near = (unit @ unit.T >= 0.93) & same & ~np.eye(len(v), dtype=bool)
    roots = local_roots(len(v), *np.nonzero(near))
    want = {i: (near[i].sum(), roots[i], roots[i] == i) for i in range(len(v))} | {1000 + i: (0, 1000 + i, True) for i in range(len(ODD))}
    got = {r[0]: tuple(r[1:]) for r in near_duplicate_vectors(rows).collect()}
    assert got.keys() == want.keys() and near.sum() > 500
    assert np.mean([got[i] == want[i] for i in want]) > 0.99
    assert near_duplicate_vectors(rows.limit(0)).count() == 0


def test_links_across_lists(spark):
    """Many dimensions, of which the vectors use few: pairs just above the threshold lie on both sides of borders."""
    rng = np.random.default_rng(4)
    v = rng.normal(size=(1500, 12))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    aside = rng.normal(size=v.shape)
    aside -= (aside * v).sum(axis=1, keepdims=True) * v
    v = np.r_[v, 0.935 * v + np.sqrt(1 - 0.935**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)]
    v = v @ np.linalg.qr(rng.normal(size=(768, 12)))[0].T
    near = (v @ v.T >= 0.93) & ~np.eye(len(v), dtype=bool)
    roots = local_roots(len(v), *np.nonzero(near))
    rows = spark.createDataFrame([(i, x, 1) for i, x in enumerate(v.tolist())], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(rows).collect()}
    assert got == {i: (near[i].sum(), roots[i]) for i in range(len(v))}


def test_nearest_neighbours(table):
    v, _, rows = table
    scores = np.array([[(a * b).sum() for b in v] for a in v[::20]])
    want = {}
    for q, row in zip(range(0, 400, 20), scores):
        row[q] = -np.inf
        want[q] = np.lexsort((np.arange(400), -row))[:20].tolist()
    got = nearest_neighbours(rows, F.col("vec_id") % 20 == 0).toPandas().sort_values(["query_id", "rank"])
    found = got.groupby("query_id")["vec_id"].apply(list).to_dict()
    assert found.keys() == want.keys()
    assert np.mean([len(set(found[q]) & set(want[q])) / 20 for q in want]) > 0.99
    few = nearest_neighbours(rows.where("vec_id in (0, 1, 2, 1000)"), F.col("vec_id") == 0)
    assert few.count() == 2 and nearest_neighbours(rows.limit(0), F.lit(True)).count() == 0


def test_cells_of_a_large_label(table, monkeypatch):
    """A label with more vectors than a task holds is cut into cells, and all rows stay the same."""
    _, _, rows = table
    want = sorted(map(tuple, near_duplicate_vectors(rows).collect()))
    monkeypatch.setattr(vector_dedup, "CELL_VECTORS", 37)
    monkeypatch.setattr(vector_dedup, "STEP_VECTORS", 10)
    assert sorted(map(tuple, near_duplicate_vectors(rows).collect())) == want


def test_vectors_are_sent_once(spark):
    """Vectors without structure, whose neighbourhoods cross many lists."""
    v = np.random.default_rng(5).normal(size=(3000, 32))
    rows = spark.createDataFrame([(i, 1, i % 5, 1, x, i % 7) for i, x in enumerate(v.tolist())], "id long, copies long, label long, n int, v array<double>, home int")
    sent = vector_dedup.in_cells(rows, vector_dedup.Quantiser.fit(v / np.linalg.norm(v, axis=1, keepdims=True), 7, 1), 0.93)
    assert sent.count() == 3000


def test_large_labels_are_sent_once(spark, monkeypatch):
    """A label of many cells, most of which its vectors search."""
    v = np.random.default_rng(5).normal(size=(3000, 32))
    rows = spark.createDataFrame([(i, 1, 1, x) for i, x in enumerate(v.tolist())], "id long, copies long, label long, v array<double>")
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    quantiser = vector_dedup.Quantiser.fit(unit, 7, 1)
    home = spark.createDataFrame(list(enumerate(quantiser.home(unit).tolist())), "id long, home int")
    monkeypatch.setattr(vector_dedup, "CELL_VECTORS", 100)
    sent = vector_dedup.in_cells(rows.join(home, "id"), quantiser, 0.93)
    assert sent.count() == 3000 and sent.select("cell").distinct().count() == 30
