"""Queries on the small tables: one row for each input row, and digests of what the operators return."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import queries


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_document_secrets(spark, folder):
    folder = folder.replace("sf0.001", "sf0.01")  # the smallest table that holds secrets
    rows = queries.document_secrets(spark, folder).collect()
    assert len(rows) == queries.documents(spark, folder).count()
    for r in rows:
        base = [s for s in r.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert r.n_assign + r.n_access + r.n_hex == len(base)
    assert any(r.spans for r in rows)


def test_unrepeated_words(spark, folder):
    rows = queries.unrepeated_words(spark, folder).collect()
    texts = {r.doc_id: r.text.encode() for r in queries.documents(spark, folder).collect()}
    whole = [r for r in rows if not r.n_removed]
    assert whole and all(r.kept_sha256 == hashlib.sha256(b" ".join(texts[r.doc_id].split())).hexdigest() for r in whole)


def test_document_languages(spark, folder):
    rows = queries.document_languages(spark, folder).toPandas().merge(queries.documents(spark, folder).select("doc_id", "lang").toPandas(), on="doc_id")
    held_out = rows[rows["held_out"]]
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.95


def test_repeated_ids_keep_their_texts(spark):
    stone, river = "a stone by the silver river under the old bridge", "every second train runs through the green mountain"
    rows = [(5, stone), (5, river), (5, river), (3, stone), (7, "paper and light"), (None, stone)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, stone), (5, river), (7, "paper and light"), (None, stone)], key=str)


def test_pipeline(spark, folder):
    ids = {r.doc_id for r in queries.documents(spark, folder).select("doc_id").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and {r.doc_id for r in rows} <= ids and all(r.n_pieces == len(r.pieces) > 0 for r in rows)


def test_stages_keep_columns_named_like_their_own(spark, folder):
    """Every stage but the last gives back the columns of its input, whatever their names."""
    names = ["copy", "copies", "first", "key", "id", "doc", "of", "component_id", "secrets", "p", "row", "size", "col", "kinds"]
    docs = queries.documents(spark, folder)
    wide = docs.select("*", *[F.col("doc_id").alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, wide, folder)
        assert found.columns == wide.columns, name
        rows = found.select("doc_id", *names).collect()
        assert rows and all(set(r) == {r.doc_id} for r in rows), name


def test_languages_are_predicted_once(spark, capsys):
    """The pipeline filters by the predicted language and also names it."""
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("the dog", None), ("12", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.known_language(spark, docs, "")
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {r.doc_id: r.lang for r in found.collect()} == {0: "en", 1: "de", 2: "en"}
