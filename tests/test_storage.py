"""A stored table that can't be read stops a job; it never counts as an empty one."""

import pytest
from pyspark.sql import functions as F

from fleetlens.sources.booking_store import BookingStore
from fleetlens.sources.merged_table import MergedTable
from fleetlens.storage import existing_table


def test_missing_table_is_none(spark, tmp_path):
    assert existing_table(spark, str(tmp_path / "nothing")) is None
    assert existing_table(spark, str(tmp_path)) is None


def test_unreadable_list_of_parts_stops_the_merge(spark, tmp_path):
    merges = tmp_path / "merges" / "merge=1"
    merges.mkdir(parents=True)
    (merges / "part-0.parquet").write_bytes(b"made-up bytes that are no Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        BookingStore(spark, str(tmp_path)).merge(spark.range(1))
    assert [p.name for p in tmp_path.iterdir()] == ["merges"]


def numbers(spark, *rows):
    return spark.createDataFrame(rows, "k long, n long")


def highest(spark, path):
    return MergedTable(spark, str(path), "k", lambda rows: rows.groupBy("k").agg(F.max("n").alias("n")), parts=8)


def files(path):
    return {p for p in path.rglob("*.parquet")}


def test_merge_rewrites_only_the_parts_it_changes(spark, tmp_path):
    table = highest(spark, tmp_path)
    assert table.current() is None
    table.merge(numbers(spark, *[(i, 1) for i in range(200)]))
    before = files(tmp_path / "rows")
    merged = table.merge(numbers(spark, (5, 7), (5, 3)))
    assert {tuple(r) for r in merged.collect()} == {(i, 7 if i == 5 else 1) for i in range(200)}
    assert before < files(tmp_path / "rows") and len({p.parent for p in files(tmp_path / "rows") - before}) == 1
    assert len(table.unused()) == 1 and table.unused()[0].split("rows/")[1] in str(sorted(before))
    assert highest(spark, tmp_path).current().count() == 200


def test_merge_that_ends_early_changes_nothing(spark, tmp_path):
    """The parts of a run are written, but its list of parts is missing or not finished."""
    table = highest(spark, tmp_path)
    table.merge(numbers(spark, (1, 1), (2, 1)))
    lost = tmp_path / "rows" / "run=r0" / "part=0"
    lost.mkdir(parents=True)
    (lost / "part-0.parquet").write_bytes(b"made-up bytes of an unfinished file")
    (tmp_path / "merges" / "merge=2" / "_temporary").mkdir(parents=True)
    assert {tuple(r) for r in table.current().collect()} == {(1, 1), (2, 1)}
    assert {tuple(r) for r in table.merge(numbers(spark, (2, 5))).collect()} == {(1, 1), (2, 5)}


def test_merging_nothing(spark, tmp_path):
    table = highest(spark, tmp_path)
    assert table.merge(numbers(spark)).collect() == []
    table.merge(numbers(spark, (1, 1)))
    assert [tuple(r) for r in table.merge(numbers(spark)).collect()] == [(1, 1)]
