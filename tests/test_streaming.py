"""Incremental jobs over small landed parts, with a restart after each part:
the final tables equal the batch facts."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from compare import assert_frames_match
from conftest import data_root
from feeds import booking, make_feeds, shift
from fleetlens import jobs
from fleetlens.plans import facts
from fleetlens.sources.tables import Feeds, read_table
from fleetlens.storage import shared_dir
from fleetlens.streaming import km as km_stream
from fleetlens.streaming import sessions as session_stream


def _land(table, order, landing, parts, start):
    lo, hi = table.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = table.filter((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(landing, f"part{i:04d}"))
        start().awaitTermination()


def test_session_stream_equals_batch(spark, tmp_path):
    root = data_root("sf0.001")
    shifts = read_table(spark, root, "driver_shifts")
    static = Feeds.load(spark, root)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(shifts, "exportRow", landing, 3,
          lambda: session_stream.start_session_stream(spark, f"{landing}/*", shifts.schema, static, out))
    # a restart with nothing new changes nothing
    session_stream.start_session_stream(spark, f"{landing}/*", shifts.schema, static, out).awaitTermination()
    got = session_stream.session_table(spark, out)
    want = jobs.session_fact(spark, root)
    assert_frames_match(got.select(*want.columns).toPandas(), want.toPandas())
    daily = session_stream.daily_table(spark, out)
    batch_daily = jobs.daily_kpi(spark, root).filter("d_sessions > 0").select(*daily.columns)
    assert_frames_match(daily.toPandas(), batch_daily.toPandas())


def test_km_stream_equals_batch(spark, tmp_path):
    root = data_root("sf0.001")
    sheets = read_table(spark, root, "km_sheets")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(sheets, "sheet_id", landing, 2, lambda: km_stream.start_km_stream(spark, f"{landing}/*", sheets.schema, out))
    assert_frames_match(km_stream.km_table(spark, out).toPandas(), jobs.km_long(spark, root).toPandas())


def test_replayed_batch_is_idempotent(spark, tmp_path):
    """A micro-batch run again with the same id (as after a failure between
    its writes and the checkpoint commit) leaves the output unchanged."""
    root = data_root("sf0.001")
    shifts = read_table(spark, root, "driver_shifts")
    static = Feeds.load(spark, root)
    paths = session_stream.SessionStreamPaths(str(tmp_path / "out"))
    lo, hi = shifts.agg(F.min("exportRow"), F.max("exportRow")).first()
    mid = (lo + hi) // 2
    first, second = shifts.filter(F.col("exportRow") <= mid), shifts.filter(F.col("exportRow") > mid)
    bookings = session_stream.prepared_bookings(static.bookings, paths)
    session_stream.process_batch(first, 0, static, bookings, paths)
    session_stream.process_batch(second, 1, static, bookings, paths)
    session_stream.process_batch(second, 1, static, bookings, paths)  # replay
    got = session_stream.session_table(spark, paths.root)
    want = jobs.session_fact(spark, root)
    assert_frames_match(got.select(*want.columns).toPandas(), want.toPandas())


def test_bookings_are_prepared_once_and_read_in_parts(spark, tmp_path):
    export, paths = str(tmp_path / "bookings"), session_stream.SessionStreamPaths(str(tmp_path / "out"))
    bookings = read_table(spark, data_root("sf0.001"), "bookings")
    bookings.write.parquet(export)
    table = session_stream.prepared_bookings(spark.read.parquet(export), paths)
    assert session_stream.prepared_bookings(spark.read.parquet(export), paths).path == table.path
    assert len(list((tmp_path / "out").glob("bookings-*/merges/merge=*"))) == 1
    one = table.current().select("b_uid").limit(1)
    opened = table.holding(F.col("b_uid"), one)
    assert len(opened.inputFiles()) == 1 < len(table.current().inputFiles()) and opened.join(one, "b_uid").count() == 1
    bookings.limit(5).write.mode("append").parquet(export)  # a newer export
    assert session_stream.prepared_bookings(spark.read.parquet(export), paths).path != table.path


def test_bookings_are_written_once_when_prepared(spark, tmp_path):
    copies = Path(shared_dir(spark).removeprefix("file:"), "fleetlens-tables")
    before = set(copies.glob("*"))
    bookings = make_feeds(spark, [], [booking(u) for u in ("B1", "B2", "B2", "B3")]).bookings
    table = session_stream.prepared_bookings(bookings, session_stream.SessionStreamPaths(str(tmp_path / "out")))
    assert set(copies.glob("*")) == before
    assert sorted(r.b_uid for r in table.current().collect()) == ["B1", "B2", "B3"]


def test_claimed_activities_do_not_meet_bookings_again(spark, tmp_path, monkeypatch):
    feeds = make_feeds(spark, [shift(i, bookingUid=f"B{i}", bookingFromTime="2024-06-03 10:00:00") for i in range(3)], [booking(f"B{i}") for i in range(3)])
    paths = session_stream.SessionStreamPaths(str(tmp_path / "out"))
    bookings = session_stream.prepared_bookings(feeds.bookings, paths)
    met, join = [], facts.with_booking_columns
    monkeypatch.setattr(facts, "with_booking_columns", lambda acts, dim: met.append(acts.count()) or join(acts, dim))
    for batch_id in range(2):  # the same export lands twice
        session_stream.process_batch(feeds.shifts, batch_id, feeds, bookings, paths)
    assert met == [3, 0] and session_stream.session_table(spark, paths.root).count() == 3


def test_stored_bookings_are_joined_in_place(spark, tmp_path, capsys):
    bookings = read_table(spark, data_root("sf0.001"), "bookings")
    paths = session_stream.SessionStreamPaths(str(tmp_path / "it's out"))
    table = session_stream.prepared_bookings(bookings, paths)
    want = {r.b_uid for r in table.current().collect()}
    bookings.select(F.col("uid").alias("booking_uid")).distinct().write.parquet(str(tmp_path / "keys"))
    keys = spark.read.parquet(str(tmp_path / "keys"))

    def joined():
        return facts.with_booking_columns(keys.hint("merge"), session_stream.prepared_bookings(bookings, paths).holding(F.col("booking_uid"), keys))

    capsys.readouterr()
    joined().explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1  # only the keys move
    assert {r.booking_uid for r in joined().collect()} == want and len(want) > 500
    # The catalog of a new session knows nothing of the stored rows, which are found all the same.
    for folder in tmp_path.glob("*/bookings-*/rows/run=*"):
        spark.sql(f"DROP TABLE {folder.name.removeprefix('run=')}")
    assert {r.booking_uid for r in joined().collect()} == want
