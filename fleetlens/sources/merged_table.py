"""A stored table that new rows are merged into, part by part.

Rows are dealt over parts by a hash of their key. A merge reads and rewrites only the
parts that its rows fall into; all others stay as they are on disk. What the table
consists of stands in a small list of parts, which each merge writes anew as its last
step, in one file. A merge that ends early has therefore changed nothing, and can be
repeated.

Replaced parts stay on disk, so readers that began earlier aren't disturbed; ``unused``
names them for the clean-up of the storage. One merge at a time: the lists of two that
run together are told apart, and the table then refuses to be read.

``BucketedTable`` is for rows that are merged once and joined by their key many times.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.storage import cut_lineage, existing_table


class MergedTable:
    """``fold`` makes the stored rows out of old and new input rows; it must not depend on
    their order, and must work for each key by itself. ``unfold`` turns stored rows back
    into input rows. ``parts`` counts only when the table is new."""

    def __init__(self, spark: SparkSession, path: str, key: str, fold: Callable[[DataFrame], DataFrame],
                 unfold: Callable[[DataFrame], DataFrame] = lambda stored: stored, parts: int = 64):
        self.spark, self.path, self.key, self.parts = spark, path.rstrip("/"), key, parts
        self.fold, self.unfold = fold, unfold

    def _runs(self) -> tuple[int, dict[int, str]]:
        """Number of the last merge, and for each part the run that wrote it."""
        lists = existing_table(self.spark, f"{self.path}/merges")
        if lists is None:
            return 0, {}
        last = lists.agg(F.max("merge")).first()[0]
        entries = lists.filter(F.col("merge") == last).collect()
        self.parts = entries[0]["parts"]
        runs = {e["part"]: e["run"] for e in entries}
        if len(runs) < len(entries):
            raise RuntimeError(f"two merges into {self.path} ran at the same time")
        return last, runs

    def _read(self, runs: dict[int, str]) -> DataFrame | None:
        folders = [f"{self.path}/rows/run={run}/part={part}" for part, run in sorted(runs.items())]
        return self.spark.read.option("basePath", f"{self.path}/rows").parquet(*folders).drop("run", "part") if folders else None

    def _read_for_join(self, runs: dict[int, str]) -> DataFrame | None:
        return self._read(runs)

    def current(self) -> DataFrame | None:
        """The table, or None before the first merge."""
        return self._read(self._runs()[1])

    def holding(self, keys: Column, rows: DataFrame) -> DataFrame:
        """The parts of the table that can hold the ``keys`` of some rows. Few keys open few
        parts. The table must have been merged into before."""
        runs = self._runs()[1]
        wanted = {r["part"] for r in rows.select(self._part(keys).alias("part")).distinct().collect()}
        found = self._read_for_join({part: run for part, run in runs.items() if part in wanted})
        return self._read(runs).limit(0) if found is None else found

    def unused(self) -> list[str]:
        """Folders below the path that hold replaced parts."""
        lists = existing_table(self.spark, f"{self.path}/merges")
        runs = self._runs()[1]
        named = set() if lists is None else {(r["part"], r["run"]) for r in lists.select("part", "run").distinct().collect()}
        return sorted(f"{self.path}/rows/run={run}/part={part}" for part, run in named - set(runs.items()))

    def _part(self, key: Column | None = None) -> Column:
        return F.pmod(F.xxhash64(self.key if key is None else key), F.lit(self.parts)).cast("int")

    def _write(self, folded: DataFrame) -> str:
        run = f"r{uuid.uuid4().hex}"
        folded.withColumn("part", self._part()).hint("rebalance", F.col("part")).write.partitionBy("part").parquet(f"{self.path}/rows/run={run}")
        return run

    def merge(self, rows: DataFrame) -> DataFrame:
        """Merge input rows and return the table."""
        last, runs = self._runs()
        if runs:
            rows = cut_lineage(rows)
            touched = {r["part"] for r in rows.select(self._part().alias("part")).distinct().collect()}  # at most ``parts``
            if not touched:
                return self._read(runs)
            old = self._read({part: run for part, run in runs.items() if part in touched})
            run = self._write(self.fold(rows if old is None else self.unfold(old).select(*rows.columns).unionByName(rows)))
        else:
            # Nothing stored has to be found for the rows, so they are written only once.
            run = self._write(self.fold(rows))
            written = existing_table(self.spark, f"{self.path}/rows/run={run}")
            if written is None:
                return self.fold(rows)
            touched = {r["part"] for r in written.select("part").distinct().collect()}
        runs |= dict.fromkeys(touched, run)
        entries = self.spark.createDataFrame([(part, run, self.parts) for part, run in runs.items()], "part int, run string, parts int")
        entries.coalesce(1).write.mode("append").parquet(f"{self.path}/merges/merge={last + 1}")
        return self._read(runs)


class BucketedTable(MergedTable):
    """A table of one merge, whose rows must hold each key once. Each part is a bucket of a
    table in the session's catalog, so a join by the key leaves the stored rows where they are.

    There are as many parts as a shuffle makes, or a multiple of that, so rows that were
    just grouped by the key are written without another shuffle."""

    def __init__(self, spark: SparkSession, path: str, key: str, parts: int = 64):
        shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
        super().__init__(spark, path, key, lambda rows: rows, parts=shuffled * -(-parts // shuffled))
        self._written: tuple[int, dict[int, str]] = (0, {})

    def _part(self, key: Column | None = None) -> Column:
        return F.pmod(F.hash(self.key if key is None else key), F.lit(self.parts)).cast("int")

    def _runs(self) -> tuple[int, dict[int, str]]:
        # There is one merge at most, so what it wrote needs to be looked up only once.
        if not self._written[1]:
            self._written = super()._runs()
        return self._written[0], dict(self._written[1])

    def _name(self, run: str, schema: StructType) -> None:
        """Enter the rows of a run in the catalog."""
        columns = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in schema if c.name != "part")
        place = f"{self.path}/rows/run={run}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {run} ({columns}, part int) USING parquet PARTITIONED BY (part) "
                       f"CLUSTERED BY (`{self.key}`) INTO {self.parts} BUCKETS LOCATION '{place}'")

    def _write(self, folded: DataFrame) -> str:
        run = f"r{uuid.uuid4().hex}"
        self._name(run, folded.schema)
        folded.withColumn("part", self._part()).write.insertInto(run)
        return run

    def _read_for_join(self, runs: dict[int, str]) -> DataFrame | None:
        found = self._read(runs)
        if found is None or runs != self._runs()[1]:
            return found  # few parts are read alone
        run = next(iter(runs.values()))
        if not self.spark.catalog.tableExists(run):  # written by an earlier session
            self._name(run, found.schema)
            self.spark.catalog.recoverPartitions(run)
        return self.spark.table(run).drop("part")
