"""Result stores: the mention store, the sentiment store and the JDBC sink.

The mention store is a Parquet table partitioned by ``run_date``.  Writes use
dynamic partition overwrite, so a run replaces exactly the days it computed and a
rerun is idempotent; days of a refreshed range that no longer have rows are
cleared with a static-partition ``INSERT OVERWRITE`` of no rows, which Spark's
commit protocol applies like any other overwrite.  A plain append (the historical
behaviour, where a repeated run doubles its rows) is kept for compatibility.

The sentiment store is rebuilt whole on every run (overwrite).

``Editions`` keeps tables that belong together, so that readers see either all of a refresh
or nothing of it.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections import Counter
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens import schemas
from tickerlens.functions.dates import midnight_utc
from tickerlens.session import work_path, written


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (listing it through the reader API)."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str,
                     days: Iterable[_dt.date]) -> None:
    """Leave the listed days of a table partitioned by the date ``column`` without rows.

    Only days that hold rows are written, each with an overwrite by no rows.
    """
    days = list(days)
    if not days or not path_exists(spark, path):
        return
    held = (spark.read.schema(schema).parquet(path).where(F.col(column).isin(days))
            .select(column).distinct().collect())
    if not held:
        return
    view = f"day_table_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE TEMPORARY VIEW {view} USING parquet OPTIONS (path '{path}')")
    try:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                            for f in schema.fields if f.name != column)
        for day in sorted(row[0] for row in held):
            spark.sql(f"INSERT OVERWRITE TABLE {view} PARTITION ({column} = DATE'{day.isoformat()}') "
                      f"SELECT {nothing} WHERE false")
    finally:
        spark.catalog.dropTempView(view)


class LatestPosts:
    """A table of posts partitioned by day that keeps each post's latest copy.

    A landing is merged by writing only the days it changes.  The stored side is
    searched by its narrow columns; texts are read for rewritten days alone.
    """

    KEY, VERSION = "post_id", "retrieved_utc"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, day: str):
        self.spark, self.path, self.schema, self.day = spark, path.rstrip("/"), schema, day
        self.columns = [f.name for f in schema.fields]

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)

    def _changes(self, landed: DataFrame, stored: DataFrame) -> tuple[DataFrame, set[tuple]]:
        """The landed posts that are new or newer than stored, and their pairs of day and stored day."""
        # Written first, the landing has a known size: Spark broadcasts the ids of a small one
        # and need not shuffle the stored table to find their copies.
        landed = written(landed.select(*self.columns), "landed_posts")
        held = (stored.select(self.KEY, F.col(self.VERSION).alias("_version"), F.col(self.day).alias("_old_day"))
                .join(landed.select(self.KEY), self.KEY, "left_semi"))
        newer = F.col("_version").isNull() | (F.col(self.VERSION) > F.col("_version"))
        found = written(landed.join(held, self.KEY, "left").where(newer).select(*self.columns, "_old_day"),
                        "landed_changes")
        return found, {tuple(row) for row in found.select(self.day, "_old_day").distinct().collect()}

    def changes(self, landed: DataFrame) -> tuple[DataFrame, set[_dt.date]]:
        """The landed posts that are new or newer than stored, and the days they touch.

        ``landed`` holds one row per post.  A post whose newer copy has another creation
        day touches its old day, too.
        """
        found, pairs = self._changes(landed, self.read())
        return found, {day for pair in pairs for day in pair} - {None}

    def apply(self, found: DataFrame, days: set[_dt.date]) -> None:
        """Rewrite ``days`` with the changes found; repeating it changes nothing."""
        if days:
            moved = found.where(F.col("_old_day") != F.col(self.day)).select("_old_day").distinct().collect()
            self._rewrite(found, days, {row[0] for row in moved}, self.read())

    def _rewrite(self, found: DataFrame, days: set[_dt.date], left: set[_dt.date], stored: DataFrame) -> None:
        """Write ``days`` anew; posts have moved away from the days ``left``, which may end up empty."""
        fresh = found.drop("_old_day").dropDuplicates([self.KEY])

        def kept(of: set[_dt.date]) -> DataFrame:
            return (stored.where(F.col(self.day).isin(list(of)))
                    .join(found.select(self.KEY), self.KEY, "left_anti"))

        if left:
            filled = kept(left).select(self.day).unionByName(fresh.select(self.day)).distinct().collect()
            emptied = left - {row[0] for row in filled}
            clear_partitions(self.spark, self.path, self.schema, self.day, emptied)
            days = days - emptied
        # A dynamic overwrite replaces the days only after every task has read them.
        self._write(kept(days).select(*self.columns).unionByName(fresh.select(*self.columns)), "overwrite")

    def _write(self, rows: DataFrame, mode: str) -> None:
        # Rebalancing keeps a day's files few and splits busy days.
        (rows.hint("rebalance", self.day).write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.day).parquet(self.path))

    def merge(self, landed: DataFrame) -> set[_dt.date]:
        """Add a landing and return the days it changed.

        Days on which a stored post is replaced are rewritten, as are those it moves between.  Other
        days only gain posts, for which they get further files.  After a stop the landing can be
        merged again: posts that are in place are no changes any more.
        """
        stored = self.read()
        found, pairs = self._changes(landed, stored)
        days = {day for pair in pairs for day in pair} - {None}
        renewed = {day for pair in pairs if pair[1] is not None for day in pair}
        into_renewed = F.col(self.day).isin(list(renewed))
        if renewed:
            self._rewrite(found.where(into_renewed), renewed, {old for day, old in pairs if old not in (None, day)},
                          stored)
        if days - renewed:
            self._write(found.where(~into_renewed).select(*self.columns), "append")
        return days


class MentionStore:
    """Daily mention counts in Parquet, partitioned by ``run_date``.

    While days are compacted, their rows also stand in a staged copy, named in a record beside
    the store.  Reads take these days from the copy until the record says that they are in
    place, and the next write puts them in place if a stop has left them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._moves = f"{self.path}_moves"

    # -- reads -------------------------------------------------------------------
    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def complete(self) -> bool:
        """Whether any write has finished; Spark leaves a marker file when one does."""
        return path_exists(self.spark, f"{self.path}/_SUCCESS")

    def _open_move(self) -> str | None:
        """Folder of the compacted days that are not known to be in place."""
        if not path_exists(self.spark, self._moves):
            return None
        moves = self.spark.read.schema("staged string, done boolean").parquet(self._moves)
        found = moves.groupBy("staged").agg(F.max("done").alias("done")).where("NOT done").first()
        return found and found.staged

    def read(self) -> DataFrame:
        """The whole store in the current layout (an empty frame if never written)."""
        if not self.exists():
            return self.spark.createDataFrame([], schemas.MENTIONS)
        rows = self.spark.read.schema(schemas.MENTIONS).parquet(self.path).select(*schemas.MENTION_COLUMNS)
        move = self._open_move()
        if move is None:
            return rows
        staged = self.spark.read.schema(schemas.MENTIONS).parquet(move)
        days = [r.run_date for r in staged.select("run_date").distinct().collect()]
        return rows.where(~F.col("run_date").isin(days)).unionByName(staged)

    def files(self) -> dict[_dt.date, int]:
        """Number of data files of each day."""
        if not self.exists():
            return {}
        found = (re.search(r"/run_date=(\d{4}-\d\d-\d\d)/", f)
                 for f in self.spark.read.schema(schemas.MENTIONS).parquet(self.path).inputFiles())
        return Counter(_dt.date.fromisoformat(day[1]) for day in found if day)

    # -- writes ------------------------------------------------------------------
    def _writer(self, rows: DataFrame, by_day: bool = True):
        rows = rows.select(*schemas.MENTION_COLUMNS)
        # Daily counts are small per day: one file per day keeps the store compact.
        return (rows.repartition("run_date") if by_day else rows).write.partitionBy("run_date")

    def append(self, rows: DataFrame) -> None:
        """Add rows without touching what is stored (a rerun duplicates them)."""
        self._put_in_place()
        self._writer(rows).mode("append").parquet(self.path)

    def replace_days(self, rows: DataFrame, days: Iterable[_dt.date] = ()) -> None:
        """Replace the days present in ``rows``; clear the listed ``days`` that have none.

        Days outside ``rows`` and ``days`` are left untouched.  Running the same call
        again leaves the store unchanged.
        """
        days = set(days)
        if not days:
            self.write_day(rows)
            return
        staged_path = work_path(self.spark, "mention_rows_staged")
        rows.select(*schemas.MENTION_COLUMNS).write.partitionBy("run_date").parquet(staged_path)
        staged = self.spark.read.schema(schemas.MENTIONS).parquet(staged_path)
        written = {r.run_date for r in staged.select("run_date").distinct().collect()}
        self.write_day(staged)
        self.clear_days(sorted(days - written))

    def write_day(self, rows: DataFrame, by_day: bool = True) -> None:
        """Replace the days present in ``rows`` (a dynamic partition overwrite).

        ``by_day=False`` skips regrouping rows by day, for input already laid out so.
        """
        self._put_in_place()
        self._replace(rows, by_day)

    def _replace(self, rows: DataFrame, by_day: bool = True) -> None:
        (self._writer(rows, by_day).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.path))

    def _record(self, staged: str, done: bool) -> None:
        (self.spark.range(1).select(F.lit(staged).alias("staged"), F.lit(done).alias("done"))
         .write.mode("append").parquet(self._moves))

    def _put_in_place(self) -> None:
        """Finish a compaction that was stopped; doing it twice changes nothing."""
        move = self._open_move()
        if move is not None:
            self._replace(self.spark.read.schema(schemas.MENTIONS).parquet(move))
            self._record(move, True)

    def stage(self, days: Iterable[_dt.date]) -> None:
        """Write a copy of some days, one file each, from which reads take them from now on."""
        path = work_path(self.spark, "compacted_days")
        (self.read().where(F.col("run_date").isin(list(days))).repartition("run_date")
         .write.partitionBy("run_date").parquet(path))
        self._record(path, False)

    def compact(self) -> list[_dt.date]:
        """Leave every day in one data file and return the days rewritten.

        Days that have one file already stay as they are.  A stop at any point loses and
        repeats no row.
        """
        self._put_in_place()
        days = sorted(day for day, n in self.files().items() if n > 1)
        if days:
            self.stage(days)
            self._put_in_place()
        return days

    def clear_days(self, days: Iterable[_dt.date]) -> None:
        """Leave the listed days without rows; only days that hold some are written."""
        self._put_in_place()
        clear_partitions(self.spark, self.path, schemas.MENTIONS, "run_date", days)


class Editions:
    """Tables that change together, such as the two stores behind a dashboard.

    Every refresh writes new folders.  One row appended to a record makes them current, so a
    reader finds all tables of one refresh, and a stop before that row leaves the old ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._record = f"{self.path}/editions"
        self._written: dict[str, str] = {}

    def _current(self) -> tuple[int, dict[str, str]]:
        if not path_exists(self.spark, self._record):
            return 0, {}
        last = (self.spark.read.schema("edition long, tables map<string,string>").parquet(self._record)
                .orderBy(F.col("edition").desc()).first())
        return (last.edition, last.tables) if last else (0, {})

    def read(self, name: str) -> DataFrame | None:
        """A table of the current edition; ``None`` before the first one."""
        path = self._current()[1].get(name)
        return None if path is None else self.spark.read.parquet(path)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table of the next edition and return it as stored."""
        path = f"{self.path}/{name}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        self._written[name] = path
        return self.spark.read.schema(rows.schema).parquet(path)

    def publish(self) -> None:
        """Make the tables written since the last edition current; others stay as they are."""
        edition, tables = self._current()
        pairs = [F.lit(x) for pair in (tables | self._written).items() for x in pair]
        (self.spark.range(1).select(F.lit(edition + 1).cast("long").alias("edition"), F.create_map(*pairs).alias("tables"))
         .write.mode("append").parquet(self._record))
        self._written = {}


class DoneDays:
    """A record of completed days, kept as an append-only Parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def days(self) -> set[_dt.date]:
        if not path_exists(self.spark, self.path):
            return set()
        rows = self.spark.read.schema("day date").parquet(self.path).distinct()
        return {r.day for r in rows.collect()}

    def mark(self, day: _dt.date) -> None:
        """Record one finished day (a one-row file appended to the record)."""
        (self.spark.range(1).select(F.lit(day).alias("day"))
         .write.mode("append").parquet(self.path))


def legacy_layout(rows: DataFrame) -> DataFrame:
    """Mention rows in the historical stored layout.

    Columns ``Symbol, Count, RunDate, Name, Exchange``, with the day as the instant
    of its midnight in UTC.
    """
    return rows.select(F.col("symbol").alias("Symbol"),
                       F.col("mention_count").alias("Count"),
                       midnight_utc(F.col("run_date")).alias("RunDate"),
                       F.col("name").alias("Name"),
                       F.col("exchange").alias("Exchange"))


def write_sentiment(rows: DataFrame, path: str) -> None:
    """Replace the whole sentiment store, as every sentiment run does."""
    rows.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet",
               properties: dict[str, str] | None = None) -> DataFrame:
    """A stored result table: ``<location>/<name>`` in Parquet, or table ``name`` at the
    JDBC URL ``location``."""
    if fmt == "jdbc":
        return read_jdbc(spark, location, name, properties or {})
    return spark.read.parquet(f"{location.rstrip('/')}/{name}")


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a relational table over JDBC (no rows are rewritten)."""
    rows.write.jdbc(url=url, table=table, mode="append", properties=properties)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a relational table, split into parallel range reads when a numeric
    ``partition_column`` and its bounds are given."""
    if partition_column is not None:
        return spark.read.jdbc(url=url, table=table, column=partition_column,
                               lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url=url, table=table, properties=properties)
