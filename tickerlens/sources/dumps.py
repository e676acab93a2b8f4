"""Stored dumps of posts, by landing date, from which names can be erased."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.functions.dates import utc_date_from_epoch
from tickerlens.session import written
from tickerlens.sources.stores import path_exists

DAY = "landed_date"


def _on(days: set[_dt.date | None]) -> Column:
    """Whether a row landed on one of ``days``; null stands for rows without a landing time."""
    dated = F.coalesce(F.col(DAY).isin([day for day in days if day is not None]), F.lit(False))
    return dated | F.col(DAY).isNull() if None in days else dated


class PostDumps:
    """All landed copies of posts in Parquet, partitioned by the UTC date of their landing.

    Days are rewritten by way of a table beside the dumps.  A record says when that table is
    whole and when its days are in place: until then reads take these days from it, and the
    next change finishes the move.  So a stop at any point loses and repeats no row.  The table
    is emptied afterwards, so it keeps no name that a later deletion has to reach.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._moving, self._moves = f"{self.path}_moving", f"{self.path}_moves"
        self._columns = schemas.POSTS.fieldNames()
        self._schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.POSTS)}, {DAY} date"

    def _table(self, path: str) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], self._schema)
        return self.spark.read.schema(self._schema).parquet(path)

    def _rows(self) -> DataFrame:
        rows = self._table(self.path)
        if not self._is_open():
            return rows
        moving = self._table(self._moving)
        days = {row[0] for row in moving.select(DAY).distinct().collect()}
        return rows.where(~_on(days)).unionByName(moving)

    def read(self) -> DataFrame:
        """Every stored copy of every post, exact repeats included."""
        return self._rows().select(*self._columns)

    def land(self, posts: DataFrame) -> None:
        """Add a landing; its rows are stored as they are."""
        self._finish_move()
        (posts.select(*self._columns, utc_date_from_epoch(F.col("retrieved_utc")).alias(DAY)).hint("rebalance", DAY)
         .write.mode("append").partitionBy(DAY).parquet(self.path))

    def _is_open(self) -> bool:
        """Whether days wait in the table beside the dumps; the record has one row for each step."""
        return path_exists(self.spark, self._moves) and self.spark.read.parquet(self._moves).count() % 2 == 1

    def _record_step(self) -> None:
        self.spark.range(1).select(F.current_timestamp().alias("at")).write.mode("append").parquet(self._moves)

    def _put_in_place(self) -> None:
        (self._table(self._moving).hint("rebalance", DAY).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(self.path))

    def _finish_move(self) -> None:
        if self._is_open():
            self._put_in_place()
            self._record_step()
        if not self._table(self._moving).isEmpty():
            self._stage(self.spark.createDataFrame([], self._schema))

    def _stage(self, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self._moving)

    def erase_authors(self, mark: str) -> list[_dt.date | None]:
        """Replace the author of every copy of a post whose latest copy has the author ``mark``.

        Null authors stay null.  Only landing dates that hold a name to erase are rewritten;
        they are returned.  Erasing again changes nothing.
        """
        self._finish_move()
        name = F.col("author").isNotNull() & (F.col("author") != mark)
        # Dates in structs, since a set leaves out plain nulls.
        named_on = F.collect_set(F.when(name, F.struct(DAY)))
        deleted = written(
            self._table(self.path).groupBy("post_id")
            .agg(F.max(F.struct("retrieved_utc", "author")).alias("latest"), named_on.alias("named_on"))
            .where((F.col("latest.author") == mark) & (F.size("named_on") > 0)).select("post_id", "named_on"),
            "deleted-posts")
        days = {row[0] for row in deleted.select(F.explode("named_on").alias("d")).select(f"d.{DAY}").distinct().collect()}
        if days:
            erased = F.when(F.col("named_on").isNotNull() & name, F.lit(mark)).otherwise(F.col("author"))
            self._stage(self._table(self.path).where(_on(days)).join(deleted, "post_id", "left")
                        .withColumn("author", erased).select(*self._columns, DAY))
            self._record_step()
            self._finish_move()
        return sorted(days, key=lambda day: (day is not None, day))
