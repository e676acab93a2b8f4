"""First sightings of headlines over a stream of landed quote pages.

Pages arrive as files in fetch order.  Every good page (status 200-299) is cut
into headline rows; a headline (ticker, news date, time, text) is emitted once,
with the fetch time of the earliest page that showed it.

Each micro-batch takes the earliest sighting per headline within the batch,
removes headlines already emitted by earlier batches (an anti join against the
output table, which is the record of seen headlines and survives restarts) and
writes the rest under its batch id.  A replayed batch overwrites its own output,
so a restart never emits a headline twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.operators import news as N
from tickerlens.sources.stores import path_exists

KEY = ["ticker", "news_date", "news_time", "headline"]


def read_page_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed page files as a stream, oldest landing first, declared schema."""
    return (spark.readStream.schema(schemas.NEWS_PAGES)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def _emit_new(spark: SparkSession, out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = N.page_headlines(N.with_ticker(batch).where(N.good_status()),
                                keep=("ticker", "fetched_at"))
        firsts = rows.groupBy(*KEY).agg(F.min("fetched_at").alias("first_seen"))
        if path_exists(spark, out_path):
            seen = (spark.read.parquet(out_path).where(F.col("batch_id") < batch_id)
                    .select(*[F.col(c).alias(f"seen_{c}") for c in KEY]))
            # Undated headlines are the same headline, too.
            same = [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in KEY]
            firsts = firsts.join(seen, same, "left_anti")
        (firsts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_path))
    return write


def new_headlines(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str,
                  files_per_batch: int = 1) -> DataFrame:
    """Run the headline stream over the landed files and return every emitted row."""
    pages = read_page_stream(spark, landing_dir, files_per_batch)
    query = (pages.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(_emit_new(spark, out_path))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], "ticker string, news_date date, news_time string, "
                                         "headline string, first_seen timestamp")
    return spark.read.parquet(out_path).select(*KEY, "first_seen")
