"""The daily mention job from raw files: JSON records and plain word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.operators.mentions import removal_regex
from tickerlens.plans.mention_jobs import DEFAULT_FORUM, MentionInputs, store_counts
from tickerlens.session import work_path
from tickerlens.sources.rawfiles import read_json_lines
from tickerlens.sources.tables import read_word_file


def mention_job_raw_files(spark: SparkSession, raw_dir: str, forum: str = DEFAULT_FORUM, start=None, end=None,
                          store_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Count mentions from a landing folder and write them to the mention store.

    The folder holds ``posts`` and ``assets`` (JSON records, one a line) and ``common_words``
    and ``stop_words`` (text, a word a line), each a file or a folder of files.  Damaged lines
    count nowhere and go to the quarantine with their table, file and text.  Returns the rows
    as stored for ``[start, end)``.
    """
    root = raw_dir.rstrip("/")
    posts, bad_posts = read_json_lines(spark, f"{root}/posts", schemas.POSTS)
    assets, bad_assets = read_json_lines(spark, f"{root}/assets", schemas.ASSETS)
    damaged = bad_posts.withColumn("table", F.lit("posts")).unionByName(bad_assets.withColumn("table", F.lit("assets")))
    # Landing a folder again replaces what it left in the quarantine.
    (damaged.withColumn("landing", F.lit(root)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("landing").parquet(quarantine_path or work_path(spark, "damaged_lines")))
    pattern = removal_regex(read_word_file(spark, f"{root}/common_words"), read_word_file(spark, f"{root}/stop_words"))
    return store_counts(spark, MentionInputs(posts, assets, pattern), forum, start, end, store_path)
