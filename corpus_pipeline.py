"""Preparing a training corpus: judge languages, drop repeats, mix sources, pack sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps; its result is
written as Parquet and read again before the next one, so a stage never recomputes another.
All stages but the last return the columns of the documents they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import langcrf, mixing, neardup, packing, repeats, tokens
from tickerlens.session import table_path, work_path

#: Least mean probability of the likeliest language of each word.
SURE = 0.5


def _boxed(docs: DataFrame) -> DataFrame:
    """All columns but the text in ``row``, where no name clashes with those that a stage adds."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    return docs.select(others, "text", "doc_id", "source")


def _unboxed(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The documents' own ``columns`` again, some of them changed."""
    return docs.select(*[changed.get(c, F.col("text") if c == "text" else F.col("row")[c]).alias(c)
                         for c in columns])


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose words have recognised languages; texts without letters go.

    A text may switch between languages: what counts is how sure its single words are.

    The model learns from the documents that have a label; if none has one, all stay.
    Repeated rows are judged alike.
    """
    model = langcrf.fit(langcrf.sample_labelled(docs).toArrow())
    if not len(model.languages):
        return docs
    known = (F.col("lang_pred") != langcrf.UNKNOWN) & (F.col("word_score") >= SURE)
    return _unboxed(langcrf.judge(_boxed(docs), model).where(known), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    return neardup.one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages out that stand in an earlier document; documents left empty go.

    That includes null texts.  Rows without an id come last; a row that repeats another in
    full keeps the same text.
    """
    left = repeats.remove_repeats(_boxed(docs), keep=["row"])
    left = left.withColumn("text", F.trim(F.make_valid_utf8(F.col("kept").cast("string")))).where("text != ''")
    return _unboxed(left, docs.columns, n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document taken twice becomes two rows.

    Null sources are one source.  Rows that repeat a document are taken or left together.
    """
    _, plan = mixing.mix(docs)
    taken = mixing.copies_of(mixing.measure(_boxed(docs), keep=["row", "text"]), plan)
    return _unboxed(taken.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))),
                    docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences for training.

    A null text is packed as an empty one, which is its end mark alone; repeated rows are packed each.
    """
    spec = tokens.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(docs, spec)


STAGES = [
    ("language identification", language),
    ("near-duplicate removal", near_duplicates),
    ("repeated passage removal", repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on ``documents``; every stage's result stays in the work folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
