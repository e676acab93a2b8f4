"""Raw files as they land: JSON records, one a line, with damaged lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.session import written

_DAMAGED = "damaged_line"


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Records of the declared schema, and the damaged lines as ``file, line``.

    A line that is no whole record, or holds a value of another type, is damaged: none of its
    fields is used.  Missing fields are null; blank lines are nothing.  Lines are parsed once;
    both results read the parsed table.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value").where(
        F.trim("value") != "")
    record = F.from_json("value", T.StructType([*schema.fields, T.StructField(_DAMAGED, T.StringType())]),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _DAMAGED})
    damaged = F.col("record").isNull() | F.col(f"record.{_DAMAGED}").isNotNull()
    parsed = written(lines.select("file", "value", record.alias("record"))
                     .select("file", F.when(damaged, F.col("value")).alias("line"),
                             *[F.col("record")[f.name].alias(f"field_{f.name}") for f in schema.fields]), "json-lines")
    records = parsed.where("line IS NULL").select(*[F.col(f"field_{f.name}").alias(f.name) for f in schema.fields])
    return records, parsed.where("line IS NOT NULL").select("file", "line")
