"""A manifest of a dataset as hash trees: one per group of rows, and one over the groups.

Every row is a leaf, hashed from its columns.  Two neighbouring nodes give their parent, the
last one alone if their number is odd, until one is left.  With the siblings along its path a
single row can be checked against the root, without reading any other row.

Leaves are cut into aligned blocks.  A block keeps each level of its part of the tree as one
string of hex digests, so parents are hashes of fixed-width substrings and a sibling is the
substring beside.  The roots of the blocks are the leaves of the next, smaller round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.session import table_path, written

#: Levels that one block covers, and the leaves it holds.
LEVELS = 8
BLOCK = 1 << LEVELS
#: Characters of a digest.
HEX = 64

#: Columns of a document that its leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_hash(*values: Column | str) -> Column:
    """Hash of a row: each value as ``<bytes>:<value>``, and ``-`` where it is null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Give the nodes of each ``tree`` their ``place`` from 0 and the tree's ``size``.

    Sorted ranges are numbered where they lie; only one row a range and tree is summed.
    """
    laid = written(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()),
                   "sorted-leaves")
    tree = Window.partitionBy("tree")
    runs = (laid.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
            .select("tree", "part", F.sum("n").over(tree).alias("size"),
                    (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")))
    return (laid.join(runs, ["tree", "part"])
            .select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "node", "own"))


def _parents(level: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (2 * HEX)).cast("int"))
    return F.array_join(F.transform(pairs, lambda i: F.sha2(F.substring(level, i * 2 * HEX + 1, F.lit(2 * HEX)), 256)),
                        "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes with their ``members`` in order and their ``levels``, lowest first."""
    block = F.floor(F.col("place") / BLOCK).alias("block")
    grouped = nodes.groupBy("tree", block, "size").agg(
        F.array_sort(F.collect_list(F.struct("place", "node", "own"))).alias("members"))
    lowest = F.array_join(F.transform("members", lambda m: m["node"]), "")
    # A tree ends with its last node, so a small one has fewer levels.
    rounds = F.filter(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda k: F.col("size") > F.pow(F.lit(2), k))
    levels = F.aggregate(rounds, F.array(lowest),
                         lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))
    return grouped.withColumn("levels", levels)


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of every round, lowest first, and the root ``node`` of each tree."""
    floors = []
    while True:
        floors.append(written(_blocks(nodes), "hash-blocks"))
        nodes = floors[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                                  F.element_at("levels", -1).alias("node"), F.lit(None).cast("boolean").alias("own"))
        if nodes.where("size > 1").isEmpty():
            return floors, nodes


def _descend(floors: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every leaf with its tree's ``top`` and its ``path`` of siblings, lowest first.

    ``roots`` holds ``tree, top`` and the ``path`` that leads on from each root.
    """
    above = roots.withColumn("place", F.lit(0).cast("long"))

    def sibling(level: Column, k: Column, i: Column) -> Column:
        at = F.call_function("shiftright", i, k)
        return F.struct(F.substring(level, at.bitwiseXOR(F.lit(1)) * HEX + 1, F.lit(HEX)).alias("hash"),
                        (at.bitwiseAND(F.lit(1)) == 1).alias("left"))

    for floor in reversed(floors):
        inner = F.slice("levels", F.lit(1), F.size("levels") - 1)
        member = F.transform("members", lambda m, i: F.struct(
            m["place"].alias("place"), m["node"].alias("node"), m["own"].alias("own"),
            F.concat(F.transform(inner, lambda level, k: sibling(level, k, i)), F.col("path")).alias("path")))
        above = (floor.join(above.select("tree", F.col("place").alias("block"), "top", "path"), ["tree", "block"])
                 .select("tree", "top", F.explode(member).alias("m")).select("tree", "top", "m.*"))
    return above


def proof(path: Column | str) -> Column:
    """All siblings of a path, joined."""
    return F.array_join(F.transform(path, lambda s: s["hash"]), "")


def folded(leaf: Column, path: Column | str) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(
        F.when(s["left"], F.concat(s["hash"], node)).otherwise(F.concat(node, s["hash"])), 256))


def manifest(rows: DataFrame, leaf: Column, group: str = "lang", order: str = "doc_id",
             keep: Sequence[Column | str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``leaf, subroot, root, path`` for every row.

    Groups are ordered by their UTF-8 bytes, the null group first; rows of a group by
    ``order``, nulls first, and rows with equal values by their leaves.  Repeated rows are
    leaves of their own.  An empty table has no root and gives no rows.
    """
    # Null and "" are groups of their own; the mark keeps the order of the others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = written(rows.select(tree.alias("tree"), F.col(order).alias("rank"), leaf.alias("node"),
                                 F.struct(*keep).alias("own")), "leaves")
    floors, subroots = _climb(_numbered(leaves, ["rank", "node"]))
    whole = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("own"), "node")
    top_floors, root = _climb(_numbered(whole, ["own"]))
    end = F.from_json(F.lit("[]"), "array<struct<hash:string,left:boolean>>")
    groups = _descend(top_floors, root.select("tree", F.col("node").alias("top"), end.alias("path")))
    return _descend(floors, groups.select(
        F.col("own").alias("tree"), F.struct(F.col("node").alias("subroot"), F.col("top").alias("root")).alias("top"),
        "path")).select("own.*", F.col("node").alias("leaf"), "top.*", "path")


def run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash trees over all documents, each document checked against the root.

    To show that a change is found, about every seventh document is checked with one more
    character in ``n_chars`` than the manifest was made with.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    longer = [F.col(c) + F.lit(1).cast("long") if c == "n_chars" else F.col(c) for c in FIELDS]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, record_hash(*longer))
    found = manifest(docs, record_hash(*FIELDS), keep=("doc_id", changed.alias("changed")))
    return (found.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), "path"))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(proof("path"), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
