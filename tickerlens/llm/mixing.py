"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Whole copies that fit under the target are
taken of each of its documents for certain.  The rest is a sample of fixed size with unequal
chances: the longer a document, the likelier it is taken.  Documents are ranked by the odds
of a uniform number, divided by the odds of their inclusion, and taken in this order until the
rest is reached, passing over those that do not fit.  The number comes from the document
itself, so a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.session import checkpoint_root, table_path, work_path, written

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Words of the mix against words of all documents.
SHARE = 1.5
#: Most copies of one document, and of one source.
MOST = 2.0

#: Slices of the order in which a source's documents are summed side by side.
_SLICES = 1024


def measure(docs: DataFrame, seed: int = 0, doc_id: str = "doc_id", text: str = "text",
            source: str = "source", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``source``, and each document's words (``size``) and draw (``u``)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 12)
    return docs.select(
        *[c for c in keep if c != "source"], F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        ((bits + F.lit(0.5)) / F.lit(float(1 << 52))).alias("u"))


def targets(sizes: DataFrame, share: float = SHARE, most: float = MOST,
            weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words due from each source: ``source, source_size, target``.

    ``share`` of all words goes to the sources by weight.  A target stops at ``most`` times
    its source; what is left over goes to the others by weight, until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("weight", F.get(cycle, place % len(weights)))
    # In order of the level at which each source is full, the level that the others share
    # follows from what the full ones take.
    full = F.col("source_size") * most / F.col("weight")
    order = Window.orderBy(full, F.col("source").asc_nulls_last())
    ahead, behind = order.rowsBetween(Window.unboundedPreceding, -1), \
        order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("source_size").over(ahead), F.lit(0)) * most)
             / F.sum("weight").over(behind))
    sources = sources.select("source", "source_size", "weight", full.alias("full"), level.alias("level"))
    # The first source that is not full sets the level of all behind it; their own would be lower.
    shared = F.max(F.when(F.col("full") > F.col("level"), F.col("level"))).over(everything)
    target = F.least(F.col("source_size") * most, F.col("weight") * F.coalesce(shared, F.lit(float("inf"))))
    return sources.select("source", "source_size", target.alias("target"))


def _by_source(rows: DataFrame, name: str) -> DataFrame:
    """Write a table of one row per source: as one file, which later plans read in one short task."""
    return written(rows.repartition(1), name)


def _length(size: str) -> Column:
    """Binary digits of a number of words: what a document's chance is in proportion to."""
    return F.length(F.bin(size))


def chances(sizes: DataFrame, due: DataFrame) -> DataFrame:
    """``due`` with ``odds``: each source's odds of inclusion by the documents' length.

    Chances are in proportion to that length and stop at 1.  They are set so that the words
    taken add up to ``rest`` on average.
    """
    words = sizes.where("size > 0").groupBy("source", _length("size").alias("length")).agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source").orderBy(F.col("length").desc())
    longer = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum(F.col("words") * F.col("length")).over(order.rowsBetween(0, Window.unboundedFollowing))
    # If all longer ones are certain, this is the chance for each unit of length.
    sums = words.select("source", "length", longer.alias("longer"), others.alias("others"))
    unit = sums.alias("w").join(due.alias("t"), F.expr("w.source <=> t.source")).select(
        "w.source", "length", ((F.col("rest") - F.col("longer")) / F.col("others")).alias("unit"))
    chance = F.least(F.col("length") * F.max(F.when(F.col("unit") * F.col("length") <= 1, F.col("unit")))
                     .over(Window.partitionBy("source")), F.lit(1 - 1e-6))
    odds = (unit.withColumn("chance", F.greatest(chance, F.lit(1e-9))).groupBy("source")
            .agg(F.map_from_entries(F.collect_list(F.struct("length", F.col("chance") / (1 - F.col("chance")))))
                 .alias("odds")))
    return (due.alias("t").join(odds.alias("o"), F.expr("t.source <=> o.source"), "left")
            .select("t.*", "odds"))


def _rank() -> Column:
    """A document's odds divided by those of its inclusion, brought to between 0 and 1."""
    rank = F.col("u") / (1 - F.col("u")) / F.coalesce(F.try_element_at("odds", _length("size")), F.lit(1.0))
    return F.least(rank / (1 + rank), F.lit(1 - 2.0 ** -53))


def _pass(draws: DataFrame, state: DataFrame) -> DataFrame:
    """Take each source's next documents that fit, up to the first that no longer does.

    Returns ``state`` with the pass added; ``start`` is null where the documents ran out.
    """
    most = F.col("gap") / F.col("times")
    fit = (draws.alias("d").join(state.where("start IS NOT NULL").alias("s"),
                                 F.expr("d.source <=> s.source AND u >= start AND each <= gap / times"))
           .select("s.source", "u", "size", "gap", F.floor(F.col("u") * _SLICES).alias("slice")))
    # The slices of a source are summed apart; only the one in which it is full is ordered.
    so_far = F.sum("n").over(Window.partitionBy("source").orderBy("slice"))
    slices = (fit.groupBy("source", "gap", "slice").agg(F.sum("size").alias("n"))
              .withColumn("so_far", so_far).groupBy("source")
              .agg(F.sum("n").alias("all"), F.min(F.when(F.col("so_far") > F.col("gap"), F.struct(
                  "slice", (F.col("so_far") - F.col("n")).alias("before")))).alias("full")))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("r.source").orderBy("u"))
    last = (fit.alias("r").join(slices.where("full IS NOT NULL").select("source", "full.*").alias("f"),
                                F.expr("r.source <=> f.source AND r.slice = f.slice"))
            .select("r.source", "u", "gap", "before", reached.alias("reached"))
            .groupBy("source").agg(
                F.min(F.when(F.col("reached") > F.col("gap"), F.col("u"))).alias("stop"),
                F.coalesce(F.max(F.when(F.col("reached") <= F.col("gap"), F.col("reached"))),
                           F.max("before")).alias("reached")))
    taken = F.coalesce("reached", "all", F.lit(0))
    this = F.struct("start", F.coalesce("stop", F.lit(1.0)).alias("stop"), most.alias("most"))
    return (state.alias("s").join(slices.alias("f"), F.expr("s.source <=> f.source"), "left")
            .join(last.alias("l"), F.expr("s.source <=> l.source"), "left")
            .select("s.source", (F.col("gap") - taken).alias("gap"), "times", F.col("stop").alias("start"),
                    F.when(F.col("all").isNull(), F.col("passes"))
                    .otherwise(F.concat("passes", F.array(this))).alias("passes"), "closing"))


def _close(draws: DataFrame, state: DataFrame) -> DataFrame:
    """Take the document that brings each source nearest to its target, if any brings it nearer.

    ``start`` is then 0 where the source is still short, and null elsewhere.
    """
    miss = F.abs(F.col("size") - F.col("gap"))
    best = (draws.alias("d").join(state.where("gap > 0").alias("s"), F.expr("d.source <=> s.source"))
            .where((miss < F.col("gap")) & ~_drawn("each"))
            .groupBy("s.source").agg(F.min(F.struct(miss.alias("miss"), "u", "size")).alias("best")))
    gap = F.col("gap") - F.coalesce("best.size", F.lit(0))
    return (state.alias("s").join(best.alias("b"), F.expr("s.source <=> b.source"), "left")
            .select("s.source", gap.alias("gap"), "times",
                    F.when(F.col("best").isNotNull() & (gap > 0), F.lit(0.0)).alias("start"), "passes",
                    F.when(F.col("best").isNull(), F.col("closing"))
                    .otherwise(F.concat("closing", F.array("best.u"))).alias("closing")))


def _drawn(size: str) -> Column:
    """Whether a document is taken once more; empty texts go by the first pass alone."""
    return F.coalesce(F.expr(f"exists(passes, p -> u >= p.start AND u < p.stop AND {size} <= p.most "
                             f"AND ({size} > 0 OR p.start = 0)) OR array_contains(closing, u)"), F.lit(False))


def _draws(sizes: DataFrame, due: DataFrame) -> DataFrame:
    """Per source with a rest, which documents are taken once more: ``source, passes, closing``.

    Documents are taken in the order of their ranks.  One that does not fit what is still
    missing is passed over, and smaller ones behind it are taken, until no document brings
    the source nearer its target.  What is missing shrinks to a fraction with each pass, so
    there are few of them.
    """
    # Rows that repeat a document share its draw and are taken together.
    ranked = (sizes.where("size > 0").alias("m").join(due.alias("t"), F.expr("m.source <=> t.source"))
              .select("m.source", "size", _rank().alias("u")))
    draws = written(ranked.groupBy("source", "u")
                    .agg(F.sum("size").alias("size"), F.max("size").alias("each")), "draws")
    times = draws.groupBy("source").agg(F.max(F.col("size") / F.col("each")).alias("times"))
    state = _by_source(
        due.where("rest > 0").alias("s").join(times.alias("t"), F.expr("s.source <=> t.source"))
        .select("s.source", F.col("rest").alias("gap"), "times", F.lit(0.0).alias("start"),
                F.expr("CAST(array() AS array<struct<start: double, stop: double, most: double>>)").alias("passes"),
                F.expr("CAST(array() AS array<double>)").alias("closing")), "source-draws")
    while not state.where("start IS NOT NULL").isEmpty():
        state = _by_source(_pass(draws, state), "source-draws")
    state = _by_source(_close(draws, state), "source-draws")
    while not state.where("start IS NOT NULL").isEmpty():
        state = _by_source(_close(draws, state), "source-draws")
    return state.select("source", "passes", "closing")


def mix(docs: DataFrame, share: float = SHARE, most: float = MOST,
        weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """How often the mix takes each document.

    Returns the documents' sizes and draws (no texts) with ``source_size``, ``target``,
    ``copies`` and ``taken`` (words), and the plan per source that ``copies_of`` applies to
    rows with their texts.

    A null text has no words and counts as an empty one; null sources form one source.
    Rows that repeat a document in full share its draw and are taken or left together.
    Sources without words have target 0 and are left out.
    """
    checkpoint_root(docs.sparkSession)
    sizes = measure(docs, seed).checkpoint()
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    due = (targets(sizes, share, most, weights).withColumn("copies", copies)
           .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")))
    due = _by_source(chances(sizes, due), "source-targets")
    # A written table has a known size, so Spark sends a short one to the texts, not they to it.
    path = work_path(docs.sparkSession, "source-plan")
    (due.alias("t").join(_draws(sizes, due).alias("d"), F.expr("t.source <=> d.source"), "left")
     .select("t.*", "passes", "closing").repartition(1).write.parquet(path))
    plan = docs.sparkSession.read.parquet(path)
    return copies_of(sizes, plan), plan


def copies_of(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of ``measure`` with the copies that the plan takes of each."""
    copies = F.col("copies") + _drawn("size").cast("int")
    ranked = measured.alias("m").join(plan.alias("p"), F.expr("m.source <=> p.source")).select(
        *[F.col(f"m.{c}") for c in measured.columns if c != "u"], _rank().alias("u"),
        *[F.col(f"p.{c}") for c in plan.columns if c not in ("source", "odds")])
    return ranked.select(*measured.columns, "source_size", "target", copies.cast("int").alias("copies"),
                         (F.col("size") * copies).cast("long").alias("taken"))


def run_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    taken, _ = mix(spark.read.parquet(table_path(tables_dir, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken")
