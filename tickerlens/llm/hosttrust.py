"""URL filter: rules by host and path, and trust spread over links between hosts.

Where no rule decides, a page is judged by its host.  Trust flows from the hosts of allowed
pages along links (personalised PageRank), and distrust flows from the hosts of blocked
pages against them, since a host answers for what it links to.  A host is blocked when its
distrust outweighs its trust.  Everything runs as joins and aggregates; hosts and links are
never gathered in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.session import checkpoint_root, table_path

#: Rules as ``(verdict, host and path)``; a rule fits its host and all subdomains.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
#: Share of its score that a host passes on.
DAMPING = 0.7
#: Rounds end when further ones could change the scores by less than this in all.
TOLERANCE = 1e-3
#: A host is blocked if its distrust is over this many times its trust.
THRESHOLD = 1.0

#: A host with more than one in so many pages is frequent; so there are fewer frequent hosts than this.
FREQUENT = 1000

#: Rounds between checkpoints.
_ROUNDS_PER_JOB = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hosts of the absolute addresses in a page's attributes.
_LINKS = r"""=\s*["']?(?:[Hh][Tt][Tt][Pp][Ss]?:)?//([^/?#"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both are empty without ``://`` and for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffixes(host: Column) -> Column:
    """A host and the domains above it, longest first."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that fit each host, longest first: ``host, rules``."""
    named = rules.select(F.substring_index("rule", "/", 1).alias("domain"), "rule", "rule_verdict",
                         F.expr("substring(rule, instr(rule, '/'))").alias("rule_path"))
    return (hosts.select("host", F.explode(_suffixes(F.col("host"))).alias("domain")).join(named, "domain")
            .groupBy("host").agg(F.reverse(F.array_sort(F.collect_set(
                F.struct(F.length("rule").alias("n"), "rule", "rule_path", "rule_verdict")))).alias("rules")))


def join_hosts(pages: DataFrame, hosts: DataFrame, frequent: DataFrame) -> DataFrame:
    """All ``pages`` with the columns of ``hosts``, which has at most one row for a host.

    Pages are dealt out by host, but for those of the ``frequent`` hosts: they would meet in one
    task, so they stay where they are and the few rows of their hosts are sent to them.
    """
    few = F.broadcast(frequent)
    sent = F.broadcast(hosts.join(few, "host", "left_semi"))
    return (pages.join(few, "host", "left_semi").join(sent, "host", "left")
            .unionByName(pages.join(few, "host", "left_anti").join(hosts, "host", "left")))


def links(pages: DataFrame) -> DataFrame:
    """Links between hosts and on how many pages each stands: ``src, dst, weight``.

    A subdomain and the domain above it are linked both ways, as one owner runs them; names
    without a dot, such as ``org``, have no owner.
    """
    found = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(_LINKS), 1),
                                         lambda h: F.translate(h, _UPPER, _LOWER)))
    outward = (pages.where("host != ''").select(F.col("host").alias("src"), F.explode(found).alias("dst"))
               .groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight")).checkpoint())
    names = (pages.select("host").distinct().unionByName(outward.select(F.col("dst").alias("host"))).distinct()
             .select(F.explode(_suffixes(F.col("host"))).alias("host")).distinct())
    above = F.expr("substring(host, instr(host, '.') + 1)")
    owned = names.select(F.col("host").alias("src"), above.alias("dst")).where("src != dst AND dst LIKE '%.%'")
    both = owned.unionByName(owned.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (outward.unionByName(both.withColumn("weight", F.lit(1.0))).where("src != dst")
            .groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING,
           tolerance: float = TOLERANCE) -> DataFrame:
    """Trust and distrust of every host reached: ``host, trust, distrust``.

    ``seeds`` has ``host, trust, distrust``, each summing to at most 1.  Trust moves along the
    edges and distrust against them, each by its share of the weight.  What a round can still
    change shrinks by ``damping``, so the number of rounds follows from ``tolerance``.
    """
    checkpoint_root(edges.sparkSession)
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    into = edges.groupBy("dst").agg(F.sum("weight").alias("into"))
    shares = edges.join(out, "src").join(into, "dst")
    none = F.lit(0.0)
    arcs = (shares.select(F.col("src").alias("host"), F.col("dst").alias("to"),
                          (F.col("weight") / F.col("out")).alias("onward"), none.alias("backward"))
            .unionByName(shares.select(F.col("dst").alias("host"), F.col("src").alias("to"), none.alias("onward"),
                                       (F.col("weight") / F.col("into")).alias("backward")))
            .groupBy("host", "to").agg(F.sum("onward").alias("onward"), F.sum("backward").alias("backward"))
            .checkpoint())
    sent = seeds.select("host", (F.col("trust") * (1 - damping)).alias("trust"),
                        (F.col("distrust") * (1 - damping)).alias("distrust")).checkpoint()
    scores, rounds = sent, math.ceil(math.log(tolerance, damping))
    for round_no in range(1, rounds + 1):
        passed = arcs.join(scores, "host").select(
            F.col("to").alias("host"), (F.col("trust") * F.col("onward") * damping).alias("trust"),
            (F.col("distrust") * F.col("backward") * damping).alias("distrust"))
        scores = (passed.unionByName(sent).groupBy("host")
                  .agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")))
        if round_no % _ROUNDS_PER_JOB == 0 or round_no == rounds:
            scores = scores.checkpoint()
    return scores


def judge(pages: DataFrame, rules: DataFrame, damping: float = DAMPING, threshold: float = THRESHOLD,
          page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every page.

    ``rules`` has ``rule`` (such as ``example.org/en/``) and ``rule_verdict``; the longest
    that fits decides.  Other pages are blocked if the distrust of their host is over
    ``threshold`` times its trust, and allowed otherwise, also where nothing is known of the
    host.

    A null url, or one without ``://``, has an empty host and path and is allowed; null html
    has no links.  Repeated rows are all judged; their links count as often.  Other columns
    are ignored.
    """
    own = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    host, path = host_and_path(F.col("url"))
    named = own.withColumn("host", host).withColumn("path", path)
    hosts = named.groupBy("host").agg(F.count("*").alias("n")).checkpoint()
    n_pages = hosts.agg(F.sum("n")).first()[0] or 0
    frequent = hosts.where(F.col("n") * FREQUENT > n_pages).select("host")
    fitting = host_rules(hosts, rules).checkpoint()
    first = F.get(F.filter("rules", lambda r: F.col("path").startswith(r["rule_path"])), F.lit(0))
    ruled = (join_hosts(named.select("page_id", "host", "path"), fitting, frequent)
             .withColumn("found", first)
             .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                     F.col("found.rule_verdict").alias("rule_verdict")).checkpoint())
    count = lambda verdict: F.count(F.when(F.col("rule_verdict") == verdict, 1))
    decided = ruled.groupBy("host").agg(count("allow").alias("good"), count("block").alias("bad"))
    good, bad = decided.agg(F.sum("good"), F.sum("bad")).first()
    seeds = decided.where("good + bad > 0").select(
        "host", (F.col("good") / float(good or 1)).alias("trust"), (F.col("bad") / float(bad or 1)).alias("distrust"))
    scores = spread(links(named), seeds, damping)
    trust, distrust = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("trust", "distrust"))
    verdict = F.coalesce("rule_verdict", F.when(distrust > trust * threshold, "block").otherwise("allow"))
    return (join_hosts(ruled, scores, frequent)
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), trust.alias("trust"),
                    distrust.alias("distrust")))


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page by the rules above and by its host."""
    checkpoint_root(spark)
    rules = spark.createDataFrame([(rule, verdict) for verdict, rule in RULES], "rule string, rule_verdict string")
    return judge(spark.read.parquet(table_path(tables_dir, "pages")), rules)
