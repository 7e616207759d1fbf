"""Judge urls by rules, and the hosts that no rule settles by trust that flows along links.

SQL functions only; one pass over the pages' html, then tables with a row a host or link.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvault.llm.work import written

_LINK = r"""(?i)(?:href|src)\s*=\s*["']?https?://([^/"'?#\s>]+)"""
# The policy of ``url_verdicts``: verdict, host (with all its subdomains), start of the path.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/"))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII capitals lowered) and path of an url; both empty for null or without ://."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    part = lambda k: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", k), F.lit(""))
    return _lower(part(1)), part(2)


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): per host with any, the rules of it and its parent domains, longest first; of
    equal ones block comes first."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fits = hosts.select("host", F.explode(parents).alias("rule_host")).join(rules.select(F.col("host").alias("rule_host"), "path", "verdict"), "rule_host")
    rule = F.concat("rule_host", "path")
    return fits.groupBy("host").agg(F.sort_array(F.collect_set(F.struct(F.length(rule).alias("length"), "verdict", "path", rule.alias("rule"))), asc=False).alias("rules"))


def propagate(flows: DataFrame, seeds: DataFrame, damping: float = 0.7, tolerance: float = 1e-3) -> DataFrame:
    """(host, trust, distrust), both from 0 to 1, by personalised PageRank over ``flows`` (source,
    target, links, forward).

    A walk goes on with probability ``damping``, to each target by its share of the source's links, and
    otherwise starts anew at any host.  ``trust`` is the share of the forward walks at a host that
    started at one in ``seeds.trusted``, ``distrust`` that of the other walks that started at one in
    ``seeds.blocked``.  As shares of all walks, neither depends on how many other hosts there are.  The
    ranks only ever grow; the steps end when four of them together add less than ``tolerance`` of the total.
    """
    out = flows.groupBy("source", "forward").agg(F.sum("links").alias("all"))
    shares = written(flows.join(out, ["source", "forward"]).select("source", "target", (F.col("links") / F.col("all")).alias("share"), "forward"), "shares")
    # per direction the walks from seeds, and those from anywhere
    starts = {"trust": F.col("trusted"), "trust_all": F.lit(1.0), "distrust": F.col("blocked"), "distrust_all": F.lit(1.0)}
    start = written(seeds.select("host", *[(v.cast("double") * (1 - damping)).alias(f"start_{c}") for c, v in starts.items()]), "seeds")
    ranks = start.select("host", *[F.col(f"start_{c}").alias(c) for c in starts])
    total = 0.0
    for step in count(1):
        sent = ranks.join(shares, ranks.host == shares.source).groupBy("target").agg(
            *[F.sum(F.when(F.col("forward") == c.startswith("trust"), F.col(c) * F.col("share"))).alias(f"sent_{c}") for c in starts])
        ranks = start.join(sent, start.host == sent.target, "left").select(
            "host", *[(F.col(f"start_{c}") + damping * F.coalesce(f"sent_{c}", F.lit(0.0))).alias(c) for c in starts])
        if step % 4 == 0:
            ranks = written(ranks, "ranks")
            before, total = total, ranks.agg(F.sum(F.col("trust_all") + F.col("distrust_all"))).first()[0] or 0.0
            if total - before <= tolerance * total:
                return ranks.select("host", (F.col("trust") / F.col("trust_all")).alias("trust"), (F.col("distrust") / F.col("distrust_all")).alias("distrust"))


def judge_urls(pages: DataFrame, rules: DataFrame, threshold: float = 1.0, level: float = 1e-3, seed_share: float = 0.75, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: page_id, host, path, rule (null if none fits) and verdict.

    A rule (host, path, verdict) fits its host and all subdomains where the url's path starts with
    the rule's; the longest wins.  Other urls are blocked where their host's distrust is more than
    ``level`` and more than ``threshold`` times its trust.  A host is a seed where rules allow, or
    block, at least ``seed_share`` of its own pages.  Trust flows along the absolute links in the html,
    distrust against them, and both from a domain to its subdomains, never from these to it or to each
    other: a host is not judged by its siblings.  Links count per page of their host, so a verdict does
    not depend on how many pages were seen.

    Null urls and html count as empty, and an empty host has neither trust nor distrust, so it is
    allowed; repeated rows are all judged, an empty table gives no rows, and other columns are ignored.
    """
    host, path = url_parts(F.col(url_col).cast("string"))
    linked = F.regexp_extract_all(F.coalesce(F.col(html_col).cast("string"), F.lit("")), F.lit(_LINK), F.lit(1))
    parsed = written(pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), F.transform(linked, _lower).alias("linked")), "urls")
    pages_of = parsed.groupBy(F.col("host").alias("source")).agg(F.count("*").alias("pages"))
    counted_links = parsed.select(F.col("host").alias("source"), F.explode("linked").alias("target")).groupBy("source", "target").agg(F.count("*").alias("links"))
    links = counted_links.join(pages_of, "source").select("source", "target", (F.col("links") / F.col("pages")).alias("links"))
    sites = written(parsed.select("host").union(links.select("target")).distinct(), "hosts")
    links = links.where("source <> target and source <> '' and target <> ''")
    parent = F.substring("host", F.instr("host", ".") + 1, F.length("host"))
    family = sites.where(parent.contains(".") & F.col("host").contains(".")).select(parent.alias("source"), F.col("host").alias("target"), F.lit(1.0).alias("links"))
    way = lambda df, a, b, forward: df.select(F.col(a).alias("source"), F.col(b).alias("target"), "links", F.lit(forward).alias("forward"))
    flows = way(links, "source", "target", True).union(way(links, "target", "source", False)).union(way(family, "source", "target", True)).union(way(family, "source", "target", False))
    flows = written(flows.groupBy("source", "target", "forward").agg(F.sum("links").alias("links")), "flows")

    fitting = written(host_rules(sites.where("host <> ''"), rules), "rules")
    rule = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    ruled = parsed.drop("linked").join(fitting, "host", "left").withColumn("hit", F.get(rule, F.lit(0))).drop("rules")
    counted = ruled.groupBy("host").agg(*[(F.avg((F.coalesce("hit.verdict", F.lit("")) == v).cast("double")) >= seed_share).cast("double").alias(name) for v, name in (("allow", "trusted"), ("block", "blocked"))])
    nodes = flows.select(F.explode(F.array("source", "target")).alias("host")).union(sites).distinct()
    seeds = nodes.join(counted, "host", "left").na.fill(0, ["trusted", "blocked"])
    suspect = written(propagate(flows, seeds).where((F.col("distrust") > level) & (F.col("distrust") > threshold * F.col("trust"))).where("host <> ''").select("host", F.lit("block").alias("judged")), "suspects")
    return ruled.join(suspect, "host", "left").select("page_id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", "judged", F.lit("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url by ``RULES`` and its host's standing in the link graph."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
