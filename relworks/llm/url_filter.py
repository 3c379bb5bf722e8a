"""Allowing and blocking pages by their urls.

Rules decide what they fit. The rest is decided host by host from the link graph: trust spreads
along links from hosts to the extent that no rule blocks their pages, and distrust from blocked
pages against them, as who links to bad pages is suspect; blocked pages pass no trust on. Both are personalised PageRanks, and
a host is blocked if distrust outweighs trust. Besides hyperlinks, a host and the domain above it
are linked, for they usually have one owner. There is no Python code on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.llm.common import written
from relworks.sources.tables import read_table

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
#: The part of its trust and distrust that a host passes on; rounds between looks at whether they are still moving.
DAMPING, ROUNDS, STILL = 0.85, 6, 0.01
#: A host is blocked from this part of distrust in all that reaches it.
BLOCKED_PART = 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z lower-cased, and the path; both empty for null and for urls without ://."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """A struct with rule and verdict of the longest rule that fits, or null."""
    def fit(rule: str, verdict: str) -> Column:
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        return F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))

    return F.array_max(F.array(*[fit(*r) for r in rules]))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (a, b) between hosts: hyperlinks in ``html``, and both ways between each of
    these hosts and the domain above it, down to two labels."""
    found = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?(?:[a-z]+:)?//([^"'/?#\s>]+)""")))).alias("b"))
    hyper = found.select(F.col("host").alias("a"), F.translate("b", _UPPER, _LOWER).alias("b")).distinct()
    hosts = hyper.select("b").unionByName(pages.select(F.col("host").alias("b"))).distinct()
    labels = F.split("b", r"\.")
    above = hosts.select(F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.struct(
        F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("a"), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("b")))).alias("e"))
    up = above.select("e.*").where("b LIKE '%.%'")
    return (hyper.unionByName(up).unionByName(up.select(F.col("b").alias("a"), F.col("a").alias("b")))
                 .where("a != b AND a != '' AND b != ''").distinct())


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """trust and distrust by host, from ``seeds`` (host, trusted, blocked): trust follows ``links``,
    distrust runs against them. A host passes no trust on to the extent that its pages are blocked.
    Rounds go on until they move less than ``STILL`` of all there is."""
    seeds = written(seeds, "url_filter")
    good = 1 - F.coalesce("blocked", F.lit(0.0))
    out = (links.groupBy("a").agg((1 / F.count(F.lit(1))).alias("passed")).join(seeds.select(F.col("host").alias("a"), "blocked"), "a", "left")
                .select(F.col("a").alias("from"), (F.col("passed") * good).alias("passed")))
    back = links.groupBy("b").agg((1 / F.count(F.lit(1))).alias("passed")).withColumnRenamed("b", "from")
    ways = written(links.join(out, F.col("a") == F.col("from")).select("from", F.col("b").alias("to"), F.col("passed").alias("t"), F.lit(0.0).alias("d"))
                        .unionByName(links.join(back, F.col("b") == F.col("from")).select("from", F.col("a").alias("to"), F.lit(0.0).alias("t"), F.col("passed").alias("d"))),
                   "url_filter")
    start = written(seeds.select("host", (F.col("trusted") * (1 - DAMPING)).alias("trust"), (F.col("blocked") * (1 - DAMPING)).alias("distrust")), "url_filter")
    state, before = start, 0.0
    while True:
        for _ in range(ROUNDS):
            moved = ways.join(state, F.col("from") == F.col("host")).select(
                F.col("to").alias("host"), (F.col("t") * F.col("trust") * DAMPING).alias("trust"), (F.col("d") * F.col("distrust") * DAMPING).alias("distrust"))
            state = moved.unionByName(start).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        state = written(state, "url_filter")
        # Nothing is ever taken back, so the sum only grows, by what the rounds moved.
        now = state.agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0] or 0.0
        if now - before <= STILL * now:
            return state
        before = now


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block), trust and distrust of every page.

    A rule like ``net/es/`` fits pages of its host and all subdomains whose path starts with its own;
    the longest decides. Pages without a rule get their host's verdict, those without a host are
    allowed. Null html has no links. Repeated rows each count. Other columns than page_id, url and
    html are ignored; an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    named = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = written(named.select("page_id", "host", "path", longest_rule(F.col("host"), F.col("path"), rules).alias("by")), "url_filter")
    # Seeds are parts of a host's pages, not their number, so hosts of any size are judged alike.
    blocked = F.count_if(F.coalesce(F.col("by.verdict") == "block", F.lit(False))) / F.count(F.lit(1))
    seeds = ruled.where("host != ''").groupBy("host").agg(blocked.alias("blocked")).withColumn("trusted", 1 - F.col("blocked"))
    hosts = spread(written(host_links(named), "url_filter"), seeds).withColumn(
        "bad", (F.col("distrust") > 0) & (F.col("distrust") >= BLOCKED_PART * (F.col("trust") + F.col("distrust"))))
    own = F.when(F.coalesce("bad", F.lit(False)), "block").otherwise("allow")
    return ruled.join(hosts, "host", "left").select("page_id", "host", "path", F.col("by.rule").alias("rule"),
                                                    F.coalesce("by.verdict", own).alias("verdict"), "trust", "distrust")


def judge_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on every page's url."""
    return judge_urls(read_table(spark, base, "pages"))
