"""Classify URLs with allow and block rules, falling back to link graph scores seeded from the hosts they match.

Trust propagates along links from allowed hosts by personalised PageRank (Gyöngyi, Garcia-Molina and Pedersen, 2004).
Distrust propagates backwards along links from blocked hosts (Krishnan and Raj, 2006), because a host controls its
outbound links but not its inbound links. Only built-in Spark functions are used.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnOrName,
    column,
    alias_columns,
    make_struct,
)
from tablewright.llm.frames import unpack_row_struct
from tablewright.operators.joins import lookup_join
from tablewright.operators.skew import is_small
from tablewright.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_bucketed,
    release,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_LINKS_PER_SALT = 50_000
_EDGE_KEYS = ["trusted", "source", "salt"]


@dataclass(frozen=True)
class PropagationConfig:
    damping: float = 0.85
    """Probability that the random walk follows another link instead of restarting at a seed."""
    tolerance: float = 1e-3
    """Iteration stops once the absolute change in both scores, summed over all hosts, is below this value."""
    max_distrust: float = 0.5
    """A host is blocked if ``distrust / (trust + distrust)`` exceeds this value."""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """A table of ``verdict`` and ``rule`` from a few pairs such as ``(BLOCK, "example.com/en/")``."""
    rows = F.array(
        *(
            make_struct(verdict=F.lit(verdict), rule=F.lit(rule))
            for verdict, rule in rules
        )
    )
    return spark.sql("SELECT 1").select(
        F.inline(rows.cast("array<struct<verdict: string, rule: string>>"))
    )


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if null or absent."""
    return _lower_ascii(_extract_url_part(url, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def extract_host_links(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return the ``source`` and ``target`` host of each absolute link in each page. Null HTML produces no rows."""
    targets = F.explode(F.regexp_extract_all(column(html), F.lit(_LINKED_HOST), 1))
    links = pages.select(extract_host(url).alias("source"), targets.alias("target"))
    return links.withColumn("target", _lower_ascii(F.col("target")))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    config: PropagationConfig = PropagationConfig(),
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust``, to every row.

    A rule is a host plus a path prefix, and matches that host and its subdomains. The longest matching rule takes
    precedence; ties go to the longer host, then to the block rule. A host with more allowed than blocked URLs is a
    trusted seed, and one with fewer is a blocked seed. A URL with no matching rule gets its host's verdict, and is
    allowed if the host has no distrust. A null or malformed URL gets an empty host, whose scores are always zero.
    Duplicate rows are preserved, and rules containing nulls are ignored.
    """
    rows = pages.select(
        F.struct("*").alias("row"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    rules_by_host = materialize(_rules_by_host(rows.select("host").distinct(), rules))
    best_match = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    )
    net_allowed = F.count_if(best_match["verdict"] == ALLOW) - F.count_if(
        best_match["verdict"] == BLOCK
    )
    seeds = (
        lookup_join(rows.select("host", "path"), rules_by_host, ["host"], "inner")
        .groupBy("host")
        .agg(F.when(net_allowed != 0, net_allowed > 0).alias("trusted"))
    )
    hosts = materialize(
        host_scores(links, seeds, config).join(rules_by_host, "host", "full")
    )
    release(rules_by_host)

    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    graph_verdict = F.when(
        distrust > config.max_distrust * (trust + distrust), BLOCK
    ).otherwise(ALLOW)
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": best_match["rule"],
        "verdict": F.coalesce(best_match["verdict"], graph_verdict),
        "trust": trust,
        "distrust": distrust,
    }
    return unpack_row_struct(lookup_join(rows, hosts, ["host"]), new_columns)


def host_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Return ``trust`` and ``distrust`` for each ``host`` with a nonzero score. Each score sums to 1 if it has seeds.

    ``links`` has ``source`` and ``target``, and ``seeds`` has ``host`` and ``trusted``. Both are deduplicated;
    self-links and rows with a null or an empty host are dropped. Both random walks run in the same loop. If the
    ranks are too large to broadcast, the edges are bucketed up front to avoid shuffling them on each iteration.
    """
    if not (0 <= config.damping < 1 and config.tolerance > 0):
        raise ValueError("damping must be from 0 to below 1, and tolerance positive")
    edges, ranks, metrics = _build_walk_graph(links, seeds)
    while True:
        # Replicate a hub's rank for each salt of its edges. Contributions are pre-aggregated before the shuffle.
        salted_ranks = ranks.filter(F.col("degree") > 0).select(
            "trusted",
            F.col("host").alias("source"),
            (F.col("rank") / F.col("degree")).alias("inflow"),
            F.explode(F.sequence(F.lit(0), _salt_count() - 1)).alias("salt"),
        )
        contributions = edges.join(salted_ranks, _EDGE_KEYS).select(
            "trusted", "host", "inflow"
        )
        # Rank that doesn't follow a link, including that of dangling nodes, is redistributed to the seeds.
        non_dangling_rank = F.when(F.col("trusted"), metrics["trust"] or 0.0).otherwise(
            metrics["distrust"] or 0.0
        )
        rank = (1 - config.damping * non_dangling_rank) * F.sum(
            "restart"
        ) + config.damping * F.sum("inflow")
        next_ranks = (
            ranks.withColumn("inflow", F.lit(0.0))
            .unionByName(contributions, allowMissingColumns=True)
            .groupBy("trusted", "host")
            .agg(
                *(F.sum(name).alias(name) for name in ("restart", "degree")),
                rank.alias("rank"),
                F.abs(rank - F.sum("rank")).alias("change"),
            )
        )
        previous_ranks = ranks
        ranks, metrics = materialize_with_metrics(
            next_ranks, change=F.sum("change"), **_non_dangling_rank_sums()
        )
        release(previous_ranks)
        if (metrics["change"] or 0) < config.tolerance:
            break
    release(edges)
    return (
        ranks.filter(F.col("rank") > 0)
        .groupBy("host")
        .agg(*alias_columns(_sum_by_walk(F.col("rank"))))
        .fillna(0.0)
    )


def _non_dangling_rank_sums() -> dict[str, Column]:
    return _sum_by_walk(F.when(F.col("degree") > 0, F.col("rank")))


def _sum_by_walk(value: Column) -> dict[str, Column]:
    return {
        "trust": F.sum(F.when(F.col("trusted"), value)),
        "distrust": F.sum(F.when(~F.col("trusted"), value)),
    }


def _salt_count() -> Column:
    return F.ceil(F.col("degree") / _LINKS_PER_SALT)


def _build_walk_graph(
    links: DataFrame, seeds: DataFrame
) -> tuple[DataFrame, DataFrame, dict]:
    """Return the salted ``source`` to ``host`` edges, initial ranks and non-dangling rank sums for both walks."""
    both_directions = F.array(
        make_struct(trusted=F.lit(True), source="source", host="target"),
        make_struct(trusted=F.lit(False), source="target", host="source"),
    )
    cross_host_links = links.select("source", "target").filter(
        "source NOT IN (target, '') AND target != ''"
    )
    distinct_links = materialize(cross_host_links.distinct())
    seeds, seed_counts = materialize_with_metrics(
        seeds.select("trusted", "host")
        .filter("trusted IS NOT NULL AND host != ''")
        .distinct(),
        **_sum_by_walk(F.lit(1)),
    )
    walk_edges = distinct_links.select(F.inline(both_directions))
    restart = F.when(F.col("trusted"), 1 / (seed_counts["trust"] or 1)).otherwise(
        1 / (seed_counts["distrust"] or 1)
    )
    endpoints = F.array(
        make_struct(host="source", degree=F.lit(1)),
        make_struct(host="host", degree=F.lit(0)),
    )
    nodes = (
        walk_edges.select("trusted", F.inline(endpoints), F.lit(0.0).alias("restart"))
        .union(seeds.select("trusted", "host", F.lit(0), restart))
        .groupBy("trusted", "host")
        .agg(F.sum("restart").alias("restart"), F.sum("degree").alias("degree"))
    )
    ranks, metrics = materialize_with_metrics(
        nodes.withColumn("rank", F.col("restart")), **_non_dangling_rank_sums()
    )
    hubs = ranks.filter(F.col("degree") > _LINKS_PER_SALT).select(
        "trusted", F.col("host").alias("source"), "degree"
    )
    salt = F.coalesce(F.pmod(F.xxhash64("host"), _salt_count()), F.lit(0))
    salted_edges = lookup_join(walk_edges, hubs, ["trusted", "source"]).select(
        *walk_edges.columns, salt.alias("salt")
    )
    edges = (
        materialize(salted_edges)
        if is_small(ranks)
        else materialize_bucketed(salted_edges, _EDGE_KEYS)
    )
    release(distinct_links, seeds)
    return edges, ranks, metrics


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains, as structs that compare by precedence."""
    domain = _lower_ascii(F.substring_index("rule", "/", 1))
    path = F.regexp_extract("rule", "(?s)/.*", 0)
    precedence = make_struct(
        length=F.length("rule"),
        depth=F.length(domain),
        verdict="verdict",
        rule="rule",
        path=path,
    )
    domain_rules = rules.dropna(subset=["verdict", "rule"]).select(
        domain.alias("domain"), precedence.alias("rule")
    )
    (max_labels,) = domain_rules.agg(
        F.max(F.array_size(F.split("domain", r"\.")))
    ).first()
    label_counts = F.sequence(F.lit(1), F.lit(max_labels or 1))
    domains = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", "host", F.lit("."), -count),
    )
    candidates = hosts.select(
        "host", F.explode(F.array_distinct(domains)).alias("domain")
    )
    return (
        lookup_join(candidates, domain_rules, ["domain"], "inner")
        .groupBy("host")
        .agg(F.collect_set("rule").alias("rules"))
    )


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return F.regexp_extract(F.coalesce(column(url), F.lit("")), _HOST_AND_PATH, group)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
