"""Tests for URL rules and host trust scores. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from tablewright.llm import url_trust
from tablewright.llm.jobs import URL_RULES
from tablewright.llm.url_trust import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    extract_host_links,
    host_scores,
    classify_urls,
    create_rule_table,
)
from tests.llm.corpora import (
    assert_passthrough_columns_unchanged,
    add_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    physical_plan,
    plans_of_writes,
    collect_tuples,
)

LINKS_SCHEMA = "source string, target string"


def exact_page_rank(
    edges: set[tuple[int, int]], seeds: list[int], num_nodes: int, damping: float
) -> np.ndarray:
    restart = np.bincount(seeds, minlength=num_nodes) / len(seeds)
    transitions = np.zeros((num_nodes, num_nodes))
    for source, target in edges:
        transitions[target, source] = source != target
    transitions[:, transitions.sum(axis=0) == 0] = restart[:, None]
    return np.linalg.solve(
        np.eye(num_nodes) - damping * transitions / transitions.sum(axis=0),
        (1 - damping) * restart,
    )


def test_host_scores_match_exact_page_rank(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(url_trust, "_LINKS_PER_SALT", 4)
    rng = random.Random(1)
    edges = [(rng.randrange(25), rng.randrange(30)) for _ in range(90)] + [
        (0, host) for host in range(30)
    ]
    links_df = create_df(
        spark,
        [(str(src), str(dst)) for src, dst in edges]
        + [(None, "1"), ("1", None), ("", "2"), ("0", "")],
        LINKS_SCHEMA,
    )
    seeds = [
        ("0", True),
        ("0", True),
        ("30", True),
        ("5", False),
        ("6", None),
        (None, True),
    ]
    scores_df = host_scores(
        links_df,
        create_df(spark, seeds, "host string, trusted boolean"),
        PropagationConfig(0.4, 1e-3),
    )
    actual = np.zeros((2, 31))
    for host, trust, distrust in collect_tuples(scores_df):
        actual[:, int(host)] = trust, distrust
    assert actual[0] == pytest.approx(
        exact_page_rank(set(edges), [0, 30], 31, 0.4), abs=3e-4
    )
    assert actual[1] == pytest.approx(
        exact_page_rank({(dst, src) for src, dst in edges}, [5], 31, 0.4), abs=3e-4
    )


def test_iterations_do_not_reshuffle_bucketed_edges(spark, as_if_large):
    links_df = create_df(spark, [("a", "b"), ("b", "c"), ("c", "a")], LINKS_SCHEMA)
    seeds_df = create_df(spark, [("a", True)], "host string, trusted boolean")
    with plans_of_writes(spark, with_shuffles=True) as plans:
        host_scores(links_df, seeds_df, PropagationConfig(damping=0.3, tolerance=0.2))
    iteration_plans = [plan for plan in plans if "inflow" in plan]
    # Expect two shuffles: one to co-partition the ranks with the edges, and one to aggregate the contributions.
    assert len(iteration_plans) > 1 and all(
        "Bucketed: true" in plan and plan.count("Exchange") == 2
        for plan in iteration_plans
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 20_000 + "net"
    expected = [
        (
            "HTTP://WWW.Example.COM/en/x?q=/#f",
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com?to=http://x.net/es/", "example.com", "", None, ALLOW),
        ("://Ä.net/fr/a\nb#x", "Ä.net", "/fr/a\nb", "net/fr/", BLOCK),
        ("http://x.net:80/es/", "x.net:80", "/es/", None, ALLOW),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/", BLOCK),
        *[(url, "", "", None, ALLOW) for url in (None, None, "", "example.com/en/")],
    ]
    pages_df = add_conflicting_columns(
        create_df(spark, [row[:1] for row in expected], "url string"),
        "Host",
        "rules",
        "trust",
    )
    classified_df = classify_urls(
        pages_df,
        create_rule_table(spark, [*URL_RULES, (ALLOW, "net/fr/")]),
        create_df(spark, [], LINKS_SCHEMA),
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert_passthrough_columns_unchanged(classified_df)
    assert "Python" not in physical_plan(classified_df)


def test_host_is_penalized_for_outbound_links_but_not_inbound_links(spark):
    rows = [
        ("http://good.test/", '<a class="x" HREF="https://Friend.test/page">'),
        ("http://bad.test/", "<a href=//victim.test>"),
        ("http://accomplice.test/", "<a href='http://bad.test?x'>"),
        ("http://friend.test/", '<a data-href="http://bad.test/" href="/own">'),
        ("http://victim.test/", None),
    ]
    pages_df = create_df(spark, rows, "url string, html string")
    rules_df = create_rule_table(spark, [(ALLOW, "good.test/"), (BLOCK, "bad.test/")])
    classified_df = classify_urls(
        pages_df,
        rules_df,
        extract_host_links(pages_df),
        PropagationConfig(damping=0.3, tolerance=0.2),
    )
    assert_rows_equal(
        classified_df.filter(classified_df["verdict"] == BLOCK).select("host"),
        [("bad.test",), ("accomplice.test",)],
    )
    assert_rows_equal(
        classified_df.filter("trust > 0").select("host"),
        [("good.test",), ("friend.test",)],
    )
