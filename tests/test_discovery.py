"""Edge-case tests for keys, inclusion dependencies, duplicate submissions, funnels and association rules."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, permutations
from random import Random

import pytest

from tablewright.operators.discovery import (
    find_functional_dependencies,
    find_inclusion_dependencies,
)
from tablewright.plans import JOBS, get_reference_sql
from tablewright.session import SHUFFLE_PARTITIONS, settings, get_shuffle_partitions
from tests.awkward_ledger import write_ledger
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    finished_tasks,
    create_df,
    collect_tuples,
)


def brute_force_minimal_keys(rows: list[tuple], columns: list[str]) -> list[tuple]:
    """Find minimal unique keys by checking every combination of columns."""
    distinct_rows, keys = set(rows), []
    for key_size in range(1, len(columns) + 1):
        for key in map(set, combinations(range(len(columns)), key_size)):
            seen = set()
            key_values = (tuple(row[i] for i in key) for row in distinct_rows)
            if not any(known_key < key for known_key in keys) and not any(
                key_value in seen or seen.add(key_value) for key_value in key_values
            ):
                keys.append(key)
    nullable_indices = {
        i for row in distinct_rows for i, value in enumerate(row) if value is None
    }
    key_labels = [",".join(sorted(columns[i] for i in key)) for key in keys]
    return [
        (label, len(key), len(distinct_rows), bool(key & nullable_indices))
        for label, key in zip(key_labels, keys)
    ]


def test_inclusion_dependencies_support_more_than_64_columns(spark):
    df = spark.range(100).selectExpr(
        *(f"id + {shift} AS c{shift}" for shift in range(70))
    )
    result_df = find_inclusion_dependencies(
        {"t": df}, [f"t.c{shift}" for shift in range(70)], ["t.c0", "t.c69"]
    )
    expected = [
        (f"t.c{a}", f"t.c{b}", 100, 100, 100 - abs(a - b))
        for a in range(70)
        for b in (0, 69)
    ]
    assert_rows_equal(result_df.drop("containment", "coverage"), expected)


def test_funnel_handles_timestamp_ties_multiple_signups_and_user_skew(
    spark, as_if_large, tmp_path
):
    rng = Random(1)
    event_types = ["signup", "view", "click", "purchase", "View", None]
    timestamps = [
        None,
        *(datetime(2024, 1, 1) + timedelta(hours=8 * step) for step in range(400)),
    ]
    visits = [(rng.randrange(1, 150), timestamps[:9]) for _ in range(2500)] + [
        (0, timestamps)
    ] * 900
    events = [
        {
            "event_id": 1,
            "user_id": user_id,
            "ts": rng.choice(user_timestamps),
            "event_type": rng.choice(event_types),
        }
        for user_id, user_timestamps in visits
    ]
    data_dir = write_ledger(tmp_path, {"events": events})
    assert_matches_sql(
        JOBS["event_funnel"](spark, data_dir),
        data_dir,
        get_reference_sql()["event_funnel"],
    )


def test_finds_association_rules_of_any_size(spark, tmp_path):
    rng = Random(2)
    tags = ["a", "B", " a", "é", "𠮷", "ｚ", "c", ""]
    tag_lists = ["|".join(rng.choices(tags, k=rng.randrange(12))) for _ in range(120)]
    postings = [
        {"posting_id": posting_id, "tag_list": tag_list}
        for posting_id, tag_list in enumerate(tag_lists)
    ]
    data_dir = write_ledger(tmp_path, {"postings": postings + postings[:20]})
    assert_matches_sql(
        JOBS["association_rules"](spark, data_dir),
        data_dir,
        get_reference_sql()["association_rules"],
    )


def brute_force_dependencies(rows: list[tuple], columns: list[str]) -> list[tuple]:
    """Check each ordered column pair for a functional dependency by counting every pair of values."""
    dependencies = []
    for determinant, dependent in permutations(range(len(columns)), 2):
        groups = defaultdict(Counter)
        for row in rows:
            groups[row[determinant]][row[dependent]] += 1
        violations = [group.total() - max(group.values()) for group in groups.values()]
        dependencies.append(
            (
                columns[determinant],
                columns[dependent],
                len(groups),
                sum(map(bool, violations)),
                sum(violations),
                not any(violations),
            )
        )
    return dependencies


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("count", [0, 1, 9000])
def test_functional_dependencies_handle_nulls_duplicates_and_skew(spark, count):
    rng = Random(count)
    owners = [rng.choice([None, 0, *rng.sample(range(1500), 3)]) for _ in range(count)]
    texts = [None, "", "=", "a", "A", "a "]
    rows = [
        (index or None, owner, owner and owner % 7, rng.choice(texts))
        for index, owner in enumerate(owners)
    ]
    rows += rows[1::20]
    df = create_df(spark, rows, "id bigint, owner bigint, branch int, text string")
    assert_rows_equal(
        find_functional_dependencies(df, df.columns),
        brute_force_dependencies(rows, df.columns),
    )


@pytest.mark.usefixtures("as_if_large")
def test_shuffle_read_per_task_is_bounded_on_large_skewed_table(spark, tmp_path):
    row_count = 300_000
    columns = ["code", "owner", "place"]
    hash_exprs = [
        f"sha2(string({expr}), 256)"
        for expr in ("id", "if(id % 2 = 0, 0, id % 80000)", "id % 30011")
    ]
    spark.range(0, row_count, 1, 12).selectExpr(*hash_exprs).toDF(
        *columns
    ).write.parquet(str(tmp_path / "rows"))
    with settings(spark, {SHUFFLE_PARTITIONS: "1"}), finished_tasks(spark) as tasks:
        dependencies = collect_tuples(
            find_functional_dependencies(
                spark.read.parquet(str(tmp_path / "rows")), columns
            )
        )
        assert get_shuffle_partitions(spark) == 1
    assert ("code", "owner", row_count, 0, 0, True) in dependencies
    assert ("place", "code", 30_011, 30_011, row_count - 30_011, False) in dependencies
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 0.4 * row_count
    )
