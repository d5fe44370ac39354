"""Test the generic DataFrame operators against brute-force results, with rows spread over multiple partitions."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest

from tallyhouse.operators import merges
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.constraints import (
    RangeRule,
    count_violations,
    find_orphaned_keys,
    find_duplicate_keys,
)
from tallyhouse.operators.cursors import (
    plan_batches,
    read_batch_by_time,
    read_incremental_batch,
)
from tallyhouse.operators.effects import compute_adjusted_means
from tallyhouse.operators.lookups import (
    ParentTable,
    resolve_parents,
    resolve_parents_by_group,
)
from tallyhouse.operators.ordered import OrderedGroups, as_of_join, number_rows
from tests.compare import rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def dice():
    return random.Random(5)


def test_ordered_groups_match_window_functions_when_group_spans_partitions(spark, dice):
    keys = ["hot"] * 8 + ["a", "z", None]
    data = [
        (dice.choice(keys), pos, dice.choice([None, *range(-5, 6)]))
        for pos in dice.sample(range(10**6), 300)
    ]
    df = spark.createDataFrame(data, "key string, place int, value int")
    ordered = OrderedGroups.of(df, ["key"], ["place"])
    assert ordered.sliced.where("key = 'hot'").select("_slice").distinct().count() >= 3

    actual = (
        ordered.running("total", "sum", "value")
        .running("low", "min", "total")
        .before("high", "max", "value")
    )
    over = "OVER (PARTITION BY key ORDER BY place"
    expected_df = df.selectExpr("*", f"sum(value) {over}) AS total").selectExpr(
        "*",
        f"min(total) {over})",
        f"max(value) {over} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"lag(value) {over})",
        f"lead(value) {over})",
    )
    assert rows(
        actual.previous("earlier", "value").following("later", "value").rows
    ) == rows(expected_df)


def test_row_numbers_are_consecutive_across_partitions(spark, dice):
    values = dice.sample(range(-(10**12), 10**12), 500)
    numbered_df = number_rows(
        spark.createDataFrame(zip(values), "value bigint"),
        ["value"],
        "number",
        start=11,
    )
    assert rows(numbered_df, "number", "value") == list(enumerate(sorted(values), 11))


def test_as_of_join_matches_latest_version_at_or_before_probe_time(spark, dice):
    versions = {
        (dice.choice("aaab"), dice.randrange(5, 40)): dice.choice([None, *range(9)])
        for _ in range(25)
    }
    probes = [
        (probe_id, dice.choice("aaaabc"), dice.choice([20, dice.randrange(45)]))
        for probe_id in range(200)
    ]
    joined_df = as_of_join(
        spark.createDataFrame(probes, "id int, key string, moment int"),
        spark.createDataFrame(
            [(*key, price) for key, price in versions.items()],
            "key string, since int, price int",
        ),
        ["key"],
        at="moment",
        since="since",
        probe_id=["id"],
    )
    expected = [
        (
            probe_id,
            key,
            ts,
            versions.get(
                max((v for v in versions if v[0] == key and v[1] <= ts), default=None)
            ),
        )
        for probe_id, key, ts in probes
    ]
    assert rows(joined_df) == expected


def test_connected_components_handle_long_chains_and_skewed_values(spark, dice):
    chain_edges = [
        (node, f"link{link}") for link in range(120) for node in (link, link + 1)
    ]
    skewed_edges = [(node, "office") for node in range(200, 500)]
    random_edges = [
        (dice.randrange(600, 800), f"home{dice.randrange(150)}") for _ in range(250)
    ]
    edges = chain_edges + skewed_edges + random_edges
    groups = []
    for value in {value for _, value in edges}:
        linked = {node for node, other in edges if other == value}
        overlapping = [group for group in groups if group & linked]
        groups = [group for group in groups if not group & linked] + [
            linked.union(*overlapping)
        ]

    actual = {}
    for node, label in find_connected_components(
        spark.createDataFrame(edges, "node int, value string")
    ).collect():
        actual.setdefault(label, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(group) for group in groups if len(group) > 1
    )


def test_adjusted_means_solve_the_normal_equations(spark, dice):
    riders = dice.choices([0] * 6 + [*range(12)], k=900)
    data = [(a, min(a // 3 + dice.randrange(2), 4), dice.randint(1, 5)) for a in riders]
    design = np.array([np.eye(17)[a] + np.eye(17)[12 + b] for a, b, _ in data])
    outcome = np.array([rating for _, _, rating in data])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(17), design.T @ (outcome - outcome.mean())
    )
    ratings_df = spark.createDataFrame(data, "rider int, kitchen int, rate int")
    actual_df = compute_adjusted_means(ratings_df, "rider", "kitchen", "rate", 10.0)
    adjusted_means = [value for _, value in rows(actual_df, "rider", "adjusted")]
    assert adjusted_means == pytest.approx(outcome.mean() + effects[:12], abs=1e-7)


def test_upsert_keeps_newer_target_rows_and_ignores_replays(spark):
    schema = "key string, version int, value string"
    target_df = spark.createDataFrame(
        [("same", 1, "x"), ("old", 1, "x"), ("new", 5, "x"), ("idle", 1, "x")], schema
    )
    batch_df = spark.createDataFrame(
        [("same", 1, "x"), ("old", 2, None), ("new", 4, "y"), ("fresh", 1, "y")], schema
    )
    assert rows(
        merges.compute_upsert_changes(target_df, batch_df, ["key"], ["version"])
    ) == [
        ("fresh", 1, "y", merges.ADDED),
        ("old", 1, "x", merges.RETRACTED),
        ("old", 2, None, merges.ADDED),
    ]
    assert rows(merges.find_new_rows(target_df, batch_df, ["key"])) == [
        ("fresh", 1, "y")
    ]


def test_update_measures_preserves_existing_attributes_including_nulls(spark):
    schema = "key int, name string, total int"
    target_df = spark.createDataFrame(
        [(1, "old", 1), (2, None, 2), (3, "idle", 3)], schema
    )
    batch_df = spark.createDataFrame(
        [(1, "new", None), (2, "new", 20), (4, "new", 40)], schema
    )
    merged_df = merges.update_measures(target_df, batch_df, ["key"], ["total"])
    assert rows(merged_df) == [
        (1, "old", None, "matched"),
        (2, None, 20, "matched"),
        (4, "new", 40, "inserted"),
    ]


def test_first_missing_parent_is_reported_and_defers_entire_group(spark):
    lines_df = spark.createDataFrame(
        [(1, 1, 1), (2, 1, 1), (2, 1, 9), (3, 8, 9)], "event int, shop int, dish int"
    )
    parents = [
        ParentTable(name, spark.sql(f"SELECT 1 AS {name}"), name)
        for name in ("shop", "dish")
    ]
    resolved_by_row = rows(
        resolve_parents(lines_df, *parents), "event", "reason", "missing_key"
    )
    assert resolved_by_row == [
        (1, None, None),
        (2, None, None),
        (2, "dish", "9"),
        (3, "shop", "8"),
    ]
    resolved_by_group = rows(
        resolve_parents_by_group(lines_df, "event", *parents), "event", "reason"
    )
    assert resolved_by_group == [(1, None), (2, "dish"), (2, "dish"), (3, "shop")]


def test_constraints_follow_sql_null_semantics(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (-2, "a"), (None, "a")], "key int, text string"
    )
    assert rows(count_violations(df, [RangeRule("positive", "key", "> 0")])) == [
        ("positive", 5, 1, 1)
    ]
    assert rows(find_duplicate_keys(df, ["key"], "text")) == [(1, 3, 2)]
    assert rows(find_orphaned_keys(df, spark.sql("SELECT -2 AS key"), "key")) == [
        (1, 3)
    ]


def test_time_cursor_does_not_skip_ties_at_batch_boundary(spark):
    ts = datetime(2024, 3, 10, 2, 30)
    updates_df = spark.createDataFrame(
        [(ts, key) for key in ("c", "a", "b'")], "ts timestamp_ntz, key string"
    )
    assert rows(
        read_batch_by_time(updates_df, "ts", "key", (ts, ""), 2),
        "batch_position",
        "key",
    ) == [(1, "a"), (2, "b'")]
    assert rows(
        read_batch_by_time(updates_df, "ts", "key", (ts, "b'"), 2),
        "batch_position",
        "key",
    ) == [(1, "c")]


def test_planned_batches_have_contiguous_cursor_ranges(spark):
    ids_df = spark.createDataFrame(zip([-5, 0, 3, 4, 10, 11, 50]), "id bigint")
    assert rows(plan_batches(ids_df, "id", -1, 4)) == [(1, -1, 10, 4), (2, 10, 50, 2)]
    assert rows(plan_batches(ids_df, "id", -1, 3)) == [(1, -1, 4, 3), (2, 4, 50, 3)]


def test_row_is_new_if_any_column_exceeds_its_cursor(spark):
    source_df = spark.createDataFrame(
        [(1, 1), (2, 9), (7, 1)], "id bigint, poll bigint"
    )
    batch_df, count, cursor = read_incremental_batch(
        source_df.where("id < 7"), ["id", "poll"], {"id": 5, "poll": 5}
    )
    assert (rows(batch_df), count, cursor) == ([(2, 9)], 1, {"id": 5, "poll": 9})
    assert rows(read_incremental_batch(source_df, ["id", "poll"], cursor)[0]) == [
        (7, 1)
    ]
