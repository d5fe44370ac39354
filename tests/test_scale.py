"""Tests for the physical plan properties needed to scale to large inputs."""

from __future__ import annotations

import contextlib
import io
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, udf

from tallyhouse.functions.times import timestamp
from tallyhouse.model.records import ORDER
from tallyhouse.operators.cursors import filter_after_cursor
from tallyhouse.operators.lookups import lookup
from tallyhouse.operators.merges import latest, matching
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.plans.snapshot import Snapshot
from tallyhouse.plans.staging import stage
from tallyhouse.plans.tables import FEED_BY_TABLE, VALIDATED
from tallyhouse.runtime import materialize, run_in_dependency_order, get_shared_folder
from tallyhouse.sources.documents import DocumentStore
from tallyhouse.sources.landing import BONUS_OUTBOX, Landing
from tallyhouse.store import probes
from tallyhouse.store.table import Table
from tests.compare import rows


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def test_lookup_uses_skew_join_even_when_parent_is_aggregated(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    ids_df = spark.range(0, 90_000, numPartitions=8)
    child_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    parent_df = latest(
        spark.range(90_000).selectExpr("id AS key", "id AS version"),
        ["key"],
        ["version"],
    )
    summary_df = lookup(child_df, parent_df, "key").groupBy("key").agg({"text": "max"})
    result_df = summary_df.where("key % 1000 = 0 OR `max(text)` = ''")
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df)


@pytest.mark.usefixtures("many_tasks")
def test_running_total_over_single_large_group_is_evenly_partitioned(spark):
    transactions_df = spark.range(40_000).selectExpr("'hot' AS account", "id")
    balances_df = (
        OrderedGroups.of(transactions_df, ["account"], ["id"])
        .running("balance", "sum", "id")
        .rows
    )
    partition_sizes = rows(
        balances_df.groupBy(spark_partition_id()).agg(count("balance").alias("size")),
        "size",
    )
    assert len(partition_sizes) == 4 and max(partition_sizes) < (13_000,)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("mart", ["settlements", "ledger"])
def test_mart_plans_avoid_python_udfs_forced_broadcasts_and_single_partitions(
    spark, messy_dir, mart
):
    plan = get_query_plan(getattr(Snapshot(spark, messy_dir), mart))
    assert not [
        keyword
        for keyword in ("Python", "Broadcast", "Cartesian", "SinglePartition")
        if keyword in plan
    ]
    assert "partial_max_by" in plan


def test_payload_is_parsed_once_regardless_of_filters(spark, messy_dir):
    closed_df = (
        Snapshot(spark, messy_dir)
        .valid(ORDER)
        .where("order_status = 'CLOSED' AND user_id != restaurant_id")
    )
    assert get_query_plan(closed_df).count("from_json(") == 1
    assert "shard_key" not in get_query_plan(closed_df)


def test_cursor_filter_is_pushed_down_to_scan(spark, messy_dir):
    assert "GreaterThan(id,41)" in get_query_plan(
        filter_after_cursor(Landing(spark, messy_dir).read(BONUS_OUTBOX), {"id": 41})
    )


def test_time_filter_is_pushed_down_to_document_store_with_tz_aware_timestamps(
    spark, settings, tmp_path
):
    settings({"spark.sql.session.timeZone": "UTC"})
    spark.sql(
        "SELECT 'a' AS _id, TIMESTAMP'2024-01-10 12:00:00' AS update_ts"
    ).write.parquet(str(tmp_path / "users"))
    documents_df = DocumentStore(
        "parquet", {"path": f"{tmp_path}/{{collection}}"}
    ).read(spark, "users")
    assert "GreaterThan(update_ts," in get_query_plan(
        documents_df.where(col("update_ts") > timestamp("2024-01-01"))
    )


def test_small_batch_lookup_does_not_shuffle_updated_table(spark, warehouse):
    table = Table.of("dds", "numbers", "id bigint, version int", "id")
    for version, size in enumerate([10_000, 10]):
        with warehouse.load(table) as load:
            load.upsert(
                spark.range(size).selectExpr("id", f"{version} AS version"), ["version"]
            )
    assert "hashpartitioning" not in get_query_plan(
        matching(warehouse.read(table), materialize(spark.range(5)), table.key)
    )


def test_small_load_pushes_key_filters_down_to_row_and_retraction_scans(
    spark, warehouse, settings, monkeypatch
):
    table = Table.of("dds", "names", "name string, version int", "name")
    for version in range(2):
        with warehouse.load(table) as load:
            load.upsert(
                spark.range(1000).selectExpr(
                    "concat('n', id) AS name", f"{version} AS version"
                ),
                ["version"],
            )
    keys_df = materialize(spark.createDataFrame(zip(["n41", "n45'"]), "name string"))
    with warehouse.load(table) as load:
        load.receive(2)
        matched_df = load.with_keys_of(table, keys_df)
        table_scans = [
            node
            for node in get_query_plan(matched_df).split("\n\n")
            if "PushedFilters" in node and "_load" in node
        ]
        assert len(table_scans) == 2
        assert all(
            "And(GreaterThanOrEqual(name,n41),LessThanOrEqual(name,n41))" in scan
            for scan in table_scans
        )
        assert "hashpartitioning" not in get_query_plan(matched_df)
        assert rows(matched_df) == [("n41", 1)]
        assert load.with_keys_of(table, keys_df.limit(0)).isEmpty()

        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(probes, "MOST_LISTED_KEYS", 1)
        assert (
            get_query_plan(load.with_keys_of(table, keys_df)).count(
                "BroadcastHashJoin LeftSemi"
            )
            == 2
        )
        monkeypatch.setattr(probes, "KEY_BROADCAST_BYTES", 100)
        no_broadcast_df = load.with_keys_of(table, keys_df)
        assert "Broadcast" not in get_query_plan(no_broadcast_df) and rows(
            no_broadcast_df
        ) == [("n41", 1)]

        load.receive(1000)
        assert "LeftSemi" not in get_query_plan(load.with_keys_of(table, keys_df))


@pytest.mark.parametrize("most_listed", [3, 1000])
def test_key_filter_returns_exact_matches_regardless_of_key_list_limit(
    spark, monkeypatch, most_listed
):
    monkeypatch.setattr(probes, "MOST_LISTED_KEYS", most_listed)
    monkeypatch.setattr(probes, "MOST_RANGES", 2)
    names = ["", "'", "\\", "a", "a ", "a\0", "！", "😀", None]
    data = [
        (name, number, date(2024, 1, 10 + number))
        for name in names
        for number in (-9, 2, 10, 11, 20)
    ]
    table_df, keys_df = (
        spark.createDataFrame(records, "name string, number int, day date")
        for records in (data, data[::3])
    )
    assert rows(probes.build_key_filter(keys_df)(table_df)) == rows(keys_df.dropna())


def test_full_load_reads_each_payload_once(spark, messy_dir, warehouse):
    landing = Landing(spark, messy_dir)
    feeds = [record.feed for record in VALIDATED.values()]
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda text: read_count.add(1) or text)
    instrumented_dfs = {
        feed: landing.read(feed).withColumn(feed.text, count_reads_udf(feed.text))
        for feed in feeds
    }
    stage(
        warehouse, Landing(spark, messy_dir, elsewhere=instrumented_dfs), FEED_BY_TABLE
    )
    assert (
        read_count.value
        == sum(warehouse.progress(table).counts["rows_read"] for table in VALIDATED)
        > 0
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_failed_job_blocks_only_downstream_jobs(spark):
    executed = []
    jobs = {
        "broken": lambda: 1 / 0,
        "child": lambda: executed.append("child"),
        "other": lambda: executed.append("other"),
    }
    with pytest.raises(ZeroDivisionError):
        run_in_dependency_order(spark, jobs, {"child": ["broken"]})
    assert executed == ["other"]
