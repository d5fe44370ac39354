"""Tests for table storage and monthly exports."""

from __future__ import annotations

import random
import shutil
from datetime import date

import pytest

from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans.archive import merge_into
from tallyhouse.plans.serial_ids import ORDER_IDS, assign_ids
from tallyhouse.runtime import get_shared_folder
from tallyhouse.store.files import ConcurrentWriteError
from tallyhouse.store.monthly import write_monthly_partitions, read_monthly_partitions
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Warehouse
from tests.compare import get_file_mtimes, rows

PRICES = Table.of("dds", "prices", "key string, version int, price int", "key")
PRICES_COPY = Table.of("cdm", "copy", PRICES.schema, "key")


def upsert(warehouse, *records):
    with warehouse.load(PRICES) as load:
        load.upsert(
            warehouse.spark.createDataFrame(records, PRICES.schema), ["version"]
        )


def test_load_writes_only_changes_without_modifying_existing_files(warehouse):
    upsert(warehouse, *((f"k{i}", 1, 10) for i in range(50)))
    initial_df = warehouse.read(PRICES)
    initial_mtimes = get_file_mtimes(warehouse.root)
    upsert(warehouse, ("k0", 2, 20), ("k1", 1, 10), ("new", 1, 30))
    upsert(warehouse, ("k0", 3, 10))
    assert [load.counts for load in warehouse.history(PRICES, after=1)] == [
        {"prices.added": 2, "prices.retracted": 1},
        {"prices.added": 1, "prices.retracted": 1},
    ]
    upserted_df = warehouse.read(PRICES).where("key IN ('k0', 'k1', 'new')")
    assert rows(upserted_df) == [("k0", 3, 10), ("k1", 1, 10), ("new", 1, 30)]
    assert initial_mtimes.items() <= get_file_mtimes(warehouse.root).items()
    assert initial_df.count() == 50


def test_writes_from_failed_load_are_not_visible(spark, warehouse):
    upsert(warehouse, ("a", 1, 10))
    with pytest.raises(OSError), warehouse.load(PRICES) as load:
        load.upsert(spark.createDataFrame([("a", 2, 20)], PRICES.schema), ["version"])
        raise OSError("the machine went away")
    assert rows(Warehouse(spark, warehouse.root).read(PRICES)) == [("a", 1, 10)]
    upsert(warehouse, ("b", 1, 30))
    assert rows(warehouse.read(PRICES)) == [("a", 1, 10), ("b", 1, 30)]


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.load(PRICES) as slow_load:
        slow_load.insert_absent(spark.createDataFrame([("a", 1, 1)], PRICES.schema))
        upsert(warehouse, ("a", 1, 2))
    assert rows(warehouse.read(PRICES)) == [("a", 1, 2)]


def test_compaction_preserves_rows_and_unconsumed_changes(warehouse):
    upsert(warehouse, ("a", 1, 10), ("b", 1, 10))
    with warehouse.load(PRICES_COPY) as load:
        load.changes(PRICES)
    upsert(warehouse, ("a", 2, 20))
    warehouse.compact(PRICES)
    assert len(warehouse.progress(PRICES).folders) == 1
    assert rows(warehouse.read(PRICES)) == [("a", 2, 20), ("b", 1, 10)]
    with warehouse.load(PRICES_COPY) as load:
        assert rows(load.changes(PRICES)) == [("a", 1, 10, -1), ("a", 2, 20, 1)]
    warehouse.compact(PRICES)
    with warehouse.load(PRICES_COPY) as load:
        assert load.changes(PRICES).isEmpty() and not load.has_input


@pytest.mark.usefixtures("small_loads")
def test_compacts_recent_loads_without_rewriting_base_or_restoring_retracted_rows(
    spark, warehouse
):
    rng = random.Random(3)
    expected = {f"k{i}": (0, 0) for i in range(200)}
    upsert(warehouse, *((key, *values) for key, values in expected.items()))
    base_folders = warehouse.progress(PRICES).folders
    for version in range(1, 8):
        batch = {f"k{i}": (version, version) for i in rng.sample(range(196, 204), 4)}
        upsert(warehouse, *((key, *values) for key, values in batch.items()))
        expected.update(batch)
    progress = warehouse.progress(PRICES)
    assert (
        len(progress.folders_by_load) == 2
        and progress.folders_by_load[0] == base_folders
    )
    assert rows(warehouse.read(PRICES)) == sorted(
        (key, *values) for key, values in expected.items()
    )
    for price in range(8):
        filtered_df = warehouse.read(
            PRICES, only=lambda df, price=price: df.where(f"price = {price}")
        )
        assert rows(filtered_df, "key") == sorted(
            (key,) for key, values in expected.items() if values[1] == price
        )


def test_compacted_folders_are_unused_only_after_all_consumers_read_them(warehouse):
    def consume_changes(table):
        with warehouse.load(table) as load:
            return rows(load.changes(PRICES))

    upsert(warehouse, ("a", 1, 10), ("b", 1, 10))
    consume_changes(PRICES_COPY)
    upsert(warehouse, ("a", 2, 20))
    assert warehouse.unused_folders(PRICES, [warehouse.progress(PRICES_COPY)]) == []
    warehouse.compact(PRICES)
    [first_load_folder] = warehouse.unused_folders(
        PRICES, [warehouse.progress(PRICES_COPY)]
    )
    shutil.rmtree(first_load_folder)
    assert consume_changes(PRICES_COPY) == [("a", 1, 10, -1), ("a", 2, 20, 1)]
    [second_load_folder] = warehouse.unused_folders(
        PRICES, [warehouse.progress(PRICES_COPY)]
    )
    shutil.rmtree(second_load_folder)
    assert consume_changes(Table.of("cdm", "newcomer", PRICES.schema, "key")) == [
        ("a", 2, 20, 1),
        ("b", 1, 10, 1),
    ]


def test_failed_load_cleans_up_scratch_files(spark, warehouse):
    scratch_folder = get_shared_folder(spark).removeprefix("file:")
    files_before = get_file_mtimes(scratch_folder).keys()
    with pytest.raises(OSError), warehouse.load(PRICES) as load:
        assert load.materialize(spark.range(3)).count() == 3
        assert get_file_mtimes(scratch_folder).keys() - files_before
        raise OSError("the load fails halfway")
    assert not get_file_mtimes(scratch_folder).keys() - files_before


def test_merge_rejects_duplicate_keys(spark, warehouse):
    with pytest.raises(ConstraintViolation, match="repeat a key"):
        merge_into(
            warehouse,
            PRICES,
            spark.createDataFrame([("a", 1, 1), ("a", 2, 2)], PRICES.schema),
            ["price"],
        )
    assert warehouse.read(PRICES).isEmpty()


def test_replaying_load_preserves_serial_ids(spark, warehouse):
    first_df, second_df = (
        spark.createDataFrame(batch, "object_id string, arrival_id bigint")
        for batch in ([("b", 1), ("a", 2), ("b", 3)], [("a", 4), ("d", 5), ("c", 6)])
    )
    for load_no, documents_df in [
        (1, first_df),
        (1, first_df),
        (2, second_df),
        (1, first_df),
    ]:
        assign_ids(warehouse, ORDER_IDS, documents_df, load_no)
    assert rows(warehouse.read(ORDER_IDS)) == [
        ("a", 2, 1),
        ("b", 1, 1),
        ("c", 4, 2),
        ("d", 3, 2),
    ]


def test_monthly_export_overwrites_only_selected_partitions(spark, tmp_path):
    def write_and_read(total, months, partitions=None):
        totals = [(date(2024, month, 5), total) for month in months]
        statements_df = spark.createDataFrame(totals, "day date, total int")
        write_monthly_partitions(statements_df, "day", str(tmp_path), partitions)
        return rows(
            read_monthly_partitions(spark, str(tmp_path)), "month(day)", "total"
        )

    assert write_and_read(10, [1, 2, 3]) == [(1, 10), (2, 10), (3, 10)]
    january_mtimes = get_file_mtimes(tmp_path / "month=2024-01")
    assert write_and_read(20, [1, 2], partitions=["2024-02", "2024-03"]) == [
        (1, 10),
        (2, 20),
    ]
    assert (
        january_mtimes and get_file_mtimes(tmp_path / "month=2024-01") == january_mtimes
    )
    assert write_and_read(30, []) == []
