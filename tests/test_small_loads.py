"""Tests for the cost of small incremental loads into a large warehouse, measured with Spark job metrics."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse.model.marts import with_accepted_flag
from tallyhouse.plain_sql import load_sql
from tallyhouse.plans import tables
from tallyhouse.plans.detail import load_detail
from tallyhouse.plans.warehouse import compute_control_totals, run_warehouse
from tallyhouse.sources.landing import FEEDS, Landing
from tallyhouse.store.warehouse import Warehouse
from tallyhouse.streaming import monitors
from tests.compare import assert_matches_sql
from tests.costs import measure_job_metrics
from tests.feeds import FeedBuilder

BACKFILL_END = datetime(2024, 3, 25)
NEXT_RUN = datetime(2024, 3, 25, 0, 16)


def land_time_range(
    sample_dir: Path, landing_dir: Path, start: datetime, end: datetime
) -> None:
    """Copy the sample feed rows that arrived in [start, end) into new landing files."""
    for feed in FEEDS:
        table = pq.read_table(sample_dir / f"{feed.name}.parquet").sort_by(
            feed.position[0]
        )
        time_column = next(
            (name for name in ("fetched_at", "event_ts") if name in table.column_names),
            None,
        )
        timestamps = (
            table[time_column]
            if time_column
            else pa.repeat(datetime(2023, 1, 1), len(table))
        )
        arrival_times = pc.cumulative_max(timestamps.cast(pa.int64())).cast(
            timestamps.type
        )
        if batch := table.filter(
            pc.and_(pc.greater_equal(arrival_times, start), pc.less(arrival_times, end))
        ):
            pq.write_table(
                batch,
                landing_dir / f"{feed.name}.parquet" / f"until-{end:%H%M}.parquet",
            )


@pytest.fixture(scope="module")
def backfilled(spark, data_dir, tmp_path_factory):
    """Backfill six months of data and return the feeds, warehouse and job metrics. Tests build on this shared state."""
    feeds = FeedBuilder(tmp_path_factory.mktemp("landing"), first_id=10**15)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    land_time_range(data_dir / "sf0.1", Path(feeds.write()), datetime.min, BACKFILL_END)
    feeds.now = NEXT_RUN
    return (
        feeds,
        warehouse,
        measure_job_metrics(
            spark, lambda: run_warehouse(warehouse, Landing(spark, feeds.write()))
        ),
    )


def add_rating_correction(feeds, warehouse, month: str) -> None:
    """Add a correction that lowers the rating of one delivery in the given order month from 5 to 1."""
    top_rated_df = warehouse.read(tables.DM_DELIVERIES).where(
        f"order_month = '{month}-01' AND rate = 5"
    )
    original = top_rated_df.orderBy("delivery_key").first()
    feeds.delivery(
        original.delivery_key,
        order=original.order_key,
        courier=original.courier_id,
        rate=1,
    )


def test_incremental_load_with_late_correction_costs_fraction_of_backfill(
    spark, data_dir, backfilled
):
    feeds, warehouse, backfill_metrics = backfilled
    land_time_range(data_dir / "sf0.1", feeds.folder, BACKFILL_END, NEXT_RUN)
    add_rating_correction(feeds, warehouse, "2023-10")
    incremental_metrics = measure_job_metrics(
        spark, lambda: run_warehouse(warehouse, Landing(spark, feeds.write()))
    )
    assert incremental_metrics.rows_read < backfill_metrics.rows_read / 10, (
        incremental_metrics,
        backfill_metrics,
    )
    assert incremental_metrics.jobs < backfill_metrics.jobs, (
        incremental_metrics,
        backfill_metrics,
    )
    assert_matches_sql(
        compute_control_totals(warehouse), feeds.folder, load_sql("warehouse_full_load")
    )
    for mart in tables.MARTS:
        assert_matches_sql(
            with_accepted_flag(warehouse.read_all(mart)),
            feeds.folder,
            load_sql(mart.name),
        )


def test_unpaid_deliveries_update_does_not_scan_full_history(spark, backfilled):
    feeds, warehouse, _ = backfilled
    initial_metrics = measure_job_metrics(
        spark, lambda: monitors.update_unpaid_deliveries(warehouse)
    )
    add_rating_correction(feeds, warehouse, "2023-11")
    feeds.delivery("new", order="unpaid")
    load_detail(warehouse, Landing(spark, feeds.write()), [tables.VALID_DELIVERIES])
    incremental_metrics = measure_job_metrics(
        spark, lambda: monitors.update_unpaid_deliveries(warehouse)
    )
    assert incremental_metrics.rows_read < initial_metrics.rows_read / 10, (
        incremental_metrics,
        initial_metrics,
    )
    assert (
        warehouse.read(monitors.UNPAID_DELIVERIES).where("delivery_id = 'new'").count()
        == 1
    )
