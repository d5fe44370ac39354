"""Sequential ids for consumers that need small, increasing numbers rather than hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.operators.merges import find_new_rows, additions
from tallyhouse.operators.ordered import number_rows
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Warehouse

ORDER_IDS = Table.of(
    "dds", "order_ids", "object_id string, id bigint, load_no int", "object_id"
)


def assign_ids(
    warehouse: Warehouse, table: Table, documents_df: DataFrame, load_no: int
) -> None:
    """Assign sequential ids to new keys in `documents_df` by first arrival, continuing from the maximum id in `table`.

    Existing keys keep their ids and consume no new ones, so replaying a load is idempotent.
    """
    with warehouse.load(table) as load:
        last_id = load.cursors.get("last_id", 0)
        keys_df = documents_df.groupBy(*table.key).agg(
            F.min("arrival_id").alias("first_arrival")
        )
        numbered_df = number_rows(
            find_new_rows(warehouse.read(table), keys_df, table.key),
            ["first_arrival"],
            "id",
            last_id + 1,
        )
        load.write(additions(numbered_df.withColumn("load_no", lit(load_no))))
        load.cursors["last_id"] = last_id + load.counts[f"{table.name}.added"]
