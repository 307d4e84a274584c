"""Write a copy of the ledger partitioned for jobs that filter by day or bank group."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.settlement import business_date, with_bank_group
from tallyhouse.schemas import PAYMENT_COLUMNS
from tallyhouse.sources.store import StagingArea, Store

PARTITION_COLUMNS = ["business_date", "bank_group"]


def write_by_bank_group(
    store: Store,
    payments: DataFrame,
    bank_groups: DataFrame,
    table_name: str = "payments_by_bank_group",
) -> DataFrame:
    """Write payments partitioned by business date and bank group, and return the table as read back.

    The rebalance hint coalesces a small partition into one file and splits a large one across tasks.
    """
    dated_payments = payments.select(*PAYMENT_COLUMNS, business_date())
    rows = with_bank_group(dated_payments, bank_groups, "tran_to_bank")
    table_path = store.path(table_name)
    with StagingArea(store) as staging:
        rows.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(
            *PARTITION_COLUMNS
        ).parquet(staging.staged)
        staging.supersede(table_path)
        staging.publish(staging.staged, table_path)
    return store.spark.read.schema(rows.schema).parquet(table_path)
