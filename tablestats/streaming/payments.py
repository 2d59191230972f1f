"""Daily revenue per store, from a stream of payments."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, when

from tablestats.functions.dates import period_start
from tablestats.plans.rentals.marts import with_store
from tablestats.session import run_concurrently, scratch_tables
from tablestats.sources.incremental import AppendTable, MergeTable
from tablestats.sources.tables import SCHEMAS
from tablestats.streaming.feed import StreamSource


class _RentalStoreLookup:
    """Rental-to-store lookup partitioned by ID range. Most payments are for recent rentals, so reads prune well."""

    def __init__(
        self, rentals: DataFrame, range_rows: int, store: Callable[..., DataFrame]
    ):
        count, min_id, max_id = rentals.agg(
            F.count("rental_id"), F.min("rental_id"), F.max("rental_id")
        ).first()
        range_width = (max_id - min_id) // -(-count // range_rows) + 1 if count else 1
        self._range = when(
            col("rental_id").between(min_id, max_id),
            expr(f"rental_id DIV {range_width}"),
        )
        lookup_df = rentals.select(
            "rental_id", "store_id", self._range.alias("id_range")
        ).hint("rebalance", "id_range")
        self._stored = store(lookup_df, partition_by="id_range")

    def needed_by(self, payments: DataFrame) -> DataFrame:
        return self._stored.where(
            col("id_range").isin(payments.agg(collect_set(self._range)).first()[0])
        )


def payment_facts(
    feed: StreamSource,
    rentals: DataFrame,
    output: str,
    unit: str = "day",
    range_rows: int = 1_000_000,
) -> DataFrame:
    """Merge payments into `facts` by payment day and store. Payments with no matching rental go to `quarantine`.

    `rentals` is snapshotted at startup into ID ranges of about `range_rows` rows. Each batch reads only the ranges it
    references and rewrites only the affected partitions of `facts`, which is partitioned by `unit` of payment date.
    """
    spark = rentals.sparkSession
    keys = ["payment_day", "store_id"]
    facts = MergeTable(
        spark,
        f"{output}/facts",
        "payment_day date, store_id bigint, amount decimal(18,2), payments bigint, last_payment_id bigint",
        keys,
        combine={"amount": F.sum, "payments": F.sum, "last_payment_id": F.max},
        partition=period_start("payment_day", unit),
    )
    quarantine = AppendTable(spark, f"{output}/quarantine", SCHEMAS["payments"])

    def process_batch(
        lookup: _RentalStoreLookup, payments: DataFrame, batch_id: int
    ) -> None:
        with scratch_tables(spark) as materialize:
            joined_df = materialize(
                with_store(payments, lookup.needed_by(payments), "left")
            )
            matched_df = joined_df.where("store_id IS NOT NULL").withColumn(
                "payment_day", period_start("payment_date", "day")
            )
            updates_df = matched_df.groupBy(*keys).agg(
                F.sum("amount").alias("amount"),
                F.count("*").alias("payments"),
                F.max("payment_id").alias("last_payment_id"),
            )
            unmatched_df = joined_df.where("store_id IS NULL")
            run_concurrently(
                spark,
                [
                    partial(facts.apply, batch_id, updates_df),
                    partial(quarantine.apply, batch_id, unmatched_df),
                ],
            )

    with scratch_tables(spark) as materialize_lookup:
        feed.drain(
            spark,
            "payments",
            output,
            partial(
                process_batch,
                _RentalStoreLookup(rentals, range_rows, materialize_lookup),
            ),
        )
    return facts.read()
