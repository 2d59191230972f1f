"""Incremental loading of the payment facts by batch upsert instead of a full rebuild."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    size,
)

from tablestats.functions.dates import period_start
from tablestats.operators.star import DIM_TIME, build_date_dimension
from tablestats.plans import job
from tablestats.plans.rentals.marts import with_store
from tablestats.session import run_concurrently, new_scratch_path
from tablestats.sources.incremental import AppendTable, MergeTable
from tablestats.sources.tables import read_table

UNDATED_BATCH = "undated"


class IncrementalPaymentMart:
    """A payment mart with stable `dim_time` surrogate keys and `facts` per day and store, partitioned by `unit`.

    The `ledger` is a write-ahead log of every ingested payment. Merges read from it, and each table tracks its own
    applied batches, so a merge interrupted at any point can resume even if the source has since changed.
    """

    def __init__(self, spark: SparkSession, base_path: str, unit: str = "quarter"):
        ledger_schema = "payment_id bigint, booked string, payment_day date, store_id bigint, amount decimal(18,2)"
        self.ledger = AppendTable(
            spark, f"{base_path}/ledger", ledger_schema, partition=col("booked")
        )
        self.dim_time = AppendTable(spark, f"{base_path}/dim_time", DIM_TIME.columns)
        self.facts = MergeTable(
            spark,
            f"{base_path}/h_payment",
            "payment_day date, store_id bigint, amount decimal(18,2), payments bigint, booked array<string>",
            keys=["payment_day", "store_id"],
            combine={
                "amount": F.sum,
                "payments": F.sum,
                "booked": lambda years: array_distinct(flatten(collect_list(years))),
            },
            partition=period_start("payment_day", unit),
        )

    def take_in(self, payments: DataFrame, rentals: DataFrame) -> None:
        """Ingest payments whose ids are not in the ledger. Those without a matching rental are retried on the next run."""
        self._merge_last_intake()
        ingested_ids = self.ledger.read().selectExpr("payment_id AS known_id")
        new_payments = payments.join(
            ingested_ids, expr("payment_id <=> known_id"), "left_anti"
        )
        booking_year = coalesce(
            F.year("last_update").cast("string"), lit(UNDATED_BATCH)
        )
        enriched = new_payments.withColumns(
            {"booked": booking_year, "payment_day": period_start("payment_date", "day")}
        )
        self.ledger.apply(self._intakes + 1, with_store(enriched, rentals))
        self._merge_last_intake()

    @property
    def _intakes(self) -> int:
        return max(map(int, self.ledger.batches), default=0)

    def _merge_last_intake(self) -> None:
        for year, entries in self.ledger.last_batch().items():
            batch_id = year if self._intakes == 1 else f"{year}-{self._intakes}"
            new_dates = build_date_dimension(
                entries, "payment_day", existing=self.dim_time.read()
            )
            fact_deltas = entries.groupBy(*self.facts.keys).agg(
                F.sum("amount").alias("amount"),
                count("*").alias("payments"),
                lit([year]).alias("booked"),
            )
            tasks = [
                partial(self.dim_time.apply, batch_id, new_dates),
                partial(self.facts.apply, batch_id, fact_deltas),
            ]
            run_concurrently(entries.sparkSession, tasks)


@job
def payment_mart_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert payments into the daily fact table, one batch per booking year followed by the undated batch.

    A late-arriving payment updates the fact for its payment date. Rerunning with the same `output` merges only new
    payments, regardless of year. `batches` counts the distinct booking years that contributed to a fact.
    """
    mart = IncrementalPaymentMart(
        spark, output or new_scratch_path(spark, "payment_mart")
    )
    mart.take_in(
        read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "rentals")
    )
    return mart.facts.read().withColumn("batches", size("booked")).drop("booked")
