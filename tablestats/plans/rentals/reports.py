"""Extracts, constraint checks and time series built directly from the rental source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tablestats.functions.arithmetic import safe_divide
from tablestats.functions.dates import period_start
from tablestats.operators.constraints import (
    ForeignKey,
    NotNull,
    Constraint,
    Unique,
    violation_counts,
    violations,
)
from tablestats.operators.ordering import (
    GroupOrdering,
    position,
    previous_value,
    running_sum,
)
from tablestats.operators.series import TimeSeriesSpec, in_month_range
from tablestats.plans import job
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table

SOURCE_RULES = (
    NotNull("rental_required", "payments", ["rental_id"]),
    ForeignKey("rental_exists", "payments", "rental_id", "rentals", "rental_id"),
    Unique("payment_unique", "payments", ["rental_id", "amount", "payment_date"]),
    ForeignKey("film_exists", "rentals", "film_id", "films", "film_id"),
    Unique("title_unique", "films", ["title"]),
)


@job
def yearly_payment_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store 2005 payments for rental durations over 3 days, 2006 payments for up to 3 days, and their distinct union."""
    payments = read_table(spark, data_dir, "payments").select(
        "rental_id", "amount", "payment_date"
    )
    rentals = read_table(spark, data_dir, "rentals")
    films = read_table(spark, data_dir, "films")

    def extract_payments(year: int, duration_filter: str) -> DataFrame:
        year_payments = payments.where(
            in_month_range("payment_date", (year, 1), (year, 12))
        ).join(rentals, "rental_id")
        matching = year_payments.join(
            films.where(duration_filter), "film_id", "left_semi"
        )
        return matching.select("customer_id", "amount", "payment_date")

    store = Store(spark, output)
    payments_2005, payments_2006 = store.replace_all(
        payment2005=extract_payments(2005, "rental_duration > 3"),
        payment2006=extract_payments(2006, "rental_duration <= 3"),
    ).values()
    combined = store.replace(
        "payments_2005_2006", payments_2005.union(payments_2006).distinct()
    )
    return GroupOrdering(combined, ["payment_date", "customer_id", "amount"]).add(
        position=position()
    )


@job
def source_constraint_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Sequence[Constraint] = SOURCE_RULES,
) -> DataFrame:
    """Quarantine source rows that violate a constraint, and store the violation count for each rule."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("payments", "rentals", "films")
    }
    store = Store(spark, output)
    quarantine = store.replace("quarantine", violations(tables, rules))
    store.replace("violation_counts", violation_counts(quarantine, rules))
    return quarantine.drop("record")


@job
def payment_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running sum and previous amount in time order, overall and per customer, plus the overall running mean."""
    payments = read_table(spark, data_dir, "payments")
    order_cols = ["payment_date", "payment_id"]
    overall_totals = GroupOrdering(payments, order_cols).add(
        running_sum=running_sum("amount"),
        rows=position(),
        previous_amount=previous_value("amount"),
    )
    combined_totals = GroupOrdering(payments, order_cols, by=["customer_id"]).add(
        overall_totals,
        customer_running_sum=running_sum("amount"),
        customer_previous_amount=previous_value("amount"),
    )
    return combined_totals.select(
        "payment_id",
        col("running_sum").cast("decimal(18,2)"),
        safe_divide("running_sum", "rows").alias("running_mean"),
        "previous_amount",
        col("customer_running_sum").cast("decimal(18,2)"),
        "customer_previous_amount",
    )


@job
def monthly_film_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each film's rentals per month from its first rental to its last, filling missing months with 0."""
    grouped = read_table(spark, data_dir, "rentals").groupBy(
        "film_id", period_start("rental_date", "month").alias("period")
    )
    return (
        TimeSeriesSpec(["film_id"], "period")
        .complete(grouped.agg(count("*").alias("rentals")))
        .fillna(0, "rentals")
    )
