"""Payment and rental star schemas, rebuilt from the rental source tables, and their reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tablestats.operators.ordering import descending, with_row_number
from tablestats.operators.star import DIM_TIME, build_date_dimension, build_fact_table
from tablestats.plans import job
from tablestats.session import materialize, unique_name
from tablestats.sources.mart import Mart, TableSpec
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table

DIM_STORE = TableSpec(
    "dim_store",
    "store_id bigint, address string",
    primary_key="store_id",
    required=["address"],
)
H_PAYMENT = TableSpec(
    "h_payment",
    "date_id bigint, store_id bigint, fact_id bigint, amount decimal(18,2), payments bigint",
    primary_key="fact_id",
    required=["amount", "payments"],
    references={"date_id": "dim_time", "store_id": "dim_store"},
)
DIM_FILM = TableSpec(
    "dim_film",
    "film_id bigint, title string, category string",
    "film_id",
    required=["title"],
)
H_RENTAL = TableSpec(
    "h_rental",
    "date_id bigint, film_id bigint, fact_id bigint, rentals bigint",
    primary_key="fact_id",
    required=["rentals"],
    references={"date_id": "dim_time", "film_id": "dim_film"},
)


def with_store(
    payments: DataFrame, rentals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the rental's `store_id` to each payment. The default inner join drops payments without a matching rental.

    Both tables are large, so this is a shuffle join; adaptive query execution handles skewed rental ids.
    """
    return payments.join(rentals.select("rental_id", "store_id"), "rental_id", how)


def aggregate_daily_payments(payments: DataFrame, rentals: DataFrame) -> DataFrame:
    """Sum and count payments per date and store, materialized so the date dimension and facts share one scan.

    Refunds and duplicate payments are included. Payments without a matching rental have a null `store_id`.
    """
    enriched = with_store(payments, rentals, "left").withColumn(
        "calendar_date", col("payment_date").cast("date")
    )
    grouped = enriched.groupBy("calendar_date", "store_id")
    return materialize(
        grouped.agg(F.sum("amount").alias("amount"), count("*").alias("payments"))
    )


def payment_facts(daily_payments: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Build the fact table from the output of `aggregate_daily_payments`, dropping rows with a null `store_id`."""
    return build_fact_table(
        daily_payments.where("store_id IS NOT NULL"), dim_time, ["store_id"]
    )


def with_primary_category(films: DataFrame) -> DataFrame:
    """Select each film's primary category by lowest id, and list the names of its other categories.

    Categories are deduplicated by id, keeping the minimum name. Films without a non-null category id are dropped.
    """
    film_categories = films.selectExpr(
        "film_id",
        "title",
        "array_sort(array_distinct(array_compact(categories.category_id))) AS ids",
        "transform(ids, id -> array_min(filter(categories, entry -> entry.category_id = id).name)) AS names",
    )
    return film_categories.where("size(ids) > 0").selectExpr(
        "film_id",
        "title",
        "ids[0] AS category_id",
        "names[0] AS category",
        "size(ids) AS category_count",
        "array_join(slice(names, 2, size(names)), '|') AS other_categories",
    )


@job
def store_revenue_mart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mart_name: str | None = None,
    first_year: int = 2005,
    last_year: int = 2006,
) -> DataFrame:
    """Rebuild the payment mart, validate its keys, and rank the stores' yearly revenue from the mart tables."""
    payments = read_table(spark, data_dir, "payments")
    rentals = read_table(spark, data_dir, "rentals")
    mart = Mart(
        spark,
        mart_name or unique_name("payment_mart"),
        [DIM_TIME, DIM_STORE, H_PAYMENT],
        output,
    ).recreate()
    daily_payments = aggregate_daily_payments(payments, rentals)
    mart.append(
        dim_time=build_date_dimension(daily_payments, "calendar_date"),
        dim_store=rentals.select("store_id", "store_address")
        .distinct()
        .groupBy("store_id")
        .agg(F.min("store_address").alias("address")),
    )
    mart.append(h_payment=payment_facts(daily_payments, mart.table("dim_time")))
    mart.validate()

    dates = mart.table("dim_time").where(
        col("date_year").between(first_year, last_year)
    )
    yearly_revenue = (
        mart.table("h_payment")
        .join(dates, "date_id")
        .groupBy("store_id", col("date_year").alias("payment_year"))
        .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))
        .join(mart.table("dim_store"), "store_id")
        .select("store_id", "payment_year", "address", "amount")
    )
    return with_row_number(
        yearly_revenue, [descending("amount"), "store_id", "payment_year"]
    )


@job
def film_rental_mart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mart_name: str | None = None,
    year: int = 2005,
    quarter: int = 2,
) -> DataFrame:
    """Rebuild the rental mart, validate its keys, and rank one quarter's daily rental counts per film, highest first."""
    rentals = read_table(spark, data_dir, "rentals")
    films = read_table(spark, data_dir, "films")
    mart = Mart(
        spark,
        mart_name or unique_name("rental_mart"),
        [DIM_TIME, DIM_FILM, H_RENTAL],
        output,
    ).recreate()
    mart.append(
        dim_time=build_date_dimension(rentals, "rental_date"),
        dim_film=with_primary_category(films),
    )
    grouped = rentals.groupBy(
        col("rental_date").cast("date").alias("calendar_date"), "film_id"
    )
    daily_rentals = grouped.agg(count("*").alias("rentals")).join(
        mart.table("dim_film"), "film_id", "left_semi"
    )
    mart.append(
        h_rental=build_fact_table(daily_rentals, mart.table("dim_time"), ["film_id"])
    )
    mart.validate()

    dates = mart.table("dim_time").where(
        (col("date_year") == year) & (col("date_quarter") == quarter)
    )
    report = (
        mart.table("h_rental")
        .join(dates, "date_id")
        .join(mart.table("dim_film"), "film_id")
        .select(
            col("calendar_date").alias("rental_day"),
            "film_id",
            "title",
            "category",
            "rentals",
        )
    )
    return with_row_number(report, [descending("rentals"), "rental_day", "film_id"])


@job
def payment_date_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one row per distinct payment date, with a sequential surrogate key and calendar attributes."""
    dates = build_date_dimension(
        read_table(spark, data_dir, "payments"), "payment_date"
    )
    return Store(spark, output).replace("dim_time", dates)


@job
def payment_fact_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mart_name: str | None = None,
) -> DataFrame:
    """Load only the payment facts, aggregated by date id and store, into a typed table."""
    daily_payments = aggregate_daily_payments(
        read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "rentals")
    )
    mart = Mart(
        spark, mart_name or unique_name("payment_facts"), [H_PAYMENT], output
    ).recreate()
    mart.append(
        h_payment=payment_facts(
            daily_payments, build_date_dimension(daily_payments, "calendar_date")
        )
    )
    return mart.table("h_payment")


@job
def film_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one row per film with its primary category, the one with the lowest id."""
    return Store(spark, output).replace(
        "dim_film", with_primary_category(read_table(spark, data_dir, "films"))
    )
