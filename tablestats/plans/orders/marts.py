"""A revenue mart over line items, orders, customers, nations and regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tablestats.functions.arithmetic import finite_or_null
from tablestats.operators.ordering import descending, with_row_number
from tablestats.operators.star import flatten_bridge_dimension, build_date_dimension
from tablestats.plans import job
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table


@job
def order_star_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_year: int = 1995,
    last_year: int = 1996,
) -> DataFrame:
    """Store nation and date dimensions with daily revenue facts, and rank the nations' yearly revenue."""
    lineitem, orders, customer, nation, region = (
        read_table(spark, data_dir, name)
        for name in ("lineitem", "orders", "customer", "nation", "region")
    )
    nation_regions = nation.join(region, nation.n_regionkey == region.r_regionkey)
    store = Store(spark, output)
    dim_nation, dim_time = store.replace_all(
        dim_nation=nation_regions.selectExpr(
            "n_nationkey AS nation_key", "n_name AS nation", "r_name AS region"
        ),
        dim_time=build_date_dimension(orders, "o_orderdate"),
    ).values()

    # Pre-aggregate line items to one row per order, since the join needs them partitioned by that key anyway.
    sum_exprs = [
        F.sum("line_count").alias("line_count"),
        F.sum("amount").alias("amount"),
    ]
    daily_revenue = (
        lineitem.groupBy(col("l_orderkey").alias("o_orderkey"))
        .agg(
            count("*").alias("line_count"),
            F.sum(finite_or_null("l_extendedprice")).alias("amount"),
        )
        .join(orders, "o_orderkey")
        .join(customer, col("o_custkey") == col("c_custkey"))
        .groupBy(
            col("o_orderdate").cast("date").alias("calendar_date"),
            col("c_nationkey").alias("nation_key"),
        )
        .agg(*sum_exprs)
        .join(dim_nation, "nation_key", "left_semi")
        .join(dim_time, "calendar_date")
    )
    facts = store.replace(
        "h_order", daily_revenue.select("date_id", "nation_key", "line_count", "amount")
    )

    yearly_revenue = (
        facts.join(
            dim_time.where(col("date_year").between(first_year, last_year)), "date_id"
        )
        .groupBy("nation_key", col("date_year").alias("order_year"))
        .agg(*sum_exprs)
        .join(dim_nation, "nation_key")
        .select("nation_key", "order_year", "nation", "region", "line_count", "amount")
    )
    return with_row_number(
        yearly_revenue, [descending("amount"), "nation_key", "order_year"]
    )


@job
def part_supplier_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one row per ordered part with its primary supplier, the known supplier with the lowest key."""
    parts = read_table(spark, data_dir, "part").selectExpr(
        "p_partkey AS part_key", "p_name AS part"
    )
    suppliers = read_table(spark, data_dir, "supplier").selectExpr(
        "s_suppkey AS supplier_key", "s_name AS supplier"
    )
    bridge = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_partkey AS part_key", "l_suppkey AS supplier_key"
    )
    dimension = flatten_bridge_dimension(
        parts, "part_key", bridge, suppliers, "supplier_key"
    )
    return Store(spark, output).replace(
        "dim_part", dimension.select("part_key", "part", "supplier_key", "supplier")
    )
