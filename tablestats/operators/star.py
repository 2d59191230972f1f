"""Helpers for building the dimension and fact tables of a star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    dayofmonth,
    dayofweek,
    lit,
    month,
    posexplode,
    quarter,
    sort_array,
    year,
)

from tablestats.functions import ColumnOrName, as_column
from tablestats.operators.ordering import with_row_number
from tablestats.sources.mart import TableSpec

DIM_TIME = TableSpec(
    "dim_time",
    """date_id bigint, calendar_date date, date_year int, date_quarter int, date_month int, date_day int,
    date_weekday int""",
    primary_key="date_id",
    required=[
        "calendar_date",
        "date_year",
        "date_quarter",
        "date_month",
        "date_day",
        "date_weekday",
    ],
)


def build_date_dimension(
    df: DataFrame, time_col: ColumnOrName, existing: DataFrame | None = None
) -> DataFrame:
    """Return one row per distinct date, with a sequential `date_id` and calendar attributes (Sunday is weekday 1).

    If an `existing` dimension is given, return only new dates, with IDs continuing from its maximum.
    """
    dates_df = (
        df.select(as_column(time_col).cast("date").alias("calendar_date"))
        .dropna()
        .distinct()
    )
    last_id = lit(0).cast("long")
    if existing is not None:
        dates_df = dates_df.join(existing, "calendar_date", "left_anti")
        last_id = coalesce(existing.agg(F.max("date_id")).scalar(), last_id)
    # Dates have low cardinality, so it is safe to collect and number them in a single array.
    date_array_df = dates_df.agg(
        sort_array(collect_list("calendar_date")).alias("dates")
    )
    return date_array_df.select(
        posexplode("dates").alias("index", "calendar_date")
    ).select(
        "calendar_date",
        (last_id + col("index") + 1).alias("date_id"),
        year("calendar_date").alias("date_year"),
        quarter("calendar_date").alias("date_quarter"),
        month("calendar_date").alias("date_month"),
        dayofmonth("calendar_date").alias("date_day"),
        dayofweek("calendar_date").alias("date_weekday"),
    )


def build_fact_table(
    daily_df: DataFrame, dim_time_df: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Build a fact table from measures per `calendar_date` and `grain`, with `date_id` and a sequential `fact_id`."""
    facts_df = daily_df.join(
        dim_time_df.select("calendar_date", "date_id"), "calendar_date"
    ).drop("calendar_date")
    return with_row_number(facts_df, ["date_id", *grain], name="fact_id")


def flatten_bridge_dimension(
    entities_df: DataFrame,
    entity_key: str,
    bridge_df: DataFrame,
    attributes_df: DataFrame,
    attribute_key: str,
) -> DataFrame:
    """Join each entity to its lowest-keyed attribute via the bridge table. Entities with no attribute are dropped."""
    valid_links_df = (
        bridge_df.select(entity_key, attribute_key)
        .distinct()
        .join(attributes_df, attribute_key, "left_semi")
    )
    min_keys_df = valid_links_df.groupBy(entity_key).agg(
        F.min(attribute_key).alias(attribute_key)
    )
    return entities_df.join(min_keys_df.join(attributes_df, attribute_key), entity_key)
