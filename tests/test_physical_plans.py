"""Tests for physical plan properties that only matter at scale."""

import re
from functools import partial

import pytest

from tablestats.operators.constraints import ForeignKey, Unique
from tablestats.operators.joins import join_summary, lookup
from tablestats.plans.quotes.prices import quote_period_extracts
from tablestats.plans.rentals.marts import with_store
from tablestats.plans.trips.durations import trips_sorted_positions
from tablestats.plans.trips.riders import stratified_split
from tablestats.plans.trips.stations import destination_summary
from tests.helpers import settings

RENTAL_FOREIGN_KEY = ForeignKey("rule", "facts", "rental_id", "dimension", "rental_id")
JOINS = {
    "summary": lambda fact_df, dim_df: join_summary(
        fact_df, fact_df.groupBy("rental_id").count(), ["rental_id"]
    ),
    "lookup": lambda fact_df, dim_df: lookup(fact_df, "rental_id", dim_df, "rental_id"),
    "store": with_store,
    "optional_store": partial(with_store, how="left"),
    "unique": lambda fact_df, dim_df: Unique("rule", "facts", ["rental_id"]).offenders(
        {"facts": fact_df}
    ),
    "foreign_key": lambda fact_df, dim_df: RENTAL_FOREIGN_KEY.offenders(
        {"facts": fact_df, "dimension": dim_df}
    ),
}


def get_executed_plan(df) -> str:
    df.toArrow()
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "forced", [True, False], ids=["library_session", "plain_session"]
)
@pytest.mark.parametrize("join", JOINS)
def test_aqe_splits_skewed_partition_in_non_broadcast_join(spark, join, forced):
    fact_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 7, id) AS rental_id", "md5(string(id)) AS payload"
    )
    dim_df = spark.range(90_000).selectExpr("id AS rental_id", "id % 40 AS store_id")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": forced,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(JOINS[join](fact_df, dim_df))


def test_date_range_filters_are_pushed_down(spark, sample_dir):
    plan = get_executed_plan(quote_period_extracts(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(trade_date,2018-06-01)" in plan and "Exchange" not in plan
    )


def test_unused_columns_are_pruned(spark, sample_dir):
    plan = get_executed_plan(destination_summary(spark, sample_dir))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<duration:int,end_statn:bigint>"
    }


def test_stratified_split_avoids_shuffle_on_low_cardinality_labels(spark, sample_dir):
    assert "hashpartitioning" not in get_executed_plan(
        stratified_split(spark, sample_dir)
    )


def test_trips_sorted_positions_uses_single_shuffle(spark, sample_dir):
    plan = get_executed_plan(trips_sorted_positions(spark, sample_dir)).partition(
        "== Initial Plan =="
    )[0]
    assert plan.count("Exchange hashpartitioning") == 1
