"""Streaming tests: each query fails between its first write and checkpoint commit, then restarts with more input."""

import datetime
import json
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tablestats.session import get_shared_dir
from tablestats.sources.incremental import MergeTable
from tablestats.sources.store import children
from tablestats.sources.tables import SCHEMAS
from tablestats.streaming import crimes, houses, payments, quotes, trips
from tablestats.streaming.feed import StreamSource
from tests.brute_force import ReferenceFit
from tests.helpers import assert_rows_equal, create_df, write_rows


@pytest.fixture
def interrupted(tmp_path, monkeypatch):
    """Return a function that runs a streaming job over batches, injecting a failure so the first is replayed."""
    source = StreamSource(str(tmp_path / "feed"), files_per_batch=1)
    original_apply = MergeTable.apply

    def apply_then_fail(table, batch_id, batch_df):
        original_apply(table, batch_id, batch_df)
        raise InterruptedError

    def run_with_replay(job, table_name, first_batch, *later_batches):
        write_rows(tmp_path / "feed" / "0.parquet", table_name, first_batch)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(MergeTable, "apply", apply_then_fail)
            job(source, str(tmp_path / "out"))
        for batch_id, rows in enumerate(later_batches, 1):
            write_rows(tmp_path / "feed" / f"{batch_id}.parquet", table_name, rows)
        return job(source, str(tmp_path / "out"))

    return run_with_replay


def read_quarantine(spark, tmp_path, *columns):
    return spark.read.parquet(f"{tmp_path}/out/quarantine/*/part=0").select(*columns)


def test_late_payments_are_aggregated_by_event_date(spark, tmp_path, interrupted):
    def make_payment(payment_id, rental_id, amount, year):
        return (
            payment_id,
            1,
            rental_id,
            Decimal(amount),
            datetime.datetime(year, 1, 1, 23, 30),
            None,
        )

    rentals_df = create_df(spark, [(1, 7)], "rental_id long, store_id long")
    fact_df = interrupted(
        lambda source, output_dir: payments.payment_facts(
            source, rentals_df, output_dir
        ),
        "payments",
        [make_payment(5, 1, "2.50", 2005), make_payment(6, None, "1", 2005)],
        [make_payment(7, 1, "4", 2007)],
        [make_payment(2, 1, "-0.75", 2005), make_payment(9, 404, "1", 2005)],
    )
    days = [datetime.date(year, 1, 1) for year in (2005, 2007)]
    assert_rows_equal(
        fact_df, [(days[0], 7, Decimal("1.75"), 2, 5), (days[1], 7, Decimal(4), 1, 7)]
    )
    assert_rows_equal(read_quarantine(spark, tmp_path, "payment_id"), [(6,), (9,)])


def test_trips_are_deduplicated_across_batches(spark, tmp_path, interrupted):
    def make_trip(trip_id, **overrides):
        return {
            "trip_id": trip_id,
            "strt_statn": 3,
            "start_date": "3/11/2012 02:59:59",
        } | overrides

    demand_df = interrupted(
        lambda source, output_dir: trips.station_hourly_demand(
            spark, source, output_dir
        ),
        "trips",
        [
            make_trip(1),
            make_trip(1),
            make_trip(None),
            make_trip(2, duration=-1),
            make_trip(3, start_date=""),
        ],
        [
            make_trip(1),
            make_trip(2),
            make_trip(None),
            make_trip(None),
            make_trip(4, strt_statn=None),
        ],
    )
    assert_rows_equal(demand_df, [(3, datetime.datetime(2012, 3, 11, 2), 7, 5)])
    expected_reasons = [
        (2, "negative duration"),
        (3, "unreadable start date"),
        (4, "no start station"),
    ]
    assert_rows_equal(
        read_quarantine(spark, tmp_path, "trip_id", "reason"), expected_reasons
    )


def test_crime_in_overlapping_multipolygon_parts_is_counted_once(spark, interrupted):
    square = [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]
    feature = json.dumps(
        {"geometry": {"type": "MultiPolygon", "coordinates": [square, square]}}
    )
    features_df = create_df(spark, [(8, feature)], SCHEMAS["neighborhoods"])
    report = {
        "occurred_at": datetime.datetime(2012, 5, 31, 23),
        "latitude": 2.0,
        "longitude": 1.0,
    }
    counts_df = interrupted(
        lambda source, output_dir: crimes.crime_polygon_counts(
            source, features_df, output_dir
        ),
        "crimes",
        [report, report],
        [report | {"latitude": 2.5}, report | {"occurred_at": None}],
        [report],
    )
    assert_rows_equal(counts_df, [(8, datetime.date(2012, 5, 1), 3)])


def test_upsert_keeps_quote_with_highest_id(spark, interrupted):
    day = datetime.date(2018, 1, 2)
    latest_quotes_df = interrupted(
        lambda source, output_dir: quotes.latest_quotes(spark, source, output_dir),
        "quotes",
        [(5, 1, "AVR", day, None), (1, 1, "BLM", day, 1.0)],
        [(4, 1, "AVR", day, 9.0), (6, 1, "BLM", day, 0.0)],
    )
    assert_rows_equal(
        latest_quotes_df, [(1, "AVR", day, 5, None, 2), (1, "BLM", day, 6, 0.0, 2)]
    )


def test_polling_source_discovers_new_files_while_running(spark, tmp_path):
    batches = []

    def process_batch(batch_df, batch_id):
        batches.append([row.quote_id for row in batch_df.collect()])
        if batch_id:
            raise InterruptedError
        write_rows(tmp_path / "feed" / "later.parquet", "quotes", [{"quote_id": 2}])

    write_rows(tmp_path / "feed" / "first.parquet", "quotes", [{"quote_id": 1}])
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        StreamSource(str(tmp_path / "feed"), interval="100 milliseconds").drain(
            spark, "quotes", str(tmp_path), process_batch
        )
    assert batches == [[1], [2]]


def test_incremental_regression_matches_batch_fit(spark, interrupted):
    areas = [900, 1500, 1100, 2400, 1800]
    prices = [95, 160, 99, 230, 205]
    sales = [
        {"neighborhood": "a", "grlivarea": x, "saleprice": y}
        for x, y in zip(areas, prices)
    ]
    small_group_sales = [sale | {"neighborhood": "b"} for sale in sales[:2]]
    fits_df = interrupted(
        lambda source, output_dir: houses.price_regression(spark, source, output_dir),
        "houses",
        sales[:2] + small_group_sales,
        [*sales[2:], {"id": 1}],
    )
    fit = ReferenceFit(np.column_stack([np.ones(5), areas]), prices)
    assert_rows_equal(
        fits_df,
        [
            ("a", 5, *fit.beta, fit.errors()[1], fit.r_squared),
            ("b", 2, None, None, None, None),
        ],
    )


DAYS = [datetime.datetime(2012, 1, 1) + datetime.timedelta(day) for day in range(20)]
HISTORIES = {
    "quotes": [
        (i, market, "AVR", day.date(), 1.0)
        for i, day in enumerate(DAYS)
        for market in (1, 2)
    ],
    "trips": [
        {"trip_id": 1, "strt_statn": 3, "start_date": f"1/{day.day}/2012 10:00:00"}
        for day in DAYS
    ],
    "payments": [
        {"payment_id": i, "rental_id": 10 * i, "payment_date": day}
        for i, day in enumerate(DAYS)
    ],
}


@pytest.mark.parametrize("table", HISTORIES)
def test_small_batch_reads_and_rewrites_only_affected_partition(
    spark, tmp_path, monkeypatch, table
):
    source = StreamSource(str(tmp_path / "feed"))
    output_dir = str(tmp_path / "out")
    rentals_df = spark.range(200).selectExpr("id AS rental_id", "7L AS store_id")
    run_job = {
        "quotes": lambda: quotes.latest_quotes(spark, source, output_dir),
        "trips": lambda: trips.station_hourly_demand(spark, source, output_dir),
        "payments": lambda: payments.payment_facts(
            source, rentals_df, output_dir, range_rows=20
        ),
    }[table]
    shared_entries_before = set(children(spark, get_shared_dir(spark)))
    write_rows(tmp_path / "feed" / "0.parquet", table, HISTORIES[table])
    run_job()

    reads = []
    lookup_row_counts = []
    original_read = MergeTable._read
    original_join = payments.with_store
    monkeypatch.setattr(
        MergeTable,
        "_read",
        lambda self, paths: reads.append(paths) or original_read(self, paths),
    )
    monkeypatch.setattr(
        payments,
        "with_store",
        lambda *dfs: lookup_row_counts.append(dfs[1].count()) or original_join(*dfs),
    )
    write_rows(tmp_path / "feed" / "1.parquet", table, HISTORIES[table][:1])
    assert run_job().count() == len(HISTORIES[table])

    expected_partitions = {
        "part=2012-01-01_1" if table == "quotes" else "part=2012-01-01"
    }
    assert {
        path.rpartition("/")[2] for paths in reads[:-1] for path in paths
    } == expected_partitions
    assert {
        path.name for path in (tmp_path / "out").glob("*/*_1/part=*")
    } == expected_partitions
    assert lookup_row_counts == ([20] if table == "payments" else [])
    assert set(children(spark, get_shared_dir(spark))) <= shared_entries_before
