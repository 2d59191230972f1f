"""Test the auxiliary tables that jobs write and how jobs behave on reruns."""

import pytest

from tablestats.operators.columns import UnknownColumnError
from tablestats.operators.constraints import NotNull, Unique
from tablestats.plans import get_equivalent_sql
from tablestats.plans.crimes import neighborhoods
from tablestats.plans.houses.cleaning import houses_clean_load
from tablestats.plans.rentals import marts, reports, upsert
from tablestats.plans.trips.cleaning import trips_clean_load
from tablestats.sources.incremental import MergeTable
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_rows_equal, run_sql, write_tables


@pytest.mark.parametrize(
    ("job", "facts"),
    [(marts.store_revenue_mart, "h_payment"), (marts.film_rental_mart, "h_rental")],
)
def test_mart_rebuild_is_idempotent_and_keeps_all_years(
    spark, sample_dir, tmp_path, job, facts
):
    job(spark, sample_dir, str(tmp_path), "rebuilt")
    assert_matches_sql(
        job(spark, sample_dir, str(tmp_path), "rebuilt"),
        sample_dir,
        get_equivalent_sql(job),
    )
    years_df = spark.sql(
        f"SELECT DISTINCT date_year FROM rebuilt.{facts} JOIN rebuilt.dim_time USING (date_id)"
    )
    assert_rows_equal(years_df, [(2004,), (2005,), (2006,), (2007,)])


def test_upsert_resumes_mid_batch_and_preserves_date_ids(
    spark, sample_dir, tmp_path, monkeypatch
):
    original_apply = MergeTable.apply
    output_dir = str(tmp_path)

    def fail_on_2006_batch(table, batch, df):
        if batch == "2006":
            raise InterruptedError
        original_apply(table, batch, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergeTable, "apply", fail_on_2006_batch)
        upsert.payment_mart_upsert(spark, sample_dir, output_dir)
    partial_mart = upsert.IncrementalPaymentMart(spark, output_dir)
    assert (partial_mart.facts.batches, partial_mart.dim_time.batches) == (
        ["2004", "2005"],
        ["2004", "2005", "2006"],
    )

    for _ in range(2):
        facts_df = upsert.payment_mart_upsert(spark, sample_dir, output_dir)
        assert_matches_sql(
            facts_df, sample_dir, get_equivalent_sql(upsert.payment_mart_upsert)
        )
    dates = upsert.IncrementalPaymentMart(spark, output_dir).dim_time.read().collect()
    assert set(partial_mart.dim_time.read().collect()) < set(dates)
    assert sorted(row.date_id for row in dates) == list(range(1, len(dates) + 1))
    assert sorted(row.calendar_date for row in dates) == sorted(
        {row.payment_day for row in facts_df.collect()}
    )


def test_upsert_adds_late_arriving_payments_to_merged_year(spark, sample_dir, tmp_path):
    snapshot_dir = f"{tmp_path}/early"
    output_dir = f"{tmp_path}/mart"
    snapshot_df = read_table(spark, sample_dir, "payments").where(
        "last_update < '2006-07-01'"
    )
    snapshot_df.write.parquet(f"{snapshot_dir}/payments.parquet")
    read_table(spark, sample_dir, "rentals").where("rental_id % 9 > 0").write.parquet(
        f"{snapshot_dir}/rentals.parquet"
    )
    for input_dir, cumulative_dir in [
        (snapshot_dir, snapshot_dir),
        (sample_dir, sample_dir),
        (snapshot_dir, sample_dir),
    ]:
        facts_df = upsert.payment_mart_upsert(spark, input_dir, output_dir)
        assert_matches_sql(
            facts_df, cumulative_dir, get_equivalent_sql(upsert.payment_mart_upsert)
        )


def test_violation_counts_include_passing_constraints(spark, sample_dir, tmp_path):
    constraints = [
        Unique("film_key", "films", ["film_id"]),
        NotNull("returned", "rentals", ["return_date"]),
    ]
    n_violations = reports.source_constraint_check(
        spark, sample_dir, str(tmp_path), constraints
    ).count()
    assert (
        n_violations
        == read_table(spark, sample_dir, "rentals").where("return_date IS NULL").count()
        > 0
    )
    assert_rows_equal(
        Store(spark, str(tmp_path)).read("violation_counts"),
        [("film_key", 0), ("returned", n_violations)],
    )


def test_trip_load_reports_counts_and_overwrites_previous_run(spark, tmp_path):
    rows = [
        {"seq_id": 1, "duration": -1},
        {"seq_id": 2, "end_date": "2/30/2012 10:00:00"},
        {"seq_id": 3},
    ]
    data_dir = write_tables(tmp_path, trips=rows)
    store = Store(spark, str(tmp_path / "out"))
    for _ in range(2):
        trips_clean_load(spark, data_dir, store.folder)
    assert_rows_equal(store.read("trips").select("seq_id"), [(2,), (3,)])
    assert_rows_equal(store.read("unreadable_dates"), [(2, None, "2/30/2012 10:00:00")])
    assert_rows_equal(store.read("load_report"), [(3, 1, 2)])


def test_house_load_lowercases_names_stores_levels_and_rejects_missing_columns(
    spark, sample_dir, tmp_path
):
    houses_df = read_table(spark, sample_dir, "houses")
    store = Store(spark, str(tmp_path / "out"))
    houses_df.toDF(*map(str.upper, houses_df.columns)).write.parquet(
        f"{tmp_path}/upper/houses.parquet"
    )
    houses_clean_load(spark, f"{tmp_path}/upper", store.folder)
    stored_df = store.read("houses")
    assert stored_df.columns == [*houses_df.columns, "datesold"]
    assert stored_df.schema["lotshape"].metadata == {
        "levels": ["IR3", "IR2", "IR1", "Reg"],
        "ordered": True,
    }
    assert store.read("levels").select("column_name").distinct().count() == 46

    houses_df.drop("fence").write.parquet(f"{tmp_path}/short/houses.parquet")
    with pytest.raises(UnknownColumnError, match="fence"):
        houses_clean_load(spark, f"{tmp_path}/short")


def test_crime_jobs_report_invalid_features_and_missing_coordinates(
    spark, sample_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    neighborhoods.neighborhood_vertex_export(spark, sample_dir, store.folder)
    neighborhoods.crimes_per_neighborhood(spark, sample_dir, store.folder)
    invalid_features_sql = """SELECT feature_id FROM neighborhoods
        WHERE (json_valid(feature) AND feature LIKE '%Polygon%') IS NOT TRUE"""
    assert_rows_equal(
        store.read("unusable_features"), run_sql(sample_dir, invalid_features_sql)
    )
    missing_coordinates_sql = (
        "SELECT count(*), count(*) - count(latitude + longitude) FROM crimes"
    )
    assert_rows_equal(
        store.read("coordinate_report"), run_sql(sample_dir, missing_coordinates_sql)
    )
