import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tablestats.session import SHARED_DIR_CONF, get_shared_dir
from tablestats.sources.incremental import MergeTable
from tablestats.sources.mart import ConstraintError, Mart, TableSpec
from tablestats.sources.store import Store
from tests.helpers import assert_rows_equal, create_df


def make_failing_df(spark):
    return spark.range(4).selectExpr(
        "id AS k", "IF(id = 3, raise_error('stopped'), id) AS total"
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.replace("t", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        store.replace("t", make_failing_df(spark))
    assert store.read("t").count() == 2
    store.replace("t", spark.range(0))
    assert store.read(
        "t"
    ).count() == 0 and f"file:{tmp_path}/t/v000001" in store.superseded("t")


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    def open_table():
        return MergeTable(
            spark,
            str(tmp_path),
            "k long, total long",
            ["k"],
            {"total": F.sum},
            expr("k DIV 10"),
        )

    def make_batch_df(*rows):
        return create_df(spark, rows, "k long, total long")

    assert open_table().read().collect() == []
    open_table().apply("first", make_batch_df((1, 5), (1, 1), (2, 1), (11, 7)))
    open_table().apply("first", make_batch_df((1, 100)))
    open_table().apply("empty", make_batch_df())
    # Simulate a mid-batch failure, which leaves data files without the success marker.
    make_batch_df((1, 999)).write.parquet(str(tmp_path / "000000003_second" / "part=0"))
    assert_rows_equal(open_table().read(), [(1, 6), (2, 1), (11, 7)])
    open_table().apply("second", make_batch_df((1, 4), (3, 3)))

    table = open_table()
    assert_rows_equal(table.read(), [(1, 10), (2, 1), (3, 3), (11, 7)])
    assert table.batches == ["first", "empty", "second"]
    assert table.superseded() == [f"{tmp_path}/000000001_first/part=0"]


def test_reopening_table_does_not_scan_full_history(spark, tmp_path, monkeypatch):
    def open_table():
        return MergeTable(
            spark,
            str(tmp_path),
            "k long, total long",
            ["k"],
            {"total": F.sum},
            col("k"),
        )

    monkeypatch.setattr("tablestats.sources.incremental.REMEMBERED_BATCHES", 3)
    for batch_id, key in enumerate([1, 2, 3, 2, 4, 5, 3]):
        open_table().apply(batch_id, create_df(spark, [(key, 1)], "k long, total long"))
    scanned, list_partitions = [], MergeTable._parts
    monkeypatch.setattr(
        MergeTable,
        "_parts",
        lambda self, write: scanned.append(write) or list_partitions(self, write),
    )
    table = open_table()
    assert_rows_equal(table.read(), [(1, 1), (2, 2), (3, 2), (4, 1), (5, 1)])
    assert (table.batches, scanned) == (["4", "5", "6"], ["000000007_6"])


def test_merge_handles_null_partition_values(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), "k long, total long", ["k"], {"total": F.sum}, col("k")
    )
    for batch_id in (1, 2):
        table.apply(
            batch_id, create_df(spark, [(None, batch_id)], "k long, total long")
        )
    assert_rows_equal(table.read(), [(None, 3)])


def test_mart_appends_by_column_name_and_reports_all_constraint_violations(
    spark, tmp_path
):
    specs = [
        TableSpec("dim", "k int", "k"),
        TableSpec("fact", "id int, k int, x double", "id", ["x"], {"k": "dim"}),
    ]
    mart = Mart(spark, "checked", specs, str(tmp_path)).recreate()
    mart.append(
        dim=create_df(spark, [(1,)], "k int"),
        fact=create_df(spark, [(5, 1, 7)], "x int, k int, id int"),
    )
    assert_rows_equal(mart.table("fact"), [(7, 1, 5.0)])
    mart.validate()
    mart.append(fact=create_df(spark, [(7, 2, None)], "id int, k int, x double"))
    with pytest.raises(
        ConstraintError, match="'fact_k': 1, 'fact_primary_key': 2, 'fact_required': 1"
    ):
        mart.validate()
    assert mart.recreate().table("fact").count() == 0


def test_mart_writes_to_relative_path(spark, tmp_path):
    mart_dir = tmp_path / "it's a mart"
    mart = Mart(
        spark,
        "relative",
        [TableSpec("dim", "id long", "id")],
        os.path.relpath(mart_dir),
    ).recreate()
    mart.append(dim=spark.range(3))
    assert Store(spark, str(mart_dir)).read("dim").count() == 3


def test_mart_does_not_drop_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="would delete"):
        Mart(
            spark, "default", [TableSpec("precious", "id long", "id")], str(tmp_path)
        ).recreate()
    assert spark.table("precious").count() == 3


def test_cluster_requires_shared_dir_config():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_dir(
            SimpleNamespace(
                conf={SHARED_DIR_CONF: "/shared/"}, sparkContext=yarn_context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=yarn_context))
