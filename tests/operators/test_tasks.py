from tablestats.operators.tasks import map_chunks, map_rows
from tests.helpers import settings

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MEGABYTE = 2**20


def test_map_chunks_limits_chunk_size_for_large_rows_regardless_of_arrow_config(spark):
    blocks_df = spark.range(0, 24, 1, 1).selectExpr(
        "id", f"array_repeat(double(id), {MEGABYTE // 8}) AS values"
    )

    def summarize_chunk(rows):
        return [[(values.sum(), len(rows))] for (values,) in rows]

    with settings(spark, {ARROW_BATCH_BYTES_KEY: "64m"}):
        result = map_chunks(
            blocks_df, summarize_chunk, ["values"], "total double, together int", ["id"]
        ).collect()
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "64m"
    assert [(row.id, row.total) for row in result] == [
        (block_id, block_id * MEGABYTE / 8) for block_id in range(24)
    ]
    assert max(row.together for row in result) <= 3


def test_map_rows_limits_arrow_batch_size_for_many_small_groups(spark):
    groups_df = spark.range(0, 2000, 1, 1).selectExpr(
        "id", "array_repeat(struct(id, double(id) AS x), 730) AS days"
    )

    def get_row_count_and_buffer_size(days):
        return [(days.num_rows, days.get_total_buffer_size())]

    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    result = map_rows(
        groups_df, get_row_count_and_buffer_size, ["days"], "n int, held bigint", ["id"]
    ).collect()
    assert [(row.id, row.n) for row in result] == [
        (group_id, 730) for group_id in range(2000)
    ]
    assert max(row.held for row in result) < 3 * MEGABYTE
