"""Price series jobs: quote deduplication, returns, panels, merges, gap filling and period extracts."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, when

from tablestats.functions import quoted
from tablestats.operators.columns import cast_columns
from tablestats.operators.reshape import (
    explode_matching_labels,
    pivot_levels,
    transpose_panel,
)
from tablestats.operators.series import (
    TimeSeriesSpec,
    in_month_range,
    get_latest_records,
)
from tablestats.plans import job
from tablestats.session import checkpoint
from tablestats.sources.delimited import read_delimited, read_header
from tablestats.sources.tables import read_table

STOCK_SYMBOLS = ["AVR", "BLM", "CDX", "DRN", "ELQ", "FNT"]
RATE = "RATE"

QUOTE_KEYS = ["market_id", "symbol", "trade_date"]
SYMBOL_SERIES_SPEC = TimeSeriesSpec(["market_id", "symbol"], "trade_date")
MARKET_SERIES_SPEC = TimeSeriesSpec(["market_id"], "trade_date")


def read_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read quotes deduplicated by market, symbol and date. The highest quote id supersedes all earlier ones."""
    return get_latest_records(
        read_table(spark, data_dir, "quotes"), QUOTE_KEYS, "quote_id"
    ).drop("quote_id")


def read_valid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest quotes and keep positive prices. A correction to null or zero removes that day's price."""
    return read_latest_quotes(spark, data_dir).where("price > 0")


def _select_symbol_prices(quotes: DataFrame, symbol: str, alias: str) -> DataFrame:
    return quotes.where(col("symbol") == symbol).select(
        "market_id", "trade_date", col("price").alias(alias)
    )


@job
def daily_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log and simple returns in percent from each series' previous price, regardless of date gaps."""
    return SYMBOL_SERIES_SPEC.returns(read_valid_prices(spark, data_dir), "price")


@job
def price_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' arithmetic and geometric mean, and its mean growth per step from first to last price."""
    return SYMBOL_SERIES_SPEC.growth(read_valid_prices(spark, data_dir), "price")


@job
def series_periodicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' date range and sampling frequency, as a check before merging series."""
    return SYMBOL_SERIES_SPEC.periodicity(read_table(spark, data_dir, "quotes"))


@job
def price_panel_transpose(
    spark: SparkSession, data_dir: str, wide_panel: str | None = None
) -> DataFrame:
    """Pivot stock prices into a panel with one row per market and date and one column per stock.

    `wide_panel` is the path of CSV files to transpose instead of reading the quotes. They have `market_id`, `symbol`
    and one column per ISO date.
    """
    if wide_panel is None:
        panel = pivot_levels(
            read_latest_quotes(spark, data_dir),
            ["market_id", "trade_date"],
            "symbol",
            "price",
            STOCK_SYMBOLS,
        )
    else:
        schema = ", ".join(
            f"{quoted(name)} string" for name in read_header(spark, wide_panel)
        )
        wide_df = cast_columns(
            read_delimited(spark, wide_panel, schema), {"market_id": "bigint"}
        )
        panel = transpose_panel(wide_df, "symbol", STOCK_SYMBOLS, ["market_id"])
    return panel.toDF("market_id", "trade_date", *map(str.lower, STOCK_SYMBOLS))


@job
def merge_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two stocks by outer, inner, left and right join, and sum their prices with and without zero fill."""
    quotes = read_latest_quotes(spark, data_dir)
    merged = MARKET_SERIES_SPEC.merge(
        _select_symbol_prices(quotes, "BLM", "blm"),
        _select_symbol_prices(quotes, "CDX", "cdx"),
    )
    in_left = col("in_left")
    in_right = col("in_right")
    join_filters = {
        "outer": in_left | in_right,
        "inner": in_left & in_right,
        "left": in_left,
        "right": in_right,
    }
    return explode_matching_labels(merged, "join_type", join_filters).selectExpr(
        "market_id",
        "join_type",
        "trade_date",
        "blm",
        "cdx",
        "blm + cdx AS total",
        "IF(in_left, blm, 0) + IF(in_right, cdx, 0) AS filled_total",
    )


@job
def rate_carry_forward_join(
    spark: SparkSession, data_dir: str, share: str = "AVR"
) -> DataFrame:
    """Join the deposit rate to a stock's trading days: by exact date, forward-filled over those days, and as-of."""
    quotes = read_latest_quotes(spark, data_dir)
    joined = MARKET_SERIES_SPEC.join_as_of(
        _select_symbol_prices(quotes, share, "price"),
        _select_symbol_prices(quotes, RATE, "rate"),
        "rate",
    )
    return joined.withColumnRenamed("rate", "rate_same_day")


@job
def price_gap_filling(
    spark: SparkSession, data_dir: str, max_gap: int = 3
) -> DataFrame:
    """Align each series to its market's calendar and apply forward, backward, limited and linear gap filling."""
    prices = read_latest_quotes(spark, data_dir).withColumn(
        "price", when(col("price") > 0, col("price"))
    )
    return SYMBOL_SERIES_SPEC.fill_gaps(
        SYMBOL_SERIES_SPEC.on_shared_calendar(checkpoint(prices), ["market_id"]),
        "price",
        max_gap,
    )


@job
def trim_incomplete_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each market to the range between the first and last dates on which all of its stocks have a price."""
    stock_quotes = read_latest_quotes(spark, data_dir).where(col("symbol") != RATE)
    symbol_counts = stock_quotes.groupBy("market_id").agg(
        count_distinct("symbol").alias("shares")
    )
    price_counts = stock_quotes.groupBy("market_id", "trade_date").agg(
        count("price").cast("int").alias("priced_shares")
    )
    panel = (
        price_counts.join(symbol_counts, "market_id")
        .withColumn("complete", expr("priced_shares = shares"))
        .drop("shares")
    )
    return MARKET_SERIES_SPEC.trim(panel, col("complete"))


@job
def quote_period_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw quotes by month, month range, cutoff date and date list. A quote appears once per matching extract."""
    quotes = read_table(spark, data_dir, "quotes")
    trade_date = col("trade_date")
    extract_filters = {
        "month": in_month_range("trade_date", (2018, 6)),
        "range": in_month_range("trade_date", (2018, 6), (2018, 8)),
        "after": trade_date > datetime.date(2018, 11, 30),
        "listed": trade_date.isin(
            datetime.date(2018, 7, 31), datetime.date(2018, 12, 31)
        ),
    }
    return explode_matching_labels(quotes, "extract_name", extract_filters)


@job
def series_edge_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each series' first and last five months, last year, first two rows, and the start of its last two years."""
    quotes = read_latest_quotes(spark, data_dir)
    ranked = quotes.withColumns(
        {
            "month": SYMBOL_SERIES_SPEC.period_rank("month"),
            "month_from_end": SYMBOL_SERIES_SPEC.period_rank("month", from_end=True),
            "year_from_end": SYMBOL_SERIES_SPEC.period_rank("year", from_end=True),
            "row": SYMBOL_SERIES_SPEC.period_rank(),
        }
    ).withColumn("recent", col("year_from_end") <= 2)
    recency_spec = TimeSeriesSpec([*SYMBOL_SERIES_SPEC.keys, "recent"], "trade_date")
    ranked = ranked.withColumn("recent_month", recency_spec.period_rank("month"))
    selection_filters = {
        "first_months": col("month") <= 5,
        "last_months": col("month_from_end") <= 5,
        "last_year": col("year_from_end") == 1,
        "first_rows": col("row") <= 2,
        "nested": col("recent") & (col("recent_month") <= 5),
    }
    return explode_matching_labels(ranked, "selection", selection_filters).select(
        "selection", *quotes.columns
    )
