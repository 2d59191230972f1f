"""Latest daily prices, from a stream of quotes with corrections and late arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, max_by, pmod

from tablestats.functions.dates import period_start
from tablestats.plans.quotes.prices import QUOTE_KEYS
from tablestats.sources.incremental import MergeTable
from tablestats.streaming.feed import StreamSource


def latest_quotes(
    spark: SparkSession,
    feed: StreamSource,
    output: str,
    unit: str = "day",
    num_buckets: int = 16,
) -> DataFrame:
    """Upsert the quote with the highest ID per market, symbol and date into `prices`, and count its `versions`.

    The table is partitioned by `unit` and `num_buckets` market buckets. Each batch rewrites only affected partitions.
    """
    prices = MergeTable(
        spark,
        f"{output}/prices",
        "market_id bigint, symbol string, trade_date date, quote_id bigint, price double, versions bigint",
        QUOTE_KEYS,
        combine={
            "quote_id": F.max,
            "price": lambda price: max_by(price, "quote_id"),
            "versions": F.sum,
        },
        partition=concat_ws(
            "_", period_start("trade_date", unit), pmod("market_id", lit(num_buckets))
        ),
    )

    def process_batch(quotes: DataFrame, batch_id: int) -> None:
        prices.apply(batch_id, quotes.withColumn("versions", lit(1)))

    feed.drain(spark, "quotes", output, process_batch)
    return prices.read()
