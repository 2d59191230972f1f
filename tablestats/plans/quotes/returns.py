"""Portfolio valuation and regressions of one stock's returns on the others, per market."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, try_divide, when

from tablestats.operators.regression.collinearity import correlations
from tablestats.operators.regression.diagnostics import residual_tests
from tablestats.operators.regression.hypotheses import (
    Restriction,
    linear_hypotheses,
    wald_test,
)
from tablestats.operators.regression.model import Regression
from tablestats.operators.regression.robust import (
    AUTOMATIC_ESTIMATORS,
    NeweyWest,
    with_robust_covariance,
)
from tablestats.operators.reshape import pivot_levels
from tablestats.plans import job
from tablestats.plans.quotes.prices import (
    SYMBOL_SERIES_SPEC,
    RATE,
    STOCK_SYMBOLS,
    read_valid_prices,
)
from tablestats.session import checkpoint
from tablestats.sources.store import Store
from tablestats.sources.tables import literal_table

# Number of shares held per symbol in the default portfolio.
HOLDINGS = {"AVR": 156, "BLM": 2000, "CDX": 378, "DRN": 998, "ELQ": 1983, "FNT": 92468}

EXPLAINED, *OTHER_SHARES = STOCK_SYMBOLS

HYPOTHESES = {
    "zero": [Restriction({"ELQ": 1}), Restriction({"FNT": 1})],
    "equal": [Restriction({"BLM": 1}, 0.12), Restriction({"CDX": 1}, 0.12)],
}


@job
def portfolio_valuation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdings: Mapping[str, int] = HOLDINGS,
) -> DataFrame:
    """Store each holding's value and weight at its latest price, and its last three daily returns."""
    prices = read_valid_prices(spark, data_dir).where(
        col("symbol").isin(list(holdings))
    )
    returns = SYMBOL_SERIES_SPEC.returns(prices, "price").withColumn(
        "recency", SYMBOL_SERIES_SPEC.period_rank(from_end=True)
    )
    store = Store(spark, output)
    recent_returns = store.replace("recent_returns", returns.where("recency <= 3"))
    quantities = broadcast(
        literal_table(spark, holdings.items(), "symbol string, quantity bigint")
    )
    holding_value = col("quantity") * col("price")
    valuation = (
        recent_returns.where("recency = 1")
        .join(quantities, "symbol")
        .select(
            "market_id",
            "symbol",
            col("trade_date").alias("price_date"),
            "price",
            "quantity",
            holding_value.alias("holding_value"),
            try_divide(
                100 * holding_value,
                F.sum(holding_value).over(Window.partitionBy("market_id")),
            ).alias("weight_pct"),
            col("log_return").alias("last_return"),
        )
    )
    return store.replace("valuation", valuation)


def _fit_returns_model(prices: DataFrame, predictors: list[str]) -> Regression:
    """Regress the target stock's log returns on the predictors, using complete dates only. The rate enters in levels."""
    model_value = when(col("symbol") == RATE, col("price")).otherwise(col("log_return"))
    observations = SYMBOL_SERIES_SPEC.returns(prices, "price").withColumn(
        "figure", model_value
    )
    panel = checkpoint(
        pivot_levels(
            observations,
            ["market_id", "trade_date"],
            "symbol",
            "figure",
            [EXPLAINED, *predictors],
        )
    )
    return Regression.fit(
        panel, EXPLAINED, predictors, by=["market_id"], order_by=["trade_date"]
    )


@job
def stock_return_hypotheses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Regress one stock's returns on five others' and test joint hypotheses. Also stores correlations and coefficients."""
    model = _fit_returns_model(read_valid_prices(spark, data_dir), OTHER_SHARES)
    return (
        Store(spark, output)
        .replace_all(
            tests=linear_hypotheses(model, HYPOTHESES),
            correlations=correlations(model, EXPLAINED),
            coefficients=model.coefficients(),
        )["tests"]
        .select(
            "market_id",
            "hypothesis",
            "n",
            "rss",
            "restricted_rss",
            "f_statistic",
            "p_value",
        )
    )


@job
def stock_rate_robust_regression(
    spark: SparkSession, data_dir: str, output: str | None = None, min_days: int = 30
) -> DataFrame:
    """Regress one stock's returns on five others' and the deposit rate, with OLS and three robust standard errors.

    Also stores the series' `periodicity`, the `residual_tests`, the `robust_coefficients` t tests, and a
    Newey-West `wald_test` for excluding the last two stocks and the rate.
    """
    prices = checkpoint(
        read_valid_prices(spark, data_dir).where(
            col("symbol").isin(*STOCK_SYMBOLS, RATE)
        )
    )
    model = _fit_returns_model(prices, [*OTHER_SHARES, RATE]).where(
        col("n") >= min_days
    )
    robust_model = with_robust_covariance(model, *AUTOMATIC_ESTIMATORS).checkpointed()
    store = Store(spark, output)
    term_keys = ["market_id", "term"]
    tables = store.replace_all(
        periodicity=SYMBOL_SERIES_SPEC.periodicity(prices),
        residual_tests=residual_tests(model),
        coefficients=model.coefficients(),
        robust_coefficients=robust_model.coefficients(),
        wald_test=wald_test(
            robust_model.where(col("method") == NeweyWest.name), ["ELQ", "FNT", RATE]
        ),
    )
    methods = [estimator.name for estimator in AUTOMATIC_ESTIMATORS]
    robust_std_errors = pivot_levels(
        tables["robust_coefficients"], term_keys, "method", "std_error", methods
    )
    summary = (
        tables["coefficients"]
        .join(robust_std_errors, term_keys)
        .select(
            *term_keys,
            "n",
            "estimate",
            "std_error",
            *(col(method).alias(f"se_{method}") for method in methods),
        )
    )
    return store.replace("standard_errors", summary)
