import numpy as np

from tablestats.plans.quotes import prices, returns
from tablestats.sources.store import Store
from tests import brute_force
from tests.brute_force import ReferenceFit, design, f_test
from tests.helpers import assert_rows_equal, load

PREDICTOR_SYMBOLS = ["BLM", "CDX", "DRN", "ELQ", "FNT"]


def read_market_panels(data_dir, symbols, min_days):
    quotes = load(data_dir, "quotes").sort_values("quote_id")
    quotes = quotes.drop_duplicates(["market_id", "symbol", "trade_date"], keep="last")
    quotes = quotes[quotes.price > 0].sort_values("trade_date")
    log_returns = 100 * np.log(
        quotes.price / quotes.groupby(["market_id", "symbol"]).price.shift()
    )
    observations = quotes.assign(
        figure=log_returns.where(quotes.symbol != "RATE", quotes.price)
    )
    wide = observations.pivot(
        index=["market_id", "trade_date"], columns="symbol", values="figure"
    )
    return [
        (market, panel)
        for market, panel in wide[symbols].dropna().groupby("market_id")
        if len(panel) >= min_days
    ]


def test_joint_hypotheses_match_restricted_refits(spark, data_dir, tmp_path):
    expected, correlations = [], []
    for market, panel in read_market_panels(data_dir, ["AVR", *PREDICTOR_SYMBOLS], 7):
        fit = ReferenceFit(design(panel, PREDICTOR_SYMBOLS), panel.AVR)
        restricted_fits = {
            "zero": ReferenceFit(design(panel, PREDICTOR_SYMBOLS[:3]), panel.AVR),
            "equal": ReferenceFit(
                design(panel, PREDICTOR_SYMBOLS[2:]),
                panel.AVR - 0.12 * (panel.BLM + panel.CDX),
            ),
        }
        expected += [
            (market, name, fit.n, fit.rss, restricted.rss, *f_test(restricted, fit))
            for name, restricted in restricted_fits.items()
        ]
        correlations += [
            (market, fit.n, a, b, panel[a].corr(panel[b])) for a in panel for b in panel
        ]
    assert_rows_equal(
        returns.stock_return_hypotheses(spark, data_dir, str(tmp_path)),
        expected,
        abs_tol=1e-300,
    )
    assert_rows_equal(Store(spark, str(tmp_path)).read("correlations"), correlations)


def test_robust_regression_on_returns_and_rate(spark, data_dir, tmp_path):
    expected, wald_tests, residual_tests = [], [], []
    for market, panel in read_market_panels(
        data_dir, ["AVR", *PREDICTOR_SYMBOLS, "RATE"], 30
    ):
        fit = ReferenceFit(design(panel, [*PREDICTOR_SYMBOLS, "RATE"]), panel.AVR)
        covariances = [
            estimator(fit)[1] for estimator in brute_force.AUTOMATIC.values()
        ]
        coefficient_rows = zip(
            fit.names, fit.beta, fit.errors(), *map(fit.errors, covariances)
        )
        expected += [(market, name, fit.n, *stats) for name, *stats in coefficient_rows]
        wald_tests.append((market, *fit.wald(["ELQ", "FNT", "RATE"], covariances[0])))
        residual_tests.append(
            (
                market,
                *(statistic for statistic, _ in brute_force.diagnostics(fit).values()),
            )
        )
    assert_rows_equal(
        returns.stock_rate_robust_regression(spark, data_dir, str(tmp_path)), expected
    )
    store = Store(spark, str(tmp_path))
    assert_rows_equal(
        store.read("wald_test").select("market_id", "f_statistic", "p_value"),
        wald_tests,
    )
    statistics = [
        "breusch_pagan",
        "breusch_godfrey",
        "box_pierce",
        "runs_z",
        "durbin_watson",
    ]
    assert_rows_equal(
        store.read("residual_tests").select("market_id", *statistics), residual_tests
    )
    assert {"daily", "weekly"} <= {
        row.scale for row in store.read("periodicity").collect()
    }


def test_portfolio_accepts_custom_holdings_and_stores_three_recent_returns(
    spark, sample_dir, tmp_path
):
    valuation_df = returns.portfolio_valuation(
        spark, sample_dir, str(tmp_path), {"AVR": 2, "unlisted": 5}
    )
    assert {
        (row.symbol, row.quantity, round(row.weight_pct, 9))
        for row in valuation_df.collect()
    } == {("AVR", 2, 100)}
    assert (
        Store(spark, str(tmp_path)).read("recent_returns").count()
        == 3 * valuation_df.count()
    )


def test_price_panel_reads_wide_format_csv(spark, sample_dir, tmp_path):
    csv_path = tmp_path / "wide.csv"
    csv_path.write_text(
        "market_id,symbol,note,2018-01-02,2018-01-03\n7,AVR,x,1.5,NA\n7,FNT,y,n/a,3\n7,RATE,z,4,4\n"
    )
    panel_df = prices.price_panel_transpose(spark, sample_dir, str(csv_path))
    assert panel_df.dtypes == prices.price_panel_transpose(spark, sample_dir).dtypes
    actual_df = panel_df.selectExpr(
        "market_id", "string(trade_date)", "avr", "blm", "fnt"
    )
    assert_rows_equal(
        actual_df,
        [(7, "2018-01-02", 1.5, None, None), (7, "2018-01-03", None, None, 3.0)],
    )
