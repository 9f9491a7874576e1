"""Tests for stock split inference and the tax statement, using small cases with known results."""

import random
from datetime import date
from itertools import product

import pytest

from bolsamart.analytics import taxes
from bolsamart.plans import market, portfolios
from tests.support import (
    make_fundamentals_row,
    jan,
    make_quote,
    trade,
    to_sorted_tuples,
    make_user,
    write_inputs,
)

PRICED_TRADES_SCHEMA = (
    "usuario_id int, ticker string, day date, bought bigint, sold bigint, price double"
)


def make_quote_series(stock, closes, market_caps=None, **fields):
    """Build daily quotes starting on January 1, with a constant market cap by default."""
    values = zip(closes, market_caps or [1e9] * len(closes))
    return [
        make_quote(stock, jan(day), close, market_cap=market_cap, **fields)
        for day, (close, market_cap) in enumerate(values, start=1)
    ]


def test_split_requires_persistent_price_jump_and_supporting_evidence(spark, tmp_path):
    halved_closes = [40.0] * 3 + [20.0] * 3
    null_caps = [None] * 6
    quotes = [
        *make_quote_series("SPLIT", [40.0, 41.0, 40.0, 20.4, 20.0, 21.0]),
        *make_quote_series("REVERSE", [1.0, 1.0, 1.0, 0.0, None, 9.9, 10.0, 10.0]),
        *make_quote_series("THREE_FOR_TWO", [30.0] * 3 + [20.0] * 3),
        *make_quote_series("BY_CHANGE", halved_closes, null_caps, change=0.0),
        *make_quote_series("BY_BOOK_VALUE", halved_closes, null_caps),
        *make_quote_series("GLITCH", [10.0, 10.0, 1000.0, 10.0, 10.0, 1000.0]),
        *make_quote_series(
            "CRASH", halved_closes, [close * 1e6 for close in halved_closes]
        ),
        *make_quote_series("DENIED", halved_closes),
        *make_quote_series("NO_WITNESS", halved_closes, null_caps),
    ]
    fundamentals = [
        make_fundamentals_row(ticker, jan(day), cotacao=price)
        for ticker, prices in [("BY_BOOK_VALUE", halved_closes), ("DENIED", [40.0] * 6)]
        for day, price in enumerate(prices, start=1)
    ]
    data_dir = write_inputs(
        tmp_path, bronze_quotes=quotes, bronze_fundamentals=fundamentals
    )
    assert to_sorted_tuples(
        market.share_splits(spark, data_dir), "ticker", "day", "split_ratio"
    ) == [
        ("BY_BOOK_VALUE", jan(4), 2),
        ("BY_CHANGE", jan(4), 2),
        ("REVERSE", jan(6), 0.1),
        ("SPLIT", jan(4), 2),
        ("THREE_FOR_TWO", jan(4), 1.5),
    ]


def test_split_ratios_are_simple_fractions_despite_price_rounding(spark, tmp_path):
    def make_split_quotes(stock, prices, ratio):
        """Build quotes with prices rounded to cents; the last five are post-split."""
        share_counts = [1e6] * (len(prices) - 5) + [1e6 * ratio] * 5
        market_caps = [price * count for price, count in zip(prices, share_counts)]
        return make_quote_series(
            stock, [round(price, 2) for price in prices], market_caps
        )

    quotes = [
        *make_split_quotes(
            "PENNY", [0.468, 0.463, 0.458, 0.0463, 0.0462, 0.0457, 0.0451, 0.0445], 10
        ),
        *make_split_quotes("FIVE_FOR_FOUR", [50, 51, 50, 40.8, 40, 41, 42, 41], 5 / 4),
        *make_split_quotes("SEVEN_FOR_TWO", [70, 71, 70, 20.3, 20, 19, 20, 21], 7 / 2),
        *make_split_quotes("THREE_FOR_FOUR", [30, 30, 30, 40, 40, 41, 40, 40], 3 / 4),
        *make_split_quotes("NEW_ISSUE", [50, 51, 50, 47.5, 50, 51, 50, 49], 5 / 4),
        *make_split_quotes("BAD_DAY", [50, 51, 50, 40, 40, 41, 42, 41], 1),
        *make_split_quotes("ONE_CENT_DOWN", [0.0155] * 3 + [0.0145] * 5, 1),
        *make_quote_series("MILD_GLITCH", [50.0] * 4 + [40.0] + [50.0] * 4 + [40.0]),
    ]
    data_dir = write_inputs(tmp_path, bronze_quotes=quotes)
    assert dict(
        to_sorted_tuples(market.share_splits(spark, data_dir), "ticker", "split_ratio")
    ) == {
        "FIVE_FOR_FOUR": 1.25,
        "PENNY": 10,
        "SEVEN_FOR_TWO": 3.5,
        "THREE_FOR_FOUR": 0.75,
    }
    assert market.share_splits(spark, data_dir, min_ratio=2).count() == 2


def test_sample_data_splits_have_standard_ratios(spark, data_root):
    ratios = dict(
        to_sorted_tuples(
            market.share_splits(spark, str(data_root / "sf0.1")),
            "ticker",
            "split_ratio",
        )
    )
    assert (len(ratios), ratios["VJJXD3"], set(ratios.values())) == (
        14,
        10,
        {0.1, 2, 4, 10},
    )


def test_adjusts_prices_and_holdings_across_two_splits(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        bronze_quotes=make_quote_series(
            "A", [60.0] * 3 + [30.0] * 3 + [10.0] * 3 + [1000.0]
        ),
        bronze_trades=[
            trade(1, "A", date(2020, 1, 1), 10),
            trade(1, "A", jan(4), -5),
            trade(2, "A", jan(7), 1),
        ],
    )
    history = market.split_adjusted_prices(spark, data_dir)
    assert to_sorted_tuples(
        history, "day", "factor", "adjusted_close", "held", "adjusted_held"
    ) == [
        *((jan(day), 6, 10, 10, 60) for day in (1, 2, 3)),
        *((jan(day), 3, 10, 5, 45) for day in (4, 5, 6)),
        *((jan(day), 1, 10, 6, 46) for day in (7, 8, 9)),
        (jan(10), 1, None, 6, 46),
    ]
    assert to_sorted_tuples(portfolios.split_adjusted_positions(spark, data_dir)) == [
        (1, "A", 2, 5, 45)
    ]


def test_split_adjustment_removes_large_jumps_from_sample_prices(spark, data_root):
    history = market.split_adjusted_prices(spark, str(data_root / "sf0.01")).toPandas()
    valid_prices = (
        history.dropna(subset="adjusted_close").sort_values("day").groupby("ticker")
    )
    assert not valid_prices.close.pct_change().dropna().between(-0.3, 0.4).all()
    assert valid_prices.adjusted_close.pct_change().dropna().between(-0.3, 0.4).all()


def make_zero_fee_trades(spark, trades):
    return spark.createDataFrame(
        [(*row, 0.0) for row in trades], f"{PRICED_TRADES_SCHEMA}, fees double"
    )


def test_day_trade_gains_are_computed_separately_from_held_position(spark):
    trades = [(2, 100, 0, 10.0), (3, 50, 0, 20.0), (3, 0, 80, 22.0), (4, 0, 100, 9.0)]
    rows = [(1, "A", jan(day), *rest) for day, *rest in trades]
    trades_df = make_zero_fee_trades(spark, rows)
    assert to_sorted_tuples(
        taxes.compute_disposals(trades_df),
        "day",
        "is_day_trade",
        "sales",
        "uncovered",
        "gain",
    ) == [
        (jan(3), False, 30 * 22, 0, 30 * 12),
        (jan(3), True, 50 * 22, 0, 50 * 2),
        (jan(4), False, 100 * 9, 30 * 9, 70 * -1),
    ]


def test_disposals_match_iterative_average_cost_calculation(spark):
    rng, trades, expected = random.Random(6), [], []
    for position in product([1, 2], "AB"):
        held = total_cost = 0
        for day in map(jan, range(1, 32)):
            bought, sold = rng.choices([0, 0, 10, 30, 2**31], k=2)
            buy_price = rng.uniform(5, 9)
            sell_price = rng.uniform(5, 9)
            trades += [
                (*position, day, bought, 0, buy_price),
                (*position, day, 0, sold, sell_price),
            ]
            if bought > sold:
                held = held + bought - sold
                total_cost = total_cost + (bought - sold) * buy_price
            if sold > bought:
                covered = min(sold - bought, held)
                gain = covered and covered * (sell_price - total_cost / held)
                expected.append((*position, day, False, pytest.approx(gain)))
                held, total_cost = (
                    held - covered,
                    held and total_cost * (held - covered) / held,
                )
            if day_traded := min(bought, sold):
                expected.append(
                    (
                        *position,
                        day,
                        True,
                        pytest.approx(day_traded * (sell_price - buy_price)),
                    )
                )
    actual = taxes.compute_disposals(
        make_zero_fee_trades(spark, rng.sample(trades, len(trades)))
    )
    assert (
        to_sorted_tuples(actual, "usuario_id", "ticker", "day", "is_day_trade", "gain")
        == expected
    )


def taxed(spark, disposals):
    rows = [(1, date(2025, month, 9), *rest, *[0.0] * 4) for month, *rest in disposals]
    sale_schema = (
        "type string, is_day_trade boolean, sales double, gain double, uncovered double"
    )
    sale_schema += ", unknown_cost double, shares double, unpriced double"
    return taxes.compute_monthly_taxes(
        spark.createDataFrame(rows, f"usuario_id int, day date, {sale_schema}")
    )


def test_exempts_only_ordinary_stock_sales_within_monthly_limit(spark):
    disposals = [
        (1, "stock", False, 20_000.0, 1000.0),
        (1, "bdr", False, 5000.0, 100.0),
        (1, "stock", True, 90_000.0, 100.0),
        (1, "fund", False, 10.0, 5.0),
        (2, "stock", False, 100.0, -400.0),
        (2, "stock", True, 100.0, 50.0),
        (3, "stock", False, 20_000.01, 1000.0),
    ]
    statement = taxed(spark, disposals)
    actual = to_sorted_tuples(
        statement, "month", "category", "exempt_gain", "loss_carried", "tax"
    )
    assert [(month.month, *rest) for month, *rest in actual] == [
        (1, "day_trade", 0, 0, 20),
        (1, "fund", 0, 0, 1),
        (1, "ordinary", 1000, 0, 15),
        (2, "day_trade", 0, 0, 10),
        (2, "ordinary", 0, 400, 0),
        (3, "ordinary", 0, 0, 90),
    ]


def test_loss_carryforward_matches_iterative_calculation(spark):
    gains = [float(gain) for gain in random.Random(8).choices(range(-90, 100), k=12)]
    loss_carried, expected = 0, []
    for gain in gains:
        loss_used = min(loss_carried, max(gain, 0))
        loss_carried += max(-gain, 0) - loss_used
        expected.append((max(gain, 0) - loss_used, loss_used, loss_carried))
    statement = taxed(
        spark, [(i + 1, "fund", False, 1.0, gain) for i, gain in enumerate(gains)]
    )
    actual = to_sorted_tuples(
        statement, "month", "taxable_gain", "loss_used", "loss_carried"
    )
    assert [row[1:] for row in actual] == expected


def test_split_is_not_reported_as_capital_loss(spark, tmp_path):
    closes = [100.0] * 3 + [50.0] * 3 + [55.0]
    data_dir = write_inputs(
        tmp_path,
        bronze_quotes=make_quote_series("A", closes, [1e9] * 6 + [1.1e9], type="stock"),
        bronze_trades=[
            *(trade(user_id, "A", jan(1), 500) for user_id in (1, 2)),
            trade(1, "A", jan(7), -1000),
            trade(2, "A", jan(7), -100),
            trade(2, "A", jan(20), -100),
            trade(2, "UNQUOTED", jan(7), -100),
            trade(2, "A", None, -100),
        ],
        bronze_users=[make_user(1, "Ana")],
    )
    statement = portfolios.capital_gains_statement(spark, data_dir)
    assert to_sorted_tuples(
        statement, "nome", "sales", "uncovered_sales", "gain", "exempt_gain", "tax"
    ) == [
        ("Ana", 55_000, 0, 5000, 0, 750),
        (None, 5500, 0, 500, 500, 0),
    ]
    assert to_sorted_tuples(
        statement, "usuario_id", "shares_sold", "unpriced_shares"
    ) == [(1, 1000, 0), (2, 200, 100)]


def test_every_sale_is_taxed_or_reported_with_exclusion_reason(spark, tmp_path):
    date_before_quotes = date(2020, 1, 1)
    executions = [
        (trade(3, "A", date_before_quotes, 1000), 100.0, 50.0),
        (trade(3, "A", jan(2), -1000), 121.0, 30.0),
        (trade(4, "A", jan(2), 100), 119.0, None),
        (trade(4, "A", jan(2), -100), 0.0, 10.0),
    ]
    data_dir = write_inputs(
        tmp_path,
        bronze_quotes=make_quote_series(
            "A", [110.0, 120.0], [110.0, 120.0], type="stock"
        ),
        bronze_trades=[
            trade(1, "A", date_before_quotes, 750),
            trade(1, "A", jan(1), 250),
            trade(1, "A", jan(2), -1100),
            trade(2, "UNQUOTED", jan(2), -7),
            *(row for row, *_ in executions),
        ],
        trade_executions=[
            {**row, "price": price, "fees": fees} for row, price, fees in executions
        ],
    )
    reason_columns = ("unpriced_shares", "unknown_cost_sales", "uncovered_sales")
    statement = portfolios.capital_gains_statement(spark, data_dir)
    assert to_sorted_tuples(
        statement, "usuario_id", "category", "sales", *reason_columns, "gain", "tax"
    ) == [
        (1, "ordinary", 132_000, 0, 90_000, 12_000, 2500, 375),
        (2, "ordinary", 0, 7, 0, 0, 0, 0),
        (3, "ordinary", 121_000, 0, 0, 0, 20_920, 3138),
        (4, "day_trade", 12_000, 0, 0, 0, 90, 18),
    ]
