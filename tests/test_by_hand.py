"""Tests for report jobs on small inputs, with results computed by hand independently of any SQL."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from bolsamart.plans.catalog import JOBS
from bolsamart.sources.pages import EXPECTED_HEADERS
from tests.support import (
    make_fetch,
    make_fundamentals_row,
    html_table,
    jan,
    make_quote,
    trade,
    to_sorted_tuples,
    make_user,
    write_inputs,
)

FEBRUARY = date(2025, 2, 3)
MARCH = date(2025, 3, 3)
CASES = {}


def case(make):
    """Register a function that returns (input tables, expected rows) for the same-named job."""
    CASES[make.__name__] = make
    return make


def assign_line_ids(*rows):
    return [{**row, "line_id": line_id} for line_id, row in enumerate(rows, start=1)]


def make_daily_quotes(stock, prices, **fields):
    return [
        make_quote(stock, jan(day), close, **fields)
        for day, close in enumerate(prices, start=1)
    ]


@case
def fifo_lot_matching():
    position_changes = [(1, -5), (2, 10), (3, 20), (5, -15), (6, -40), (7, 8), (7, -3)]
    trades = assign_line_ids(
        *(trade(1, "A", jan(day), change) for day, change in position_changes)
    )
    return {"bronze_trades": trades}, [
        (4, 2, 1, "A", 10, 3),
        (4, 3, 1, "A", 5, 2),
        (5, 3, 1, "A", 15, 3),
        (7, 6, 1, "A", 3, 0),
    ]


@case
def average_cost_profit():
    trades = [
        trade(1, "A", jan(day), change)
        for day, change in [(1, 10), (2, 30), (3, -20), (4, 20)]
    ]
    trades += [
        trade(2, "A", date(2024, 1, 1), 99),
        trade(2, "A", jan(1), 5),
        trade(2, "A", jan(9), -8),
    ]
    return {
        "bronze_trades": trades,
        "bronze_quotes": make_daily_quotes("A", [10, 14, 20, 7]),
    }, [
        (1, "A", 40, 10, 20, 400, 260, 0),
        (2, "A", 0, None, 5, 35, 50, 3),
    ]


@case
def portfolio_daily_value():
    quotes = [
        make_quote("A", jan(2), 10),
        make_quote("A", jan(3), 0),
        make_quote("A", jan(6), 12),
        make_quote("B", jan(3), 5),
    ]
    trades = [
        trade(1, "A", jan(1), 10),
        trade(1, "B", jan(1), 2),
        trade(1, "A", jan(4), -4),
    ]
    return {
        "bronze_quotes": quotes,
        "bronze_trades": [*trades, trade(2, "A", jan(2), -1)],
    }, [
        (1, jan(2), 1, 100),
        (1, jan(3), 2, 110),
        (1, jan(6), 2, 82),
    ]


@case
def portfolio_sector_income():
    quotes = [
        make_quote("A", jan(2), 10, sector="x"),
        make_quote("B", jan(2), 20, sector="x"),
        make_quote("C", jan(2), 10),
    ]
    fundamentals = [
        make_fundamentals_row("A", jan(1), divyield="50%"),
        make_fundamentals_row("A", jan(2)),
        make_fundamentals_row("B", jan(2), divyield="-"),
    ]
    trades = [
        *(trade(1, ticker, jan(1), 10) for ticker in "ABC"),
        trade(1, "A", jan(3), 1000),
    ]
    return {
        "bronze_quotes": quotes,
        "bronze_fundamentals": fundamentals,
        "bronze_trades": trades,
    }, [
        (1, "unknown", 1, 100, 0.25, 0),
        (1, "x", 2, 300, 0.75, 6),
    ]


@case
def portfolio_value_at_risk():
    """January has 23 weekdays, so the tail contains two days. January 4 is a Saturday."""
    changes = {2: -10, 3: -200, 4: -90, 6: None}
    quotes = [
        make_quote("A", jan(day), 10, change=changes.get(day, 1))
        for day in range(1, 32)
    ]
    trades = [
        trade(1, "A", jan(1), 10),
        trade(1, "B", jan(1), 10),
        trade(2, "A", jan(1), -1),
    ]
    return {
        "bronze_quotes": [*quotes, make_quote("B", jan(2), 5, change=10)],
        "bronze_trades": trades,
    }, [(1, 2, 150, 50, 145, 97.5)]


@case
def trade_flows_rollup():
    trades = [
        trade(1, "A", jan(2), 10),
        trade(2, "A", jan(2), -3),
        trade(1, "A", FEBRUARY, 1, tipo_ativo=None),
    ]
    market_tables = {
        "bronze_fundamentals": [make_fundamentals_row("A", jan(2), cotacao=None)],
        "bronze_quotes": [make_quote("A", jan(2), 7)],
    }
    return {"bronze_trades": trades, **market_tables}, [
        (0, 0, 0, "*", 3, 2, 2, 70, 21),
        (1, 2025, 0, "*", 3, 2, 2, 70, 21),
        (2, 2025, 1, "*", 2, 2, 2, 70, 21),
        (2, 2025, 2, "*", 1, 0, 1, 0, 0),
        (3, 2025, 1, "ação", 2, 2, 2, 70, 21),
        (3, 2025, 2, "unknown", 1, 0, 1, 0, 0),
    ]


@case
def capped_screen_weights():
    """Capping the top weight pushes the second over the cap; ten others split the remaining 80%."""
    market_caps = {"A": 1000, "B": 30, **dict.fromkeys("CDEFGHIJKL", 10)}
    quotes = [
        make_quote(ticker, jan(2), market_cap=cap)
        for ticker, cap in market_caps.items()
    ]
    tables = {
        "bronze_fundamentals": [
            make_fundamentals_row(ticker, jan(2)) for ticker in [*market_caps, "Z"]
        ],
        "bronze_quotes": quotes,
    }
    return tables, [
        (jan(2), ticker, cap, 0.08 if cap == 10 else 0.1)
        for ticker, cap in market_caps.items()
    ]


@case
def screen_backtest():
    rows = [
        make_fundamentals_row("A", jan(2)),
        make_fundamentals_row("A", jan(9), cotacao=99),
        make_fundamentals_row("B", jan(2), p_vp=2),
    ]
    rows += [
        make_fundamentals_row("A", FEBRUARY, cotacao=12, p_vp=2),
        make_fundamentals_row("B", FEBRUARY, cotacao=9, p_vp=2),
    ]
    return {
        "bronze_fundamentals": [*rows, make_fundamentals_row("A", MARCH, cotacao=6)]
    }, [
        (jan(2), FEBRUARY, 2, 1, 1.05, 1.2, 1.2),
        (FEBRUARY, MARCH, 1, 0, 0.5, None, 1.2),
    ]


@case
def screen_funnel():
    rows = [
        make_fundamentals_row("A", jan(2)),
        make_fundamentals_row("B", jan(2), roic="10,00%"),
    ]
    rows.append(make_fundamentals_row("C", jan(2), liq2meses=100_000, p_l=None))
    step_counts = [
        (2, 2, 0),
        (3, 2, 0),
        (3, 2, 0),
        (3, 2, 0),
        (2, 1, 1),
        (2, 1, 0),
        (3, 1, 0),
    ]
    return {"bronze_fundamentals": rows}, [
        (jan(2), step, 3, *counts) for step, counts in enumerate(step_counts, 1)
    ]


@case
def screen_threshold_sweep():
    """The stock has a turnover of 500,000, a P/B of 0.8 and a ROIC of exactly 15%."""
    return {
        "bronze_fundamentals": [
            make_fundamentals_row("A", jan(2)),
            make_fundamentals_row("A", jan(3)),
        ]
    }, [
        (
            min_turnover,
            max_pb_pct,
            min_roic_pct,
            *(
                (2, 1, 2)
                if min_turnover < 10**6 and max_pb_pct > 75 and min_roic_pct < 15
                else (0, 0, 0)
            ),
        )
        for min_turnover in (10**4, 10**5, 10**6)
        for max_pb_pct in (75, 100, 150)
        for min_roic_pct in (5, 10, 15)
    ]


@case
def opportunity_spells():
    rows = [
        make_fundamentals_row("A", jan(2)),
        make_fundamentals_row("A", jan(6), cotacao=11),
    ]
    rows += [
        make_fundamentals_row("A", jan(7), cotacao=15, p_vp=1),
        make_fundamentals_row("A", jan(8), cotacao=9),
    ]
    return {
        "bronze_fundamentals": [*rows, make_fundamentals_row("B", jan(3), p_l=-1)]
    }, [
        ("A", jan(2), jan(6), 2, 10, jan(7), 15),
        ("A", jan(8), jan(8), 1, 9, None, None),
    ]


@case
def top_opportunities_by_day():
    stocks = [("C", 2, "20%"), ("B", 2, "12%"), ("A", 9, "30%"), ("D", 1, "5%")]
    rows = [
        make_fundamentals_row(ticker, jan(2), ev_ebit=ev_ebit, roic=roic)
        for ticker, ev_ebit, roic in stocks
    ]
    return {"bronze_fundamentals": rows}, [
        (jan(2), 1, "C", 1, 2, 2, 0.2),
        (jan(2), 2, "A", 3, 1, 9, 0.3),
        (jan(2), 3, "B", 1, 3, 2, 0.12),
    ]


@case
def sector_index():
    quotes = make_daily_quotes(
        "A", [10, 12, 6], sector="x", market_cap=3
    ) + make_daily_quotes("B", [10, 8, 12], sector="x", market_cap=1)
    return {"bronze_quotes": quotes}, [
        ("x", jan(2), 2, 1.1, 110),
        ("x", jan(3), 1, 1.5, 165),
    ]


@case
def sector_relative_valuation():
    pe_ratios = {"A": 4, "B": 4, "C": 10, "D": 30, "E": -1}
    rows = [
        make_fundamentals_row(ticker, jan(2), p_l=ratio)
        for ticker, ratio in pe_ratios.items()
    ]
    return {
        "bronze_fundamentals": rows,
        "bronze_quotes": [
            make_quote(ticker, jan(2), sector="x") for ticker in pe_ratios
        ],
    }, [
        (jan(2), ticker, "x", pe_ratios[ticker], 4, 7, cheaper_fraction)
        for ticker, cheaper_fraction in zip("ABCD", (0, 0, 0.5, 0.75))
    ]


@case
def price_rolling_stats():
    volatility = math.log(2) * math.sqrt(20 / 19)
    return {"bronze_quotes": make_daily_quotes("A", [10, 20] * 10 + [10])}, [
        ("A", jan(1), 10, None, None, None, 1),
        *(
            (
                "A",
                jan(day),
                *((10, 0.5, None, None, 0.5) if day % 2 else (20, 2, None, None, 1)),
            )
            for day in range(2, 20)
        ),
        ("A", jan(20), 20, 2, 15, None, 1),
        ("A", jan(21), 10, 0.5, 15, volatility, 0.5),
    ]


@case
def top_ticker_correlations():
    price_series = {
        "A": [1, 2] * 11,
        "B": [9, 3] * 11,
        "FLAT": [5] * 22,
        "SHORT": [1, 2] * 10,
    }
    quotes = [
        row
        for ticker, prices in price_series.items()
        for row in make_daily_quotes(ticker, prices)
    ]
    return {
        "bronze_quotes": quotes,
        "bronze_trades": [trade(1, ticker, jan(1), 1) for ticker in price_series],
    }, [
        ("A", "B", 21, -1),
        ("A", "FLAT", 21, None),
        ("B", "FLAT", 21, None),
    ]


@case
def user_key_violations():
    users = [
        make_user(1, email="a"),
        make_user(1, email="A"),
        make_user(None, email="a"),
        make_user(2),
        make_user(3),
    ]
    return {"bronze_users": users}, [
        ("duplicate_email", "a", 2),
        ("duplicate_id", "1", 2),
        ("null_id", "", 1),
    ]


@case
def cast_reject_report():
    quotes = assign_line_ids(
        make_quote("A", jan(2), volume=2**31 - 1),
        make_quote(None, jan(2), volume=2**31),
    )
    rows = assign_line_ids(make_fundamentals_row("A", jan(2), roic=" 7,5 ", roe="-"))
    return {"bronze_fundamentals": rows, "bronze_quotes": quotes}, [
        ("fundamentals", 1, "roe", jan(2), "A", "-"),
        ("quotes", 2, "volume", jan(2), None, "2147483648"),
    ]


@case
def join_fanout_report():
    return {
        "bronze_fundamentals": [
            make_fundamentals_row("A", jan(2), run_no=run_no) for run_no in (1, 1, 2)
        ],
        "bronze_quotes": [make_quote(stock, jan(2)) for stock in "AAAB"],
        "bronze_trades": [trade(1, "A", jan(day), 1) for day in (2, 2, 3)],
    }, [("A", jan(2), 2, 3, 2, 4, 10)]


@case
def reference_check_report():
    trades = [
        trade(1, "A", jan(2), 1),
        trade(2, "a", jan(3), 1),
        trade(2, "a", jan(3), 1),
        trade(1, None, None, 1),
    ]
    return {
        "bronze_fundamentals": [
            make_fundamentals_row("A", jan(2)),
            make_fundamentals_row("A", jan(4)),
        ],
        "bronze_quotes": [make_quote("A", jan(2))],
        "bronze_trades": trades,
        "bronze_users": [make_user(1), make_user(1)],
    }, [
        ("fundamentals_quote", 2, 0, 1, 1),
        ("trade_asset", 4, 1, 2, 1),
        ("trade_date", 4, 1, 2, 1),
        ("trade_indicator", 4, 1, 2, 1),
        ("trade_user", 4, 0, 2, 1),
    ]


@case
def load_high_water_marks():
    quotes = [make_quote(stock, jan(2)) for stock in ("A", "A", None)]
    quotes += [make_quote(stock, jan(2), run_no=2) for stock in ("A", "B", None)]
    return {"bronze_quotes": [*quotes, make_quote("A", jan(3))]}, [
        ("quotes", jan(2), 1, 3, 3, 0, 1, 0, 3),
        ("quotes", jan(2), 2, 3, 2, 1, 1, 3, 5),
        ("quotes", jan(3), 1, 1, 1, 0, 0, 5, 6),
    ]


@case
def page_header_drift():
    drifted_html = html_table([*EXPECTED_HEADERS[1:], "ROE", "P/FCF Aj."])
    pages = [
        make_fetch(1, jan(2), html=html_table(EXPECTED_HEADERS[::-1])),
        make_fetch(2, jan(2), html=drifted_html),
    ]
    return {
        "fundamentals_pages": [
            *pages,
            make_fetch(3, jan(2), html=drifted_html, http_status=500),
        ]
    }, [
        (2, "p_fcf_aj", jan(2), "unexpected"),
        (2, "papel", jan(2), "missing"),
        (2, "roe", jan(2), "repeated"),
    ]


@case
def payload_field_profile():
    body = '{"stocks": [{"close": 1}, {"close": 2.5, "Close": {"a": 1}}, {"close": null}, 7]}'
    return {
        "quote_payloads": [
            make_fetch(1, jan(2), body=body),
            make_fetch(2, jan(2), body=body[:-1]),
        ]
    }, [
        (jan(2), "Close", "object", 1, False),
        (jan(2), "close", "null", 1, True),
        (jan(2), "close", "number", 2, True),
    ]


@case
def rerun_conflicts():
    rows = [
        make_fundamentals_row("A", jan(2)),
        make_fundamentals_row("A", jan(2), run_no=2, p_l=1),
    ]
    rows += [make_fundamentals_row("A", jan(2), run_no=3, cotacao=None, roic="15,0%")]
    rows += [make_fundamentals_row("B", jan(2), run_no=run_no) for run_no in (1, 2)]
    return {"bronze_fundamentals": rows}, [
        ("A", jan(2), 1, 3, 10, None, "cotacao,roic")
    ]


@case
def price_source_mismatch():
    prices = {
        "ONE_PERCENT": (10.1, 10),
        "MORE": (10.2, 10),
        "ZERO": (1, 0),
        "UNKNOWN": (None, 5),
    }
    return {
        "bronze_fundamentals": [
            make_fundamentals_row(ticker, jan(2), cotacao=price)
            for ticker, (price, _) in prices.items()
        ],
        "bronze_quotes": [
            make_quote(ticker, jan(2), close) for ticker, (_, close) in prices.items()
        ],
    }, [("MORE", jan(2), 10.2, 10, 1.02), ("ZERO", jan(2), 1, 0, None)]


@case
def snapshot_coverage_gaps():
    return {
        "bronze_quotes": [
            make_quote("A", jan(2)),
            make_quote("B", jan(3)),
            make_quote("A", jan(7)),
        ],
        "bronze_fundamentals": [
            make_fundamentals_row("B", jan(6)),
            make_fundamentals_row("B", jan(8)),
        ],
        "bronze_trades": [trade(1, "A", jan(day), 1) for day in (2, 3, 4, 7)],
    }, [("A", jan(3), jan(6), 2, 2)]


@case
def repeated_trade_entries():
    entries = [(1, "A", 5), (1, " a", 5), (2, "A", 5), (1, "A", -5), (1, "A", 5)]
    trades = assign_line_ids(
        *(trade(user_id, ticker, None, change) for user_id, ticker, change in entries)
    )
    return {"bronze_trades": trades}, [(2, 1, 1, 2), (5, 1, 1, 3)]


@case
def oversold_positions():
    position_changes = [
        (1, 2, -5),
        (1, 2, 5),
        (2, 2, 5),
        (2, 3, -8),
        (2, 4, -1),
        (2, 5, 10),
    ]
    trades = [
        trade(user_id, "A", jan(day), change)
        for user_id, day, change in position_changes
    ]
    return {"bronze_trades": trades}, [(2, "A", jan(3), 2, -4, 6)]


@case
def ledger_change_feed():
    """User 1 edits one of two duplicate rows and adds a later one. User 2 clears their sheet."""
    null_type_fields = {"tipo_ativo": None, "tipo_acao": None, "tipo_negociacao": None}
    header = "ticker,data_movimentacao,quantidade\n"
    sheets = {
        1: f"{header}B,2025-02-03,1\nA,2025-01-02,5\nA,2025-01-02,7",
        2: header,
        3: None,
        4: header,
    }
    return {
        "bronze_trades": [
            trade(user_id, "A", jan(2), 5, **null_type_fields)
            for user_id in (1, 1, 2, 3, 4)
        ],
        "workbook_sheets": [
            {"usuario_id": user_id, "content": text} for user_id, text in sheets.items()
        ],
        "bronze_users": [make_user(1), make_user(2), make_user(3)],
    }, [
        (1, None, "A", jan(2), 5, None, None, 2, 1, "removed", True),
        (1, None, "A", jan(2), 7, None, None, 0, 1, "added", True),
        (1, None, "B", FEBRUARY, 1, None, None, 0, 1, "added", False),
        (2, None, "A", jan(2), 5, None, None, 1, 0, "removed", True),
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a future per selected job. Jobs run concurrently, as each leaves most cores idle."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, data_dir):
        return to_sorted_tuples(
            JOBS[name](spark, write_inputs(data_dir, **CASES[name]()[0]))
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_rows(results, name):
    _, expected = CASES[name]()
    assert results[name].result() == [pytest.approx(row) for row in expected]
