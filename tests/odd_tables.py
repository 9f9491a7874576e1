"""Generate small input tables in which nearly every row covers an edge case.

All names, addresses and corrupt text here are synthetic. One user and one ticker are hot keys,
and line ids are not ordered by date or run number.
"""

import csv
import io
import json
import random
from datetime import date, timedelta

from bolsamart.schemas import METRICS, PERCENT_METRICS, TRADE_FIELDS, columns
from tests.support import (
    make_fetch,
    make_fundamentals_row,
    html_table,
    make_quote,
    trade,
    make_user,
)

DAYS = [date(2024, 11, 28) + timedelta(days=2 * step) for step in range(28)]
TICKERS = ["HOTT3", "AAAA3", "AAAA4", "BBBB3", "CCCC11", "DDDD3", "EEEE3", "ÉÉÉÉ3"]
EDGE_CASE_TICKERS = [None, "", " ", "aaaa3", " AAAA3 ", "O'NE3", "\U0001f4c8", "Ａ"]
PAGE_HEADERS = (
    "Papel|Cotação|P/L|P/VP|PSR|Div.Yield|P/Ativo|P/Cap.Giro|P/EBIT|P/Ativ Circ.Liq|EV/EBIT|"
    "EV/EBITDA|Mrg Ebit|Mrg. Líq.|Liq. Corr.|ROIC|ROE|Liq.2meses|Patrim. Líq|Dív.Brut/ Patrim.|"
    "Cresc. Rec.5a"
).split("|")
EDGE_CASE_PERCENTS = [
    None,
    "",
    "-",
    "n/d",
    "−1,0%",
    "10,00%",
    " 12,5% ",
    "1.234,56%",
    "-3%",
    "1e3",
]


class _TableGenerator(random.Random):
    def mostly(self, default, *edge_cases, share=0.15):
        return self.choice(edge_cases) if self.random() < share else default

    def ticker(self):
        return self.mostly(self.choice(TICKERS), *EDGE_CASE_TICKERS)

    def snapshot_keys(self, days):
        for day in days:
            listed_tickers = [ticker for ticker in TICKERS if self.random() < 0.95]
            for ticker in [
                *listed_tickers,
                self.ticker(),
                self.ticker(),
                *["HOTT3"] * 4,
            ]:
                yield ticker, day, 1
            for run_no in (2, 10) if day in (days[3], days[-1]) else ():
                for ticker in [
                    *TICKERS[:4],
                    *EDGE_CASE_TICKERS,
                    f"NEW{run_no}",
                    f"NEW{run_no}",
                ]:
                    yield ticker, day, run_no

    def metrics(self):
        values = {
            name: self.mostly(float(self.randint(1, 4)), None, 0.0, -1.5)
            for name in METRICS
        }
        for name in PERCENT_METRICS:
            values[name] = self.mostly(
                f"{self.randint(9, 16)},00%", *EDGE_CASE_PERCENTS
            )
        values["p_vp"] = self.mostly(
            self.choice([0.5, 0.75, 0.9]), None, 1.0, 1.2, -2.0
        )
        values["liq2meses"] = self.mostly(2e6, None, 1e5, 1e4, 100_000.001)
        return values

    def quote_fields(self, stock):
        return {
            "close": self.mostly(
                self.randint(190, 310) / 100, None, 0.0, 2.02, 250.0, share=0.06
            ),
            "name": self.mostly(
                f"{stock} SA", None, "", " aaaa3 sa", "Outra SA", share=0.02
            ),
            "change": self.mostly(0.5, None, -0.0),
            "volume": self.mostly(
                self.randint(0, 9000), None, -1, 2**31 - 1, 2**31, -(2**40)
            ),
            "market_cap": self.mostly(self.choice([1e6, 2e6, 9e9]), None, 0.0),
            "logo": self.mostly("logo", None, "new logo"),
            "sector": self.mostly("Energia", None, "Saúde", "unknown"),
            "type": self.mostly("stock", None, "fund"),
        }

    def trade(self):
        is_hot_key = self.random() < 0.35
        outlier_dates = [
            None,
            date(1500, 3, 1),
            date(2009, 12, 31),
            date(2015, 6, 1),
            date(2052, 2, 29),
        ]
        return trade(
            1 if is_hot_key else self.choice([*range(1, 14), -5, 2**40]),
            "HOTT3" if is_hot_key else self.ticker(),
            self.mostly(DAYS[0] + timedelta(days=self.randint(-3, 58)), *outlier_dates),
            0,
            quantidade=self.mostly(
                100 * self.randint(1, 3), None, 0, -7, 2**31 - 1, -(2**31)
            ),
            tipo_negociacao=self.mostly(
                self.choice(["compra", "compra", "venda"]), None, "Venda "
            ),
            tipo_ativo=self.mostly("ação", None, "fii", "*", "unknown"),
            tipo_acao=self.mostly("ON", None, "PN"),
        )

    def page(self):
        def format_cell(value):
            if isinstance(value, float):
                return f"{value:,.2f}".translate(str.maketrans(",.", ".,"))
            return "&nbsp;" if value is None else f"\n<a href='#'>{value}</a> "

        column_order = self.mostly(
            range(21), self.sample(range(21), 19), [0, 1, *range(21)], share=0.4
        )
        rows = [
            [self.ticker(), *self.metrics().values()] for _ in range(self.randint(0, 9))
        ]
        html_rows = [
            [format_cell(row[i]) for i in column_order][: self.mostly(30, 3)]
            for row in rows
        ]
        headers = [
            self.mostly(PAGE_HEADERS[i], PAGE_HEADERS[i].upper()) for i in column_order
        ]
        table = html_table(
            [*headers, *self.mostly([], ["Obs."])], *html_rows, *html_rows[:1]
        )
        return self.mostly(
            table, None, "<p>Em manutenção</p>", table.replace("</td>", "")
        )

    def payload(self):
        stocks = [self.ticker() for _ in range(self.randint(0, 9))]
        quotes = [{"stock": stock, **self.quote_fields(stock)} for stock in stocks]
        for quote in quotes[::3]:
            field = self.choice(["stock", "close", "volume", "name", "Close", "extra"])
            quote[field] = self.choice(["12", 2.5, 3.5, True, [1], {"close": 1}, 1e30])
        body = json.dumps(
            {"page": 1, "stocks": [*quotes, *self.mostly([], [None, 7, []])]}
        )
        return self.mostly(
            body, None, "", body[:-9], body + "x", '{"stocks": null}', share=0.25
        )

    def sheet(self):
        column_names = self.sample(
            [*columns(TRADE_FIELDS), "obs"], self.mostly(7, 5, share=0.3)
        )
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            column_names,
            extrasaction="ignore",
            lineterminator=self.choice(["\n", "\r\n", "\n\n"]),
        )
        writer.writeheader()
        for _ in range(25):
            row = {**self.trade(), "obs": self.mostly("", 'a "b",\nc')}
            row["quantidade"] = self.mostly(
                row["quantidade"], "2.5", "3.50", "cem", "3000000000"
            )
            row["data_movimentacao"] = self.mostly(
                row["data_movimentacao"], "2025-02-30", "hoje"
            )
            writer.writerow(row)
        return buffer.getvalue()

    def fetches(self, content_column, make_content):
        days = [DAYS[-1], DAYS[-1] + timedelta(days=1), DAYS[-1] + timedelta(days=4)]
        return [
            make_fetch(
                fetch_id,
                self.choice(days),
                page_no=self.randint(1, 4),
                hour=self.choice([0, 12, 23]),
                http_status=self.mostly(200, None, 399, 400),
                **{content_column: make_content()},
            )
            for fetch_id in range(40)
        ]

    def with_shuffled_ids(self, rows):
        line_ids = [*self.sample(range(-500, 10**6), len(rows) - 1), 2**62]
        return [{**row, "line_id": line_id} for row, line_id in zip(rows, line_ids)]


def generate_edge_case_tables(seed=7):
    """Return rows for all seven input tables, keyed by table name."""
    generator = _TableGenerator(seed)
    fundamentals = [
        make_fundamentals_row(papel, day, run_no=run_no, **generator.metrics())
        for papel, day, run_no in generator.snapshot_keys(DAYS)
    ]
    quotes = [
        make_quote(stock, day, run_no=run_no, **generator.quote_fields(stock))
        for stock, day, run_no in generator.snapshot_keys([*DAYS[:5], *DAYS[6:]])
    ]
    users = [
        *(
            make_user(1, "Ana", "ana@example.org"),
            make_user(2, "Ana", "Ana@example.org"),
        ),
        *(
            make_user(3, "Bia"),
            make_user(4, "Bia"),
            make_user(-5, None, ""),
            make_user(2**40),
        ),
        *(
            make_user(6, "Caio", "caio@example.org"),
            make_user(6, "Caio", "caio@example.org"),
        ),
        *(
            make_user(7, "Davi", "casa@example.org"),
            make_user(None, "Eva", "casa@example.org"),
        ),
        *(make_user(8, "Édson"), make_user(9, "Zoé"), make_user(None)),
    ]
    sheets = {user_id: generator.sheet() for user_id in (2, 3, 6, -5, 2**40, 99)}
    sheets |= {8: None, 9: "ticker,quantidade\n", 4: ""}
    return {
        "bronze_fundamentals": generator.with_shuffled_ids(fundamentals),
        "bronze_quotes": generator.with_shuffled_ids(quotes),
        "bronze_trades": generator.with_shuffled_ids(
            [generator.trade() for _ in range(700)]
        ),
        "bronze_users": users,
        "fundamentals_pages": generator.fetches("html", generator.page),
        "quote_payloads": generator.fetches("body", generator.payload),
        "workbook_sheets": [
            {"usuario_id": user_id, "content": text} for user_id, text in sheets.items()
        ],
    }
