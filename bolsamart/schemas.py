"""Schemas for all input and warehouse tables, as Spark DDL strings."""

from __future__ import annotations


def columns(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema into an ordered mapping of column names to types."""
    return dict(column.split() for column in schema.split(","))


# Fields provided by each source.
FUNDAMENTAL_FIELDS = """
    papel string, cotacao double, p_l double, p_vp double, psr double, divyield string,
    p_ativo double, p_capgiro double, p_ebit double, p_ativ_circliq double, ev_ebit double,
    ev_ebitda double, mrg_ebit string, mrg_liq string, liq_corr double, roic string, roe string,
    liq2meses double, patrim_liq double, divbrut__patrim double, cresc_rec5a string"""
QUOTE_FIELDS = """
    stock string, name string, close double, change double, volume bigint, market_cap double,
    logo string, sector string, type string"""
TRADE_FIELDS = """
    tipo_ativo string, ticker string, data_movimentacao date, quantidade int, tipo_acao string,
    tipo_negociacao string"""
USER_FIELDS = "id bigint, nome string, email string"

# The twenty metrics on the fundamentals page, and the subset that arrives as percentage strings.
METRICS = list(columns(FUNDAMENTAL_FIELDS))[1:]
PERCENT_METRICS = [
    name for name in METRICS if columns(FUNDAMENTAL_FIELDS)[name] == "string"
]

# Maps each feed's ticker column to the canonical name.
TICKER_RENAMES = {"papel": "ticker", "stock": "ticker"}

# Metric columns that are renamed in silver.
BRONZE_TO_SILVER_NAMES = {
    "divyield": "dividend_yield",
    "p_capgiro": "p_capital_giro",
    "p_ativ_circliq": "p_ativo_circ_liq",
    "mrg_liq": "mrg_liquida",
    "liq_corr": "liquidez_corr",
    "liq2meses": "liquidez_2_meses",
    "patrim_liq": "patrimonio_liquido",
    "divbrut__patrim": "div_bruta_patrim",
    "cresc_rec5a": "cres_rec_5a",
}
SILVER_TO_BRONZE_NAMES = {
    BRONZE_TO_SILVER_NAMES.get(name, name): name for name in METRICS
}

_LINE_FIELDS = "line_id bigint, _extracted_date timestamp_ntz"
_FETCH_FIELDS = (
    "fetch_id bigint, fetched_at timestamp_ntz, page_no bigint, http_status int"
)

INPUT_SCHEMAS = {
    "bronze_fundamentals": f"{_LINE_FIELDS}, run_no int, {FUNDAMENTAL_FIELDS}",
    "bronze_quotes": f"{_LINE_FIELDS}, run_no int, {QUOTE_FIELDS}",
    "bronze_trades": f"{_LINE_FIELDS}, usuario_id bigint, {TRADE_FIELDS}",
    "bronze_users": f"{USER_FIELDS}, _extracted_date timestamp_ntz",
    "fundamentals_pages": f"{_FETCH_FIELDS}, html string",
    "quote_payloads": f"{_FETCH_FIELDS}, body string",
    "workbook_sheets": "usuario_id bigint, content string",
    "trade_executions": "line_id bigint, price double, fees double",
}

_PAGE_ROW_FIELDS = "extracted_date date, run_no bigint, page_no bigint, row_no int"

BRONZE_SCHEMAS = {
    "fundamentals": f"{_PAGE_ROW_FIELDS}, {FUNDAMENTAL_FIELDS}",
    "quotes": f"{_PAGE_ROW_FIELDS}, {QUOTE_FIELDS}",
    "usuarios": f"{USER_FIELDS}, extracted_date date",
    "negociacoes": f"usuario_id bigint, row_no int, {TRADE_FIELDS}, extracted_date date",
}

# Columns of the silver snapshot tables, excluding the surrogate key.
SNAPSHOT_VALUE_FIELDS = {
    "quotes": """
        ticker string, name string, close float, change float, volume bigint, market_cap float,
        logo string, sector string, type string, extracted_date date""",
    "fundamentals": "ticker string, {}, extracted_date date".format(
        ", ".join(
            f"{BRONZE_TO_SILVER_NAMES.get(metric, metric)} float" for metric in METRICS
        )
    ),
}

SILVER_SCHEMAS = {
    "tempo": "id bigint, data date",
    "usuarios": f"{USER_FIELDS}, extracted_date date",
    "negociacoes": f"id bigint, usuario_id bigint, {TRADE_FIELDS}, extracted_date date",
    "quotes": f"id bigint, {SNAPSHOT_VALUE_FIELDS['quotes']}",
    "fundamentals": f"id bigint, {SNAPSHOT_VALUE_FIELDS['fundamentals']}",
}

# Quote history with one row per ticker and day, including the source line for lineage.
DAILY_QUOTE_SCHEMA = """
    ticker string, day date, run_no int, line_id bigint, name string, close double, change double,
    volume bigint, market_cap double, logo string, sector string, type string"""

# Metrics that define an opportunity's state, and the full set stored in the fact tables.
STATE_FIELDS = """
    cotacao float, p_vp float, dividend_yield float, ev_ebit float, roic float, p_l float"""
_INDICATOR_FIELDS = f"{STATE_FIELDS}, liquidez_2_meses float, cres_rec_5a float"
STATE_METRICS = list(columns(STATE_FIELDS))
INDICATORS = list(columns(_INDICATOR_FIELDS))
_SNAPSHOT_KEY_FIELDS = "id bigint, tempo_id bigint, acao_id bigint, ticker string"

GOLD_SCHEMAS = {
    "dim_tempo": """
        id bigint, data date, ano bigint, mes bigint, dia bigint, semana bigint, trimestre bigint,
        semestre int, data_str string""",
    "dim_acoes": "id bigint, ticker string, name string, logo string, sector string, type string",
    "dim_tipo": "id bigint, tipo_ativo string, tipo_acao string, tipo_negociacao string",
    "dim_usuarios": USER_FIELDS,
    "fact_indicadores": f"{_SNAPSHOT_KEY_FIELDS}, {_INDICATOR_FIELDS}",
    "fact_oportunidades": f"{_SNAPSHOT_KEY_FIELDS}, {STATE_FIELDS}",
    "fact_negociacoes": f"""
        id bigint, usuario_id bigint, acao_id bigint, tempo_id bigint, tipo_id bigint,
        ticker string, quantidade bigint, valor_total float, {_INDICATOR_FIELDS}""",
}
