"""Test helpers for building small input tables and comparing results."""

import math
import tracemalloc
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, time
from io import StringIO
from itertools import count
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from bolsamart.plans.equivalents import build_equivalent_sql
from bolsamart.schemas import INPUT_SCHEMAS, columns
from bolsamart.sources.inputs import Inputs

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_line_ids = count(1, 3)

PASSING_METRICS = {
    "cotacao": 10.0,
    "p_l": 5.0,
    "p_vp": 0.8,
    "ev_ebit": 4.0,
    "liq2meses": 500_000.0,
    "divyield": "6,00%",
    "roic": "15,00%",
    "cresc_rec5a": "3,00%",
}


def jan(day):
    """Return the date for the given day in January 2025."""
    return date(2025, 1, day)


def _make_ingestion_metadata(day):
    return {
        "line_id": next(_line_ids),
        "_extracted_date": datetime.combine(day, time()),
    }


def make_quote(stock, day, close=10.0, **fields):
    """Build a bronze quote row. Creation order determines ingestion order."""
    return {
        **_make_ingestion_metadata(day),
        "run_no": 1,
        "stock": stock,
        "close": close,
        **fields,
    }


def make_fundamentals_row(papel, day, **fields):
    """Build a bronze fundamentals row that passes the value screen unless `fields` override it."""
    return {
        **_make_ingestion_metadata(day),
        "run_no": 1,
        "papel": papel,
        **PASSING_METRICS,
        **fields,
    }


def trade(user_id, ticker, day, change, **fields):
    """Build a bronze trade row: a sell if `change` is negative, otherwise a buy."""
    return {
        **_make_ingestion_metadata(jan(31)),
        "usuario_id": user_id,
        "ticker": ticker,
        "data_movimentacao": day,
        "quantidade": abs(change),
        "tipo_ativo": "ação",
        "tipo_acao": "ON",
        "tipo_negociacao": "venda" if change < 0 else "compra",
        **fields,
    }


def make_user(user_id, name=None, email=None):
    """Build a bronze user row."""
    return {
        "id": user_id,
        "nome": name,
        "email": email,
        "_extracted_date": datetime(2025, 1, 31),
    }


def make_fetch(fetch_id, day, page_no=1, hour=12, http_status=200, **content):
    """Build a fetch record for a page (`html`) or a quote payload (`body`)."""
    fetched_at = datetime.combine(day, time(hour))
    request = {"fetch_id": fetch_id, "fetched_at": fetched_at, "page_no": page_no}
    return {**request, "http_status": http_status, **content}


def html_table(*rows):
    """Render rows of cell text as an HTML page with a single table."""
    html_rows = (
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<html><body><table>{''.join(html_rows)}</table></body></html>"


def write_inputs(folder, **tables):
    """Append a Parquet file to each given input table and create any missing tables as empty."""
    for name, schema in INPUT_SCHEMAS.items():
        path = Path(folder) / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            fields = [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in columns(schema).items()
            ]
            arrow_table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
            # Write to a hidden file, then rename, so a running stream never reads a partial file.
            pq.write_table(arrow_table, path / "_draft")
            (path / "_draft").rename(path / f"{uuid4().hex}.parquet")
    return str(folder)


def make_inputs(spark, tmp_path, **tables):
    """Write the tables with `write_inputs` and return an `Inputs` that reads them."""
    return Inputs(spark, write_inputs(tmp_path / "inputs", **tables))


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(name)
    return connection


def run_sql_equivalent(data_dir, job_name):
    """Run a job's SQL equivalent in DuckDB and return the result as an Arrow table."""
    return connect_duckdb(data_dir).sql(build_equivalent_sql(job_name)).to_arrow_table()


def _nulls_last_key(row):
    return [(value is None, value) for value in row]


def to_sorted_tuples(df, *column_names):
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.select(*(column_names or ["*"])).collect()), key=_nulls_last_key
    )


def assert_same_rows(actual_df, expected):
    """Assert a DataFrame matches an Arrow table's schema and rows (doubles to nine digits)."""
    actual = actual_df.toArrow()
    assert (
        actual.schema.names == expected.schema.names
    ), f"columns {actual.schema.names}"
    assert actual.schema.types == expected.schema.types, f"types {actual.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    fields_doubles_last = sorted(
        actual.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_doubles_last]
    for row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            map(_values_match, row.values(), expected_row.values())
        ), f"{row} is not {expected_row}"


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def get_physical_plan(df):
    """Return a DataFrame's physical plan as text. After an action, this is the executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def measure_peak_memory(func):
    """Call `func` and return its result and the peak memory allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def list_parquet_files(folder):
    """Return the set of Parquet files under a directory, searching recursively."""
    return set(Path(folder).rglob("*.parquet"))


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
