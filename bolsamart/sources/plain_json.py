"""Fallback parsing for valid quote payloads that Spark's JSON parser rejects.

Spark rejects duplicate keys, very deep nesting and very long strings. These bodies are
re-serialized with only what extraction needs: the stocks, their fields, and the field types.
"""

import json
from decimal import Decimal
from itertools import starmap

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from bolsamart.schemas import QUOTE_FIELDS, columns

_QUOTE_COLUMNS = columns(QUOTE_FIELDS)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _serialize_member(name: str, value: object) -> str:
    """Serialize a JSON member, emptying nested values and unused strings but keeping their type."""
    if (
        isinstance(value, list | dict)
        or isinstance(value, str)
        and name not in _QUOTE_COLUMNS
    ):
        value = type(value)()
    return f"{json.dumps(name)}:{value if isinstance(value, Decimal) else json.dumps(value)}"


def _serialize_element(stock: object) -> str:
    return (
        f"{{{','.join(starmap(_serialize_member, stock.items()))}}}"
        if isinstance(stock, dict)
        else "null"
    )


def simplify_body(body: str) -> str | None:
    """Return the simplified JSON for a quote payload, or None if it cannot be parsed."""
    try:
        document = json.loads(
            body,
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=_reject_constant,
        )
    except (ValueError, ArithmeticError, RecursionError):
        return None
    stocks = document.get("stocks") if isinstance(document, dict) else None
    return (
        f'{{"stocks":[{",".join(map(_serialize_element, stocks))}]}}'
        if isinstance(stocks, list)
        else "{}"
    )


def simplify_body_column(body: Column) -> Column:
    """Apply `simplify_body` to a column with an Arrow UDF. Nulls add negligible overhead."""

    @arrow_udf("string")
    def simplify(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [text and simplify_body(text) for text in bodies.to_pylist()], pa.string()
        )

    return simplify.asNondeterministic()(body)
