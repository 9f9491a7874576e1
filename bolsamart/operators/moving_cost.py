"""Moving average cost for every row of a ledger.

Each row's cost depends on the previous row. Running sums can give the final cost, but a per-row
closed form overflows on long ledgers. Each task therefore makes one pass over its sorted rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number
from pyspark.sql.types import DoubleType, StructField, StructType

_MOVE_COLUMNS = ("_opens", "change", "paid", "paid_part")
_BALANCE_COLUMNS = ("held", "cost", "costed_part")


def _compute_opening_balances(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shares_held = avg_cost = costed_fraction = 0.0
    for batch in batches:
        balances = np.empty((len(batch), len(_BALANCE_COLUMNS)))
        movements = zip(
            *(batch[name].to_numpy(False).tolist() for name in _MOVE_COLUMNS)
        )
        for i, (is_ledger_start, share_delta, price, priced_fraction) in enumerate(
            movements
        ):
            if is_ledger_start:
                shares_held = avg_cost = costed_fraction = 0.0
            balances[i] = shares_held, avg_cost, costed_fraction
            if share_delta > 0:
                costed_shares = shares_held * costed_fraction
                costed_delta = share_delta * priced_fraction
                if costed_delta:
                    avg_cost = (costed_shares * avg_cost + costed_delta * price) / (
                        costed_shares + costed_delta
                    )
                costed_fraction = (costed_shares + costed_delta) / (
                    shares_held + share_delta
                )
            shares_held = max(shares_held + share_delta, 0.0)
        output_batch = batch.drop_columns("_opens")
        for name, values in zip(_BALANCE_COLUMNS, balances.T):
            output_batch = output_batch.append_column(name, pa.array(values))
        yield output_batch


def with_opening_balance(
    movements: DataFrame, ledger_keys: Sequence[str], order: str
) -> DataFrame:
    """Add the shares `held` before each `change`, and the average `cost` of their `costed_part`.

    A positive change adds shares, of which the fraction `paid_part` has the known price `paid`. A
    negative change removes at most the shares held, pro rata across known and unknown costs.
    Each ledger streams through one task, so its length must be bounded, e.g. to one row per day.
    """
    is_ledger_start = (
        row_number().over(Window.partitionBy(*ledger_keys).orderBy(order)) == 1
    )
    schema = StructType(
        [
            *movements.schema,
            *(StructField(name, DoubleType()) for name in _BALANCE_COLUMNS),
        ]
    )
    sorted_df = movements.withColumn("_opens", is_ledger_start).sortWithinPartitions(
        *ledger_keys, order
    )
    return sorted_df.mapInArrow(_compute_opening_balances, schema)
