"""Internal rate of return (IRR), by vectorized bisection over Arrow batches of cash flow series."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# A series' net value is treated as zero when it is within this fraction of its gross flows.
TOLERANCE = 1e-6
# Enough iterations to meet the tolerance over a century of daily compounding.
BISECTIONS = 40


def solve_rates(series: pa.ListArray, bound: float) -> pa.Array:
    """Find the rate per unit of age at which each (`age`, `net`, `gross`) list has zero value."""
    series_ids = series.value_parent_indices().to_numpy()
    series_count = len(series)
    ages, net, gross = (
        series.flatten().field(name).to_numpy() for name in ("age", "net", "gross")
    )
    max_ages = np.zeros(series_count)
    np.maximum.at(max_ages, series_ids, ages)

    def compute_future_value(rates: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        # Only signs and ratios matter, so each series is scaled to keep its factors at most 1.
        log_growth = np.log1p(rates)
        factors = np.exp(
            log_growth[series_ids] * ages
            - np.maximum(log_growth * max_ages, 0)[series_ids]
        )
        return np.bincount(series_ids, amounts * factors, minlength=series_count)

    def get_sign_with_tolerance(rates: np.ndarray) -> np.ndarray:
        value = compute_future_value(rates, net)
        return np.sign(value) * (
            np.abs(value) > TOLERANCE * compute_future_value(rates, gross)
        )

    low = np.full(series_count, -bound)
    high = np.full(series_count, bound)
    low_sign = get_sign_with_tolerance(low)
    is_bracketed = low_sign * get_sign_with_tolerance(high) < 0
    for _ in range(BISECTIONS):
        mid = (low + high) / 2
        is_below_root = np.sign(compute_future_value(mid, net)) == low_sign
        low = np.where(is_below_root, mid, low)
        high = np.where(is_below_root, high, mid)
    return pa.array((low + high) / 2, mask=~is_bracketed)


def internal_rate(cash_flows: Column | str, bound: float) -> Column:
    """Apply `solve_rates` to a column, giving null unless `-bound` and `bound` bracket a root."""

    @arrow_udf("double")
    def rates(series: pa.Array) -> pa.Array:
        return solve_rates(series, bound)

    return rates(cash_flows)
