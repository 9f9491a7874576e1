"""Detect whether a price jump is a stock split and infer its ratio from the surrounding days.

Prices are rounded to cents, and a cent can be a tenth of a penny stock's price. Each measure is
therefore an interval in log space, and the split ratio is the simplest fraction in that interval.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

# A price move beyond this factor is outside normal daily volatility.
STEEP_JUMP_RATIO = 1.4
# Maximum factor by which another signal may differ from a steep jump and still confirm it.
AGREEMENT_TOLERANCE = 1.2
MAX_DENOMINATOR = 10

# Values are rounded to two decimals, and each gets a relative error margin of at least 0.1%.
_ROUNDING, _MIN_SLACK = 0.005, 0.001
# Maximum log-space drift over a few days for a level to count as unchanged.
_DRIFT_TOLERANCE = 0.03


class DailyObservation(NamedTuple):
    """A ticker's values from the quotes and fundamentals feeds on one day."""

    close: float
    change: float | None
    market_cap: float | None
    cotacao: float | None
    p_vp: float | None


class _LogInterval(NamedTuple):
    """An interval in log space, with midpoint `level` and error margin `slack`."""

    level: float
    slack: float

    @classmethod
    def between(cls, low: float, high: float) -> _LogInterval:
        return cls((low + high) / 2, abs(high - low) / 2 + _MIN_SLACK)

    @classmethod
    def of_rounded(cls, value: float) -> _LogInterval:
        return cls.between(
            math.log(max(value - _ROUNDING, value * 0.6)), math.log(value + _ROUNDING)
        )

    def minus(self, other: _LogInterval) -> _LogInterval:
        return _LogInterval(self.level - other.level, self.slack + other.slack)


def _all_positive(*values: float | None) -> bool:
    return all(value is not None and value > 0 for value in values)


def _log_ownership_per_share(day: DailyObservation) -> _LogInterval | None:
    if not _all_positive(day.market_cap):
        return None
    return _LogInterval.of_rounded(day.close).minus(
        _LogInterval(math.log(day.market_cap), 0)
    )


def _log_book_value_per_share(day: DailyObservation) -> _LogInterval | None:
    if not _all_positive(day.cotacao, day.p_vp):
        return None
    return _LogInterval.of_rounded(day.cotacao).minus(_LogInterval.of_rounded(day.p_vp))


def _estimate_sustained_drop(
    metric_fn: Callable[[DailyObservation], _LogInterval | None],
    windows: Sequence[Sequence[DailyObservation]],
    min_days: int,
) -> _LogInterval | None:
    """Estimate a metric's drop between the windows before and after a jump.

    Return None unless, in each window, the metric is stable on at least `min_days` days and at
    least half the days with data. The same rounding error can persist for days, so the daily
    intervals are intersected rather than averaged.
    """
    stable_levels = []
    for observations in windows:
        intervals = list(filter(None, map(metric_fn, observations)))
        deltas = (interval.minus(intervals[0]) for interval in intervals)
        inliers = [
            interval
            for interval, delta in zip(intervals, deltas)
            if abs(delta.level) <= delta.slack + _DRIFT_TOLERANCE
        ]
        if len(inliers) < max(min_days, len(intervals) / 2):
            return None
        low = max(interval.level - interval.slack for interval in inliers)
        high = min(interval.level + interval.slack for interval in inliers)
        stable_levels.append(_LogInterval.between(low, high))
    return stable_levels[0].minus(stable_levels[1])


def _find_simplest_fraction(log_ratio: _LogInterval) -> float:
    """Return the fraction with the smallest denominator in the interval, or else the nearest one."""
    magnitude = abs(log_ratio.level)

    def distance_to_interval(fraction: tuple[int, int]) -> float:
        return max(
            abs(math.log(fraction[0] / fraction[1]) - magnitude) - log_ratio.slack, 0
        )

    candidates = (
        (round(math.exp(magnitude) * d), d) for d in range(1, MAX_DENOMINATOR + 1)
    )
    numerator, denominator = min(candidates, key=distance_to_interval)
    return numerator / denominator if log_ratio.level > 0 else denominator / numerator


def split_ratio(
    before: Sequence[DailyObservation],
    after: Sequence[DailyObservation],
    min_ratio: float,
) -> float | None:
    """Return the split ratio as new shares per old share, or None if the jump is not a split.

    `before` and `after` each start with the day adjacent to the jump.

    A steep jump is a split if the share count, book value per share or quoted daily change confirms
    it; a crash has no such signal. A smaller jump, down to `min_ratio`, requires a share count
    change sustained over several days. Either is rejected if the other feed's price did not follow.
    """
    last_before = before[0]
    first_after = after[0]
    windows = (before, after)
    jump = _LogInterval.of_rounded(last_before.close).minus(
        _LogInterval.of_rounded(first_after.close)
    )
    has_fundamentals_prices = _all_positive(last_before.cotacao, first_after.cotacao)
    if (
        has_fundamentals_prices
        and abs(math.log(last_before.cotacao / first_after.cotacao))
        < abs(jump.level) / 2
    ):
        return None
    if abs(jump.level) > math.log(STEEP_JUMP_RATIO):
        signals = [
            _estimate_sustained_drop(metric_fn, windows, 1)
            for metric_fn in (_log_ownership_per_share, _log_book_value_per_share)
        ]
        if first_after.change is not None and first_after.change > -100:
            signals.append(
                _LogInterval(
                    jump.level + math.log1p(first_after.change / 100), jump.slack
                )
            )
    else:
        signals = [_estimate_sustained_drop(_log_ownership_per_share, windows, 2)]
    for signal in filter(None, signals):
        tolerance = (
            min(math.log(AGREEMENT_TOLERANCE), abs(signal.level) / 2) + jump.slack
        )
        meets_min_ratio = abs(signal.level) - signal.slack >= math.log(min_ratio)
        if meets_min_ratio and abs(signal.level - jump.level) <= tolerance:
            return _find_simplest_fraction(signal)
    return None
