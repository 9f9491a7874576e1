"""Value screen for liquid, profitable, growing stocks that trade below book value."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from bolsamart.functions.logic import all_of


@dataclass(frozen=True)
class Rule:
    """A strict bound on one metric. Nulls and values equal to the threshold fail the rule."""

    metric: str
    comparison: Literal["<", ">"]
    threshold: float

    def holds(self, number_type: str = "double") -> Column:
        """Build the rule's predicate for a metric stored as `number_type`.

        The threshold is cast to the metric's type. Otherwise Spark would widen a 32-bit 10% to
        0.10000000149 and let it pass `> 0.1`.
        """
        value = col(self.metric)
        threshold = lit(self.threshold).cast(number_type)
        return value > threshold if self.comparison == ">" else value < threshold


Screen = Sequence[Rule]

# Default thresholds. Reports number the rules in this order.
VALUE_SCREEN: Screen = (
    Rule("liquidez_2_meses", ">", 100000),
    Rule("cotacao", ">", 0),
    Rule("ev_ebit", ">", 0),
    Rule("p_vp", "<", 1),
    Rule("roic", ">", 0.1),
    Rule("p_l", ">", 0),
    Rule("cres_rec_5a", ">", 0),
)


def passes_screen(screen: Screen, number_type: str = "double") -> Column:
    """Return true if a row satisfies every rule, and false or null otherwise."""
    return all_of(rule.holds(number_type) for rule in screen)


def with_thresholds(screen: Screen, **thresholds: float) -> Screen:
    """Return a copy of the screen with the thresholds of the named metrics overridden."""
    unknown = set(thresholds) - {rule.metric for rule in screen}
    if unknown:
        raise ValueError(f"the screen has no rule on {sorted(unknown)}")
    return [
        replace(rule, threshold=thresholds.get(rule.metric, rule.threshold))
        for rule in screen
    ]
