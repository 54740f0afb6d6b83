"""Conjunctions of threshold conditions, used by both quality models."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        """Return the condition as a boolean column expression."""
        return (
            col(self.feature) > self.threshold
            if self.above
            else col(self.feature) <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions. An empty rule matches every row."""

    conditions: tuple[Condition, ...] = ()

    def extended(self, condition: Condition) -> "Rule":
        """Return a new rule with ``condition`` appended."""
        return Rule((*self.conditions, condition))

    def column(self) -> Column:
        """Return the rule as a boolean column expression."""
        return reduce(
            and_, (condition.column() for condition in self.conditions), lit(True)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))
