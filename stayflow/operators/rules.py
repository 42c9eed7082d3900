"""Row-level validation rules. Each rule defines a violation condition; a row passes if it evaluates to null."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, when


@dataclass(frozen=True)
class Rule:
    """A named validation rule. ``violation`` is a Spark SQL predicate that is true for invalid rows."""

    name: str
    violation: str

    def is_broken(self) -> Column:
        """Return the violation predicate with null coalesced to false, so every row is either valid or invalid."""
        return coalesce(expr(self.violation), lit(False))


def required(name: str, *columns: str) -> Rule:
    """Reject rows with a null in any of ``columns``. Blank strings are not treated as null."""
    return Rule(name, " OR ".join(f"`{column}` IS NULL" for column in columns))


def positive(name: str, column: str) -> Rule:
    """Reject zero and negative values. NaN passes because Spark orders it above every number."""
    return Rule(name, f"`{column}` <= 0")


def finite(name: str, column: str) -> Rule:
    """Reject NaN and positive or negative infinity."""
    return Rule(name, f"abs(`{column}`) >= double('infinity')")


def in_order(name: str, start_col: str, end_col: str) -> Rule:
    """Reject rows where ``start_col`` is greater than ``end_col``. Equal values pass."""
    return Rule(name, f"`{start_col}` > `{end_col}`")


def in_range(name: str, column: str, min_value: float, max_value: float) -> Rule:
    """Reject NaN and values outside the inclusive range from ``min_value`` to ``max_value``."""
    return Rule(name, f"`{column}` < {min_value} OR `{column}` > {max_value}")


def non_empty_trimmed(name: str, *columns: str) -> Rule:
    """Reject rows where any of ``columns`` is empty or has leading or trailing spaces."""
    return Rule(
        name,
        " OR ".join(
            f"`{column}` = '' OR `{column}` <> trim(`{column}`)" for column in columns
        ),
    )


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    return reduce(or_, (rule.is_broken() for rule in rules), lit(False))


def failure_reasons(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the violated rules, in the order given."""
    return concat_ws(",", *(when(rule.is_broken(), rule.name) for rule in rules))
