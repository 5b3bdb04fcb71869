"""Small general-purpose column helpers."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through as the built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def first_matching_label(cases: dict[str, Column], default: str) -> Column:
    """Return the label of the first true condition, or `default` if none matches."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in cases.items()],
        F.lit(default)
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so it isn't inlined into downstream filters."""
    return F.explode(F.array(expr))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row even if used inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
