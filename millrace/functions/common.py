"""Helpers shared by the other column expression modules."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def identifier(name: str) -> str:
    """Quote a column name for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, quoting it as file headers may contain dots or spaces. Columns pass through."""
    return value if isinstance(value, Column) else F.expr(identifier(value))


def struct_of(names: Iterable[str]) -> Column:
    """Build a struct from the named columns. Struct equality is null-safe per field, unlike column equality."""
    return F.expr(f"struct({', '.join(map(identifier, names))})")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once per row however often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")
