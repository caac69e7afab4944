"""Row-level transformations used to build the silver and gold layers."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.skew import DataFrameLike, balanced_join


class Field(NamedTuple):
    """A column's position in the raw table, its output name and an optional conversion from string."""

    position: int
    name: str
    convert: Callable[[Column], Column] | None = None

    @property
    def source(self) -> str:
        """The name of the positional source column."""
        return f"_c{self.position}"

    def value(self) -> Column:
        """Return the source column with the conversion applied, if any."""
        return self.convert(F.col(self.source)) if self.convert else F.col(self.source)


def apply_layout(
    df: DataFrame, layout: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Rename and convert positional fields, dropping all other columns except ``keep``. Raise if a field is missing."""
    missing = [
        f"{field.source} ({field.name})"
        for field in layout
        if field.source not in df.columns
    ]
    if missing:
        raise ValueError(f"The input has too few fields: it lacks {', '.join(missing)}")
    return df.select(*keep, *(field.value().alias(field.name) for field in layout))


def require_non_empty(df: DataFrame, table_name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise an error naming the table if it is empty. Reads at most one row."""
    if df.isEmpty():
        raise ValueError(f"The table {table_name} is empty")
    return df


def join_summary(
    df: DataFrameLike, summary: DataFrameLike, on: str | Sequence[str]
) -> DataFrame:
    """Left-join a summary with one row per key. No rows are dropped or duplicated, and null keys never match."""
    return balanced_join(df, summary, on, "left")


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, bool | int | float | str]
) -> DataFrame:
    """Fill nulls with defaults in the specified columns only."""
    return df.fillna(dict(defaults))


def add_flag(df: DataFrame, name: str, predicate: Column) -> DataFrame:
    """Add a boolean column that is true where ``predicate`` holds and false (never null) otherwise."""
    return df.withColumn(name, F.coalesce(predicate, F.lit(False)))


def project_output(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the output columns in their published order."""
    return df.select(*columns)


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str] = ()) -> DataFrame:
    """Return up to ``n`` rows. With ``order_by``, the result is repeatable and each task keeps only its top ``n``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
