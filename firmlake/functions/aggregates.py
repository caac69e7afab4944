"""Aggregates with explicit null handling. All use map-side partial aggregation, so skewed keys add no cost."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from firmlake.functions.conversions import TOTAL_TYPE

# Hash table overhead per row and per field, excluding string contents.
_ROW_BYTES, _FIELD_BYTES = 40, 8


def count_non_null(column: Column | str) -> Column:
    """Count the non-null values in a column, including duplicates."""
    return F.count(column)


def any_match(predicate: Column) -> Column:
    """Return whether any row matches a predicate. An all-null predicate gives false rather than null."""
    return F.coalesce(F.bool_or(predicate), F.lit(False))


def sum_where(predicate: Column, count: Column) -> Column:
    """Sum a count over the rows that match a predicate, returning 0 rather than null if none match."""
    return F.coalesce(F.sum(F.when(predicate, count)), F.lit(0))


def sum_amounts(amount: Column) -> Column:
    """Sum 18-digit monetary amounts at 38-digit precision, which cannot overflow at any realistic row count."""
    return F.sum(amount.cast(TOTAL_TYPE))


def total_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size in bytes of a schema's columns across all rows.

    Return null (unknown) if any field is a collection other than a numeric array.
    """
    leaves = [
        leaf
        for field in schema
        for leaf in _flatten_fields(F.col(field.name), field.dataType)
    ]
    variable_sizes = []
    for column, dtype in leaves:
        if isinstance(dtype, StringType | BinaryType):
            variable_sizes.append(F.octet_length(column))
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, NumericType
        ):
            variable_sizes.append(
                (F.array_size(column).cast("bigint") + 2) * _FIELD_BYTES
            )
        elif not isinstance(dtype, AtomicType):
            return F.lit(None).cast("bigint")
    fixed_size = F.count("*") * (_ROW_BYTES + _FIELD_BYTES * len(leaves))
    return fixed_size + sum(
        F.coalesce(F.sum(size), F.lit(0)) for size in variable_sizes
    )


def nulls_last(*columns: str) -> list[Column]:
    """Build the fields of a struct sort key that orders by the given columns, nulls last.

    ``min(struct(*nulls_last(...)))`` selects a group's first row without a window function, which would
    shuffle the whole group to one task.
    """
    return [
        field
        for name in columns
        for field in (F.isnull(name).alias(f"{name}_is_null"), F.col(name))
    ]


def _flatten_fields(column: Column, dtype: DataType) -> list[tuple[Column, DataType]]:
    """Return a (column, type) pair for each leaf field, recursively flattening structs."""
    if not isinstance(dtype, StructType):
        return [(column, dtype)]
    return [
        leaf
        for field in dtype
        for leaf in _flatten_fields(column[field.name], field.dataType)
    ]
