"""Convert raw rows into validated vector tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from nearwise.config import Limits, require_choice, require_positive
from nearwise.functions.ids import normalized_id
from nearwise.functions.vectors import (
    with_optimization_barrier,
    quote_identifier,
    vector_invalid_reason,
)
from nearwise.storage.scratch import checkpoint_with_totals


def id_column(table: DataFrame) -> Column:
    """Return a vector table's id column, which is always its first column."""
    return F.col(quote_identifier(table.columns[0]))


def pack_vectors(
    table: DataFrame,
    id_col: str | None = None,
    vector_cols: Sequence[str] | None = None,
    dim: int | None = None,
) -> DataFrame:
    """Build a vector table from one column per component or from a single array column.

    By default the first column is the id and the rest are the components, matched by position.
    Raises ``ValueError`` if the components are not numeric or the number of component columns
    differs from ``dim``.
    """
    id_col = id_col or table.columns[0]
    names = vector_cols or [name for name in table.columns if name != id_col]
    types = [table.schema[name].dataType for name in names]
    if len(types) == 1 and isinstance(types[0], ArrayType):
        types = [types[0].elementType]
        vector_expr = f"CAST({quote_identifier(names[0])} AS ARRAY<FLOAT>)"
    elif not names or dim not in (None, len(names)):
        raise ValueError(
            f"expected {dim or 'some'} columns after the id, found {len(names)}"
        )
    else:
        vector_expr = (
            "array("
            + ", ".join(f"CAST({quote_identifier(name)} AS FLOAT)" for name in names)
            + ")"
        )
    for name, data_type in zip(names, types):
        if not isinstance(data_type, NumericType):
            raise ValueError(
                f"column {name} holds {data_type.simpleString()}, not numbers"
            )
    packed = table.selectExpr(quote_identifier(id_col), f"{vector_expr} AS vector")
    return packed.select(
        quote_identifier(id_col),
        with_optimization_barrier(F.col("vector")).alias("vector"),
    )


def invalid_row_reason(table: DataFrame, dim: int) -> Column:
    """Return a column with the reason each row is invalid for search, or null for valid rows."""
    return F.when(id_column(table).isNull(), "no_id").otherwise(
        vector_invalid_reason("vector", dim)
    )


def check_vectors(table: DataFrame, dim: int, on_invalid: str = "error") -> DataFrame:
    """Require an id and ``dim`` finite components. ``on_invalid`` is ``error`` or ``drop``."""
    require_positive(dim=dim)
    reason = invalid_row_reason(table, dim)
    message = F.format_string("unusable row with id %s: %s", id_column(table), reason)
    return validate_rows(table, reason.isNull(), message, on_invalid)


def validate_rows(
    table: DataFrame, is_valid: Column, message: Column, on_invalid: str
) -> DataFrame:
    """Return valid rows. Invalid rows fail with ``message`` (``error``) or are removed (``drop``)."""
    require_choice("on_invalid", on_invalid, ("error", "drop"))
    return table.filter(
        is_valid if on_invalid == "drop" else F.assert_true(is_valid, message).isNull()
    )


def deduplicate_vectors(table: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the lexicographically smallest vector for deterministic reruns."""
    return table.groupBy(id_column(table)).agg(F.min("vector").alias("vector"))


def normalize_ids(table: DataFrame, column: str) -> DataFrame:
    """Normalize a column's numeric ids to integer form: ``12.0`` becomes ``12``."""
    return table.withColumn(column, normalized_id(column))


def explode_components(table: DataFrame) -> DataFrame:
    """Explode each vector into rows of ``component`` (zero-based index) and ``value``."""
    return table.select("*", F.posexplode("vector").alias("component", "value")).drop(
        "vector"
    )


@dataclass(frozen=True)
class StagedTable:
    """A materialized table that is cheap to re-read, with its size statistics."""

    frame: DataFrame
    rows: int
    bytes: int
    dim: int

    def fits_broadcast(self) -> bool:
        return self.bytes <= Limits.of(self.frame.sparkSession).broadcast_bytes


def stage_table(table: DataFrame | StagedTable) -> StagedTable:
    """Checkpoint a table and compute its size. Later reads see the same rows in the same order."""
    if isinstance(table, StagedTable):
        return table
    df, totals = checkpoint_with_totals(
        table,
        rows=F.count("*"),
        bytes=total_bytes(table),
        dim=F.expr("max(size(vector))" if "vector" in table.columns else "max(0)"),
    )
    return StagedTable(df, **totals)


def measure(table: DataFrame, dim: int) -> StagedTable:
    """Compute a stored table's size, using ``dim`` to avoid reading or copying its vectors."""
    row_count, non_vector_bytes = table.agg(
        F.count("*"), total_bytes(table.drop("vector"))
    ).first()
    return StagedTable(
        table, row_count, (non_vector_bytes or 0) + row_count * 4 * dim, dim
    )


def total_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the table's in-memory size in bytes."""

    def variable_size_expr(field: StructField) -> str:
        name = quote_identifier(field.name)
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            return f"octet_length({name})"
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            return f"{4 if data_type.elementType == FloatType() else 8} * array_size({name})"
        return (
            "0"
            if isinstance(data_type, AtomicType)
            else f"4 * octet_length(string({name}))"
        )

    field_sizes = (
        f"8 + coalesce({variable_size_expr(field)}, 0)" for field in table.schema
    )
    return F.expr(f"sum({' + '.join(field_sizes)})")
