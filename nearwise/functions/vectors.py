"""Expressions over ``array<float>`` columns, which are passed by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_FINITE = "array(float('NaN'), float('Infinity'), float('-Infinity'))"


def quote_identifier(name: str) -> str:
    """Quote a column or table name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def with_optimization_barrier(column: Column) -> Column:
    """Wrap a column so Spark evaluates it in a separate codegen stage, before downstream filters.

    Otherwise Spark inlines the expression into every filter that references it. For element-wise
    vector expressions, this duplicates work and generates code that takes many seconds to compile.
    """
    return F.explode(F.transform(F.array(column), lambda value: value))


def vector_invalid_reason(vector_col: str, dim: int) -> Column:
    """Return the reason a vector is invalid, or null if it has exactly ``dim`` finite values."""
    vector_col = quote_identifier(vector_col)
    # arrays_overlap returns null if there is no match and the array contains a null element.
    return F.expr(f"""
        CASE WHEN {vector_col} IS NULL THEN 'no_vector'
             WHEN size({vector_col}) != {dim} THEN 'wrong_length'
             WHEN arrays_overlap({vector_col}, {_NON_FINITE}) IS NOT FALSE THEN 'bad_component'
        END""")


def is_valid_vector(vector_col: str, dim: int) -> Column:
    """Return whether a vector has exactly ``dim`` finite components. The result is never null."""
    return vector_invalid_reason(vector_col, dim).isNull()


def is_zero(vector_col: str) -> Column:
    """Return whether all components are zero. Assumes the vector is valid."""
    return F.expr(
        f"array_min({quote_identifier(vector_col)}) = 0 AND array_max({quote_identifier(vector_col)}) = 0"
    )


def squared_l2(left: str, right: str, dim: int | None = None) -> Column:
    """Compute the squared Euclidean distance, summing in component order in double precision.

    If ``dim`` is given, the sum is unrolled so Spark can use codegen. This is several times faster
    and produces bit-identical results.
    """
    left, right = quote_identifier(left), quote_identifier(right)
    if dim is None:
        differences = f"zip_with({left}, {right}, (_x, _y) -> double(_x) - _y)"
        return F.expr(f"aggregate({differences}, 0D, (_total, _d) -> _total + _d * _d)")
    differences = (
        f"(double(get({left}, {i})) - get({right}, {i}))" for i in range(dim)
    )
    return F.expr(
        " + ".join(f"{difference} * {difference}" for difference in differences)
    )
