"""Column expressions for numeric values and arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EMBEDDING_SIZE = 64
# Model inputs, including infinities, are clipped to this magnitude.
MAX_INPUT_MAGNITUDE = 1e30


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return number.isNotNull() & (F.abs(number.cast("double")) < float("inf"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def log_bucket(number: Column, resolution: int) -> Column:
    """Return a non-decreasing log-scale bucket index. Relative bucket width is about ``1 / resolution``."""
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * resolution)


def _max_abs_sql(array_col: str) -> str:
    """Build SQL for an array's max absolute value: null if empty or any element is null, else NaN if any is NaN."""
    # For non-empty arrays with no common element, arrays_overlap returns null if and only if either contains a null.
    has_no_nulls = f"arrays_overlap({array_col}, array(float('inf'))) IS NOT NULL"
    return f"if({has_no_nulls}, greatest(array_max({array_col}), -array_min({array_col})), NULL)"


def all_finite(array_col: str) -> Column:
    """Return true if the array is non-empty with no null, NaN or infinite values, otherwise false or null."""
    return F.expr(f"{_max_abs_sql(array_col)} < double('inf')")


def is_valid_embedding(vector_col: str) -> Column:
    """Return true for a non-zero vector of ``EMBEDDING_SIZE`` finite values, otherwise false or null."""
    invalid_norms = "(0, double('inf'), double('nan'))"
    return F.expr(
        f"array_size({vector_col}) = {EMBEDDING_SIZE} AND {_max_abs_sql(vector_col)} NOT IN {invalid_norms}"
    )


def argmax(array_col: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of the maximum value."""
    return (F.array_position(array_col, F.array_max(array_col)) - 1).cast("int")


def shifted_exp_sum(logits: Column | str) -> Column:
    """Return the softmax denominator ``sum(exp(logit - max(logits)))``, which cannot overflow and is at least 1."""
    return F.aggregate(
        logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - F.array_max(logits))
    )
