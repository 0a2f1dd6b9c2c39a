"""Scalar numeric expressions with NULL as the single missing marker.

Spark treats NaN as an ordinary value that equals itself and sorts above
every number, and it raises on division by zero under ANSI mode.  These
helpers turn undefined results into NULL instead, so that a missing value
never takes part in a comparison, a sum or an extreme.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: ColumnOrName) -> Column:
    """NaN becomes NULL; every other value is kept."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def is_missing(col: ColumnOrName) -> Column:
    """True for NULL or NaN, false otherwise (never NULL)."""
    c = _c(col)
    return c.isNull() | F.isnan(c)


def finite_or_null(col: ColumnOrName) -> Column:
    """Keep finite doubles; NaN and +/-Infinity become NULL."""
    c = _c(col)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def safe_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den, NULL when den is 0 or either side is missing."""
    return finite_or_null(F.try_divide(nan_to_null(num), nan_to_null(den)))


def safe_sqrt(col: ColumnOrName) -> Column:
    """Square root, NULL for negative or missing input."""
    c = nan_to_null(col)
    return F.when(c >= 0, F.sqrt(c))


def safe_ln(col: ColumnOrName) -> Column:
    """Natural log, NULL for input <= 0 or missing."""
    c = nan_to_null(col)
    return F.when(c > 0, F.log(c))


def safe_log1p(col: ColumnOrName) -> Column:
    """ln(x + 1), NULL for x <= -1 or missing."""
    c = nan_to_null(col)
    return F.when(c > -1, F.log1p(c))


def safe_exp(col: ColumnOrName) -> Column:
    """e^x, NULL when the result overflows or x is missing."""
    return finite_or_null(F.exp(nan_to_null(col)))


def sigmoid(z: ColumnOrName) -> Column:
    """Logistic function 1 / (1 + e^-z), computed without overflow."""
    c = _c(z)
    return F.when(c >= 0, 1.0 / (1.0 + F.exp(-c))).otherwise(F.exp(c) / (1.0 + F.exp(c)))


def clip(col: ColumnOrName, lower: float | None, upper: float | None) -> Column:
    """Clamp into [lower, upper]; the lower bound wins if the bounds cross.

    Missing values stay missing (an unguarded ``greatest`` would turn NULL
    into a bound).
    """
    c = nan_to_null(col)
    out = c
    if upper is not None:
        out = F.least(F.lit(float(upper)), out)
    if lower is not None:
        out = F.greatest(F.lit(float(lower)), out)
    return F.when(c.isNotNull(), out)


def round_half_away(col: ColumnOrName, decimals: int = 0) -> Column:
    """Round x * 10^d to the nearest integer, halves away from zero, then scale back.

    The product is taken in double arithmetic first, so 1.005 at d = 2 gives
    1.0 (1.005 * 100 is 100.49999...).  ``F.round(x, d)`` rounds the decimal
    expansion instead and gives 1.01.
    """
    c = nan_to_null(col)
    factor = 10.0 ** decimals
    scaled = c * F.lit(factor)
    rounded = F.round(scaled, 0)
    if decimals >= 0:
        return rounded / F.lit(factor)
    return rounded * F.lit(10.0 ** (-decimals))


def truncate_to(col: ColumnOrName, type_name: str) -> Column:
    """Cast a double to an integer type, truncating toward zero.

    NULL, NaN and values outside the target range give NULL; the cast never
    raises.
    """
    c = nan_to_null(col)
    bounds = {
        "int": (-(2 ** 31), 2 ** 31 - 1),
        "bigint": (-(2 ** 63), 2 ** 63 - 1),
        "smallint": (-(2 ** 15), 2 ** 15 - 1),
        "tinyint": (-(2 ** 7), 2 ** 7 - 1),
    }
    lo, hi = bounds[type_name]
    t = F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))
    # floor/ceil of a double give a bigint and can overflow for huge values,
    # so range-check on the double before converting.
    ok = (c > F.lit(float(lo) - 1.0)) & (c < F.lit(float(hi) + 1.0))
    if type_name == "bigint":
        ok = (c >= F.lit(-9.223372036854775808e18)) & (c < F.lit(9.223372036854775808e18))
    return F.when(ok, t.cast(type_name))


# Text that reads as a finite decimal number: optional sign, digits with an
# optional point (or a point and digits), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_decimal_text(col: ColumnOrName) -> Column:
    """Read text as a finite double; anything else (NaN, 12abc, 1e999) is NULL."""
    c = _c(col)
    num = F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
    return finite_or_null(num)


_COMPARE = {
    "<": lambda a, b: a < b, "<=": lambda a, b: a <= b, ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
}


def compare(left: ColumnOrName | float, op: str, right: ColumnOrName | float) -> Column:
    """Element-wise comparison mask that is never NULL.

    A missing (NULL or NaN) operand makes every comparison false except
    ``!=``, which is then true.  Spark alone would give NULL, or treat NaN
    as equal to itself and larger than every number.
    """
    if op not in _COMPARE:
        raise ValueError(f"unknown comparison {op!r}")
    a = nan_to_null(left) if not isinstance(left, (int, float)) else F.lit(float(left))
    b = nan_to_null(right) if not isinstance(right, (int, float)) else F.lit(float(right))
    missing = a.isNull() | b.isNull()
    return F.when(missing, F.lit(op == "!=")).otherwise(_COMPARE[op](a, b))
