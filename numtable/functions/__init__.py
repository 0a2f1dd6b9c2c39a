"""Column-level helpers built only from Spark's built-in functions."""

from numtable.functions.numeric import (
    clip,
    compare,
    finite_or_null,
    is_missing,
    nan_to_null,
    parse_decimal_text,
    round_half_away,
    safe_div,
    safe_exp,
    safe_ln,
    safe_log1p,
    safe_sqrt,
    sigmoid,
    truncate_to,
)

__all__ = ["clip", "compare", "finite_or_null", "is_missing", "nan_to_null", "parse_decimal_text",
           "round_half_away", "safe_div", "safe_exp", "safe_ln", "safe_log1p", "safe_sqrt",
           "sigmoid", "truncate_to"]
