"""Column expressions shared by every inkwell job."""

from inkwell.functions.numeric import HALF_EVEN, HALF_UP, exact_mean, exact_ratio, percent, round_double
from inkwell.functions.periods import as_instant, calendar_period, rolling_period, within
from inkwell.functions.text import full_name, title_key, tokenize_text, tokens

__all__ = [
    "HALF_EVEN", "HALF_UP", "exact_mean", "exact_ratio", "percent", "round_double",
    "as_instant", "calendar_period", "rolling_period", "within",
    "full_name", "title_key", "tokenize_text", "tokens",
]
