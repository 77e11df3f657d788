"""Text expressions: tokens, names and normalised keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words dropped from the search index (no stemming is applied).
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is",
    "it", "of", "on", "or", "that", "the", "to", "was", "with",
)

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(col: Column) -> Column:
    """Lower-cased tokens of a string column, stop words removed; empty for null."""
    found = F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(found, lambda t: ~F.array_contains(stop, t))


def tokenize_text(text: str) -> list[str]:
    """The same tokenizer for a query string, on the driver (a handful of words)."""
    import regex

    out = []
    for tok in regex.findall(r"[\p{L}\p{N}]+", text.lower()):
        if tok not in STOP_WORDS and tok not in out:
            out.append(tok)
    return out


def full_name(first: Column, last: Column) -> Column:
    """``first || ' ' || last``; null when either part is null."""
    return F.concat(first, F.lit(" "), last)


# Leading or trailing Unicode white space.
OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_outer(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, OUTER_SPACE, "")


def title_key(title: Column) -> Column:
    """Normalised title: lower-cased, outer white space removed; null stays null."""
    return strip_outer(F.lower(title))
