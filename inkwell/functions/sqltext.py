"""SQL text for the reference queries kept beside each job.

The reference queries run on DuckDB over the raw stored tables and state,
independently of the Spark plans, what each report returns. Rounding is done
in integer arithmetic so that ties are decided exactly.
"""

from __future__ import annotations

# The loaded form of articles: the store's defaults applied.
LOADED_ARTICLES = """a AS (
    SELECT id, title, content, category_id, source_id, author_id, publish_date, url,
           coalesce(views_count, 0) AS views_count, coalesce(likes_count, 0) AS likes_count,
           coalesce(shares_count, 0) AS shares_count, coalesce(is_active, true) AS is_active,
           created_at, updated_at
    FROM articles)"""


def ratio(num: str, den: str, scale: int, mode: str = "half_up") -> str:
    """SQL for ``num / den`` rounded to ``scale`` places; null when ``den`` is 0 or null."""
    n = f"(abs(CAST({num} AS HUGEINT)) * {10 ** scale})"
    d = f"abs(CAST({den} AS HUGEINT))"
    sign = f"(CASE WHEN sign(CAST({num} AS HUGEINT)) * sign(CAST({den} AS HUGEINT)) < 0 THEN -1 ELSE 1 END)"
    if mode == "half_up":
        up = f"2 * ({n} % {d}) >= {d}"
    else:
        up = f"(2 * ({n} % {d}) > {d} OR (2 * ({n} % {d}) = {d} AND ({n} // {d}) % 2 = 1))"
    q = f"(({n} // {d}) + CASE WHEN {up} THEN 1 ELSE 0 END)"
    return (f"(CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN NULL "
            f"ELSE CAST({sign} * {q} AS DOUBLE) / {10 ** scale} END)")


def pct(num: str, den: str, scale: int, mode: str = "half_up") -> str:
    """SQL for ``100 * num / den`` rounded exactly."""
    return ratio(f"(100 * CAST({num} AS HUGEINT))", den, scale, mode)
