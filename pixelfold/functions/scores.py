"""Column expressions over the wide score table ``path, label, pca_0 … pca_{k-1}``.

Row-wise sums are written as ``aggregate`` over one array instead of a chain of ``+``: a chain
of 1,280 additions nests 1,280 expression levels, while ``aggregate`` stays flat at any width.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORE_PREFIX = "pca_"
ZERO_EPS = 1e-12


def score_columns(df: DataFrame, prefix: str = SCORE_PREFIX) -> list[str]:
    """Columns named ``<prefix><i>``, ordered by component number (pca_2 before pca_10)."""
    pattern = re.compile(rf"^{re.escape(prefix)}(\d+)$")
    found = [(int(m.group(1)), c) for c in df.columns if (m := pattern.match(c))]
    return [c for _, c in sorted(found)]


def l1_norm(cols: list[str] | list[Column]) -> Column:
    """Sum of absolute values across columns; NULL if any is NULL, else NaN if any is NaN."""
    values = F.array(*[F.col(c).cast("double") if isinstance(c, str) else c.cast("double") for c in cols])
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.abs(x))


def all_finite_scores(cols: list[str]) -> Column:
    """True when no score of the row is NULL or NaN (infinite scores are kept)."""
    values = F.array(*[F.col(c).cast("double") for c in cols])
    return F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x))


def score_array(cols: list[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def fixed_width(value: Column, decimals: int = 4, width: int = 10) -> Column:
    """Score as text: rounded half-even with thousands separators, padded or cut to width."""
    return F.rpad(F.format_number(value, decimals), width, " ")
