"""Quality checks of a written score table ``path, label, pca_0 … pca_{k-1}``.

Every check is one scan. Per-column checks explode each row into (column, value) pairs
before a partial aggregation, so the shuffle carries one partial row per column and task and
the generated code stays small at 1,280 columns; per-row checks build the score array once.
Results come back as DataFrames and never fail the job. NULL is not NaN, and a row with a NULL or NaN score is never a zero vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.functions.scores import (
    ZERO_EPS,
    all_finite_scores,
    fixed_width,
    l1_norm,
    score_array,
    score_columns,
)

QUANTILES = (0.01, 0.5, 0.99)


def _long(scores: DataFrame, cols: list[str]) -> DataFrame:
    """One row per (row, score column): ``i`` (position in ``cols``) and value ``v``.

    The explode runs before the partial aggregation, so the shuffle carries one partial row
    per score column and task, and the generated code stays small at any width.
    """
    return scores.select(F.posexplode(score_array(cols)).alias("i", "v"))


def _per_column(scores: DataFrame, cols: list[str], aggs: list, empty: list) -> DataFrame:
    """Aggregates per score column; every column gets a row, even on empty input."""
    spark = scores.sparkSession
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "i int, column_name string")
    stats = _long(scores, cols).groupBy("i").agg(*aggs)
    filled = [F.coalesce(F.col(a), F.lit(e)).alias(a) if e is not None else F.col(a) for a, e in empty]
    return F.broadcast(names).join(stats, on="i", how="left").select("column_name", *filled)


def nan_counts(scores: DataFrame) -> DataFrame:
    """One row per score column: NaN cells in that column (NULL is not NaN)."""
    cols = score_columns(scores)
    return _per_column(
        scores, cols, [F.count_if(F.isnan("v")).alias("n_nan")], [("n_nan", 0)]
    ).withColumn("n_nan", F.col("n_nan").cast("long"))


def nan_summary(scores: DataFrame) -> DataFrame:
    """Total NaN cells and the columns holding any, by component number."""
    counts = nan_counts(scores).withColumn("_i", F.regexp_extract("column_name", r"(\d+)$", 1).cast("int"))
    bad = F.filter(
        F.sort_array(F.collect_list(F.struct("_i", "column_name", "n_nan"))), lambda s: s["n_nan"] > 0
    )
    return counts.agg(
        F.coalesce(F.sum("n_nan"), F.lit(0)).cast("long").alias("total_nans"),
        F.transform(bad, lambda s: s["column_name"]).alias("bad_columns"),
    )


def score_l1_norms(scores: DataFrame) -> DataFrame:
    """Per row: sum of absolute scores over all score columns."""
    return scores.select("path", "label", l1_norm(score_columns(scores)).alias("l1"))


def _row_checks(scores: DataFrame, eps: float) -> DataFrame:
    cols = score_columns(scores)
    arr = scores.select(score_array(cols).alias("a"))
    l1 = F.aggregate("a", F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return arr.select(
        F.size(F.filter("a", lambda x: F.isnan(x))).cast("long").alias("nans"),
        F.coalesce(l1 <= F.lit(eps), F.lit(False)).alias("zero"),
    )


def zero_vector_count(scores: DataFrame, eps: float = ZERO_EPS) -> DataFrame:
    """One row: rows whose L1 norm is at most eps."""
    return _row_checks(scores, eps).agg(F.count_if("zero").cast("long").alias("zero_vector_rows"))


def audit_scores(scores: DataFrame, eps: float = ZERO_EPS) -> DataFrame:
    """One row from one scan: row count, NaN cells and zero-vector rows."""
    return _row_checks(scores, eps).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("nans"), F.lit(0)).cast("long").alias("total_nans"),
        F.count_if("zero").cast("long").alias("zero_vector_rows"),
    )


def _value():
    """The exploded score, or NULL when it is NaN."""
    return F.when(~F.isnan(F.col("v")), F.col("v"))


def score_column_stats(scores: DataFrame) -> DataFrame:
    """Per score column: count, mean, sample deviation, min and max of values that are not NULL or NaN."""
    cols = score_columns(scores)
    v = _value()
    aggs = [
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]
    out = _per_column(scores, cols, aggs, [("n", 0), ("mean", None), ("stddev", None), ("min", None), ("max", None)])
    return out.select(
        "column_name",
        F.col("n").cast("long").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        "max",
    )


def score_quantiles(scores: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Per score column: approximate 1st, 50th and 99th percentiles from mergeable sketches."""
    cols = score_columns(scores)
    aggs = [F.percentile_approx(_value(), list(quantiles), accuracy).alias("q")]
    out = _per_column(scores, cols, aggs, [("q", None)])
    return out.select("column_name", *[F.col("q")[j].alias(n) for j, n in enumerate(("p01", "p50", "p99"))])


MAD_SCALE = 1.4826
OUTLIER_THRESHOLD = 10.0


def score_outliers(scores: DataFrame, threshold: float = OUTLIER_THRESHOLD, accuracy: int = 10_000) -> DataFrame:
    """Score cells far from their column's centre: ``|x - median| > threshold * 1.4826 * MAD``.

    Catches sentinel values and broken rows that NaN and zero-vector checks miss. Medians and
    median absolute deviations come from mergeable quantile sketches (two aggregate passes of
    one row per column each); the per-column statistics, one row per score column, are
    broadcast to the exploded cells, and only flagged cells are returned. Where most cells of a
    column are equal, its deviation is 0 and every cell that differs is an outlier.
    """
    cols = score_columns(scores)
    long = scores.select("path", "label", F.posexplode(score_array(cols)).alias("i", "v")).filter(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    medians = long.groupBy("i").agg(F.percentile_approx("v", 0.5, accuracy).alias("median"))
    spread = (
        long.join(F.broadcast(medians), on="i")
        .groupBy("i", "median")
        .agg(F.percentile_approx(F.abs(F.col("v") - F.col("median")), 0.5, accuracy).alias("mad"))
    )
    names = scores.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "i int, column_name string")
    stats = F.broadcast(spread.join(F.broadcast(names), on="i"))
    scale = F.col("mad") * F.lit(MAD_SCALE)
    return (
        long.join(stats, on="i")
        .filter(F.abs(F.col("v") - F.col("median")) > F.lit(threshold) * scale)
        .select("path", "label", "column_name", F.col("v").alias("value"), "median", "mad")
    )


def preview_scores(scores: DataFrame, rows: int = 3, components: int = 5, seed: int | None = None) -> DataFrame:
    """A few random rows with their first scores as fixed-width text.

    Unseeded, the rows are drawn with ``rand()``; with a seed they are the rows with the
    smallest hash of (seed, path), so the same seed picks the same rows. Either way the
    sort is a bounded top-k per partition, never a full sort.
    """
    cols = score_columns(scores)[: max(0, components)]
    key = F.rand() if seed is None else F.xxhash64(F.lit(seed), F.col("path"))
    picked = scores.orderBy(key).limit(rows)
    return picked.select("path", "label", *[fixed_width(F.col(c)).alias(c) for c in cols])


def valid_score_rows(scores: DataFrame) -> DataFrame:
    """Rows with no NULL and no NaN score, with the scores as one ``array<double>``."""
    cols = score_columns(scores)
    return scores.filter(all_finite_scores(cols)).select(
        "path", "label", F.array(*[F.col(c).cast("double") for c in cols]).alias("scores")
    )


def is_nan_sql(expr: str) -> str:
    """DuckDB NaN test that holds on Parquet views: a bare ``isnan(column)`` can be folded
    to false from the file's column statistics, which do not track NaN."""
    return f"isnan(list_extract([{expr}], 1))"


def _score_cols_sql(k: int = 128) -> list[str]:
    return [f"pca_{i}" for i in range(k)]


def nan_counts_sql(k: int = 128) -> str:
    parts = [f"SELECT 'pca_{i}' AS column_name, count_if({is_nan_sql(f"pca_{i}")})::BIGINT AS n_nan FROM image_scores" for i in range(k)]
    return "\nUNION ALL\n".join(parts)


def audit_scores_sql(k: int = 128) -> str:
    cols = _score_cols_sql(k)
    nan_sum = " + ".join(f"coalesce({is_nan_sql(c)}::INT, 0)" for c in cols)
    l1 = " + ".join(f"abs({c})" for c in cols)
    return f"""
SELECT count(*)::BIGINT AS n_rows, coalesce(sum({nan_sum}), 0)::BIGINT AS total_nans,
       count_if(coalesce(({l1}) <= 1e-12, false))::BIGINT AS zero_vector_rows
FROM image_scores
"""


def zero_vector_count_sql(k: int = 128) -> str:
    cols = _score_cols_sql(k)
    l1 = " + ".join(f"abs({c})" for c in cols)
    return f"SELECT count_if(coalesce(({l1}) <= 1e-12, false))::BIGINT AS zero_vector_rows FROM image_scores"


def score_l1_norms_sql(k: int = 128) -> str:
    cols = _score_cols_sql(k)
    l1 = " + ".join(f"abs({c})" for c in cols)
    return f"SELECT path, label, ({l1})::DOUBLE AS l1 FROM image_scores"


def score_column_stats_sql(k: int = 128) -> str:
    parts = [
        f"""SELECT 'pca_{i}' AS column_name, count(v)::BIGINT AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CASE WHEN NOT {is_nan_sql(f"pca_{i}")} THEN pca_{i} END AS v FROM image_scores)"""
        for i in range(k)
    ]
    return "\nUNION ALL\n".join(parts)


def nan_summary_sql(k: int = 128) -> str:
    return f"""
SELECT coalesce(sum(n_nan), 0)::BIGINT AS total_nans,
       coalesce(list(column_name ORDER BY idx) FILTER (WHERE n_nan > 0), []) AS bad_columns
FROM (SELECT column_name, n_nan, CAST(substr(column_name, 5) AS INTEGER) AS idx FROM ({nan_counts_sql(k)}))
"""
