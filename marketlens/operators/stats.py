"""Distributions, statistics and data profiling over the catalogue.

Whole-table statistics (min, max, moments) are one aggregation each and are
used by later stages as scalar subqueries, so no row reaches the driver.
Exact quantiles use Spark's ``percentile``, whose partial aggregation keeps
one count per distinct value; its memory grows with the distinct prices of a
group, not with its rows.  ``approx_quartiles`` is the bounded-memory variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.config import KM_BAND_EDGES, KM_BAND_LABELS, PRICE_BAND_EDGES, PRICE_BAND_LABELS
from marketlens.operators.reports import round_half_even


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width bins from min to max; left-closed, the last bin also closed.

    Empty bins are kept by right-joining the counts onto ``range(bins)``.  A
    constant column is widened by 0.5 on each side.
    """
    values = df.select(F.col(column).alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    bounds = values.agg(F.struct(F.min("x").alias("mn"), F.max("x").alias("mx")).alias("b")).scalar()
    mn, mx = bounds.getField("mn"), bounds.getField("mx")
    lo = F.when(mn == mx, mn - 0.5).otherwise(mn)
    hi = F.when(mn == mx, mx + 0.5).otherwise(mx)
    width = (hi - lo) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return lo + i.cast("double") * width

    guess = F.least(F.greatest(F.floor((F.col("x") - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    # Floating-point division can land one bin off near an edge: correct it
    # against the edges themselves (lo + i * width), as the output states them.
    fixed = (
        F.when(F.col("x") < edge(guess), guess - 1)
        .when((F.col("x") >= edge(guess + 1)) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )
    counts = values.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("listing_count"))
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .where(mn.isNotNull())
        .select(
            "bin",
            edge(F.col("bin")).alias("lo"),
            edge(F.col("bin") + 1).alias("hi"),
            F.coalesce("listing_count", F.lit(0)).cast("bigint").alias("listing_count"),
        )
    )


def _band_table(spark: SparkSession, edges, labels) -> DataFrame:
    rows = [(i, labels[i], float(edges[i]), float(edges[i + 1])) for i in range(len(labels))]
    schema = "band_id int, band string, lo double, hi double"
    return spark.createDataFrame(rows, schema)


def bands(df: DataFrame, column: str, edges, labels, open_ends: bool = False) -> DataFrame:
    """Counts over fixed right-closed bands ``lo < x <= hi``; empty bands kept.

    With ``open_ends`` the first band also takes values at or below its lower
    edge and the last everything above its upper edge.
    """
    x = F.col(column)
    idx = None
    for i in reversed(range(len(labels))):
        cond = (x > edges[i]) & (x <= edges[i + 1])
        if open_ends and i == 0:
            cond = x <= edges[1]
        if open_ends and i == len(labels) - 1:
            cond = x > edges[i]
        idx = F.when(cond, F.lit(i)) if idx is None else F.when(cond, F.lit(i)).otherwise(idx)
    counts = (
        df.select(idx.alias("band_id"))
        .where(F.col("band_id").isNotNull())
        .groupBy("band_id")
        .agg(F.count(F.lit(1)).alias("listing_count"))
    )
    table = _band_table(df.sparkSession, edges, labels)
    return (
        table.join(counts, "band_id", "left")
        .orderBy("band_id")
        .select("band", "lo", "hi", F.coalesce("listing_count", F.lit(0)).cast("bigint").alias("listing_count"))
    )


def price_bands(df: DataFrame, open_ends: bool = False) -> DataFrame:
    return bands(df, "price", PRICE_BAND_EDGES, PRICE_BAND_LABELS, open_ends)


def km_bands(df: DataFrame, open_ends: bool = False) -> DataFrame:
    return bands(df, "km_driven", KM_BAND_EDGES, KM_BAND_LABELS, open_ends)


def _pearson(a: str, b: str) -> Column:
    """Pairwise-complete Pearson correlation; null for a constant column or < 2 rows."""
    sxy = F.regr_sxy(F.col(b), F.col(a))
    sxx = F.regr_sxx(F.col(b), F.col(a))
    syy = F.regr_syy(F.col(b), F.col(a))
    n = F.regr_count(F.col(b), F.col(a))
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))


def correlation_matrix(df: DataFrame, cols=("price", "km_driven", "age")) -> DataFrame:
    """All ordered pairs of ``cols`` with their correlation, from one aggregation."""
    aggs = []
    for a in cols:
        for b in cols:
            aggs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), _pearson(a, b).alias("corr")))
    return df.agg(F.array(*aggs).alias("m")).select(F.explode("m").alias("p")).select("p.*")


def quartile_table(df: DataFrame, value: str, by: str) -> DataFrame:
    """Exact linear-interpolation quartiles and count per group of non-null values."""
    return (
        df.where(F.col(by).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value))
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        )
        .select(by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    )


def box_stats(df: DataFrame, value: str = "price", by: str = "cluster") -> DataFrame:
    """Quartiles and whiskers per group: the furthest values within 1.5 IQR of the box.

    The quartile table (one row per group) is joined back to the rows, and a
    second aggregation takes the conditional min and max.
    """
    q = quartile_table(df, value, by)
    fences = q.select(
        by, "n", "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi_fence"),
    )
    vals = df.where(F.col(by).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value)).select(by, value)
    whiskers = (
        vals.join(F.broadcast(fences.select(by, "_lo_fence", "_hi_fence")), by)
        .groupBy(by)
        .agg(
            F.min(F.when(F.col(value) >= F.col("_lo_fence"), F.col(value))).alias("_lw"),
            F.max(F.when(F.col(value) <= F.col("_hi_fence"), F.col(value))).alias("_uw"),
        )
    )
    return fences.join(whiskers, by).select(
        F.col(by).cast("int").alias(by),
        "n", "q1", "median", "q3",
        F.least(F.col("_lw"), F.col("q1")).alias("lower_whisker"),
        F.greatest(F.col("_uw"), F.col("q3")).alias("upper_whisker"),
    )


def box_outliers(df: DataFrame, value: str = "price", by: str = "cluster", id_col: str = "listing_id") -> DataFrame:
    """Rows whose value lies beyond their group's whiskers, with side 'low' or 'high'."""
    stats = box_stats(df, value, by).select(by, "lower_whisker", "upper_whisker")
    rows = df.where(F.col(by).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value)).select(id_col, by, value)
    side = F.when(F.col(value) < F.col("lower_whisker"), "low").when(F.col(value) > F.col("upper_whisker"), "high")
    return rows.join(F.broadcast(stats), by).select(id_col, by, value, side.alias("side")).where(F.col("side").isNotNull())


def approx_quartiles(df: DataFrame, value: str = "price", by: str = "cluster", accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per group with bounded memory (Greenwald-Khanna sketch).

    Each returned quantile is a value of the group whose rank is within
    ``n / accuracy`` of the exact rank; ``n`` is exact.
    """
    return (
        df.where(F.col(by).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value))
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy).alias("q"),
        )
        .select(by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    )


def trend_coefficients(df: DataFrame, x: str = "km_driven", y: str = "price") -> dict | None:
    """Least-squares ``y = a x^2 + b x + c`` over rows with both values.

    Two aggregations: the mean and spread of x, then the power sums of
    standardized x (raw mileage makes the normal equations ill-conditioned).
    Only these few numbers reach the driver, where the 3x3 system is solved
    and mapped back to raw x.  None when x has fewer than three distinct
    values.
    """
    import numpy as np

    pts = df.select(F.col(x).alias("x"), F.col(y).alias("y")).where(
        F.col("x").isNotNull() & ~F.isnan("x") & F.col("y").isNotNull() & ~F.isnan("y")
    )
    st = pts.agg(
        F.avg("x").alias("mx"), F.stddev_pop("x").alias("sx"), F.count_distinct("x").alias("nd"),
        F.min("x").alias("lo"), F.max("x").alias("hi"),
    ).first()
    if st["nd"] is None or st["nd"] < 3:
        return None
    mx, sx = float(st["mx"]), float(st["sx"])
    t = (F.col("x") - F.lit(mx)) / F.lit(sx)
    yy = F.col("y")
    m = pts.agg(
        F.count(F.lit(1)).cast("double"), F.sum(t), F.sum(t * t), F.sum(t * t * t), F.sum(t * t * t * t),
        F.sum(yy), F.sum(t * yy), F.sum(t * t * yy),
    ).first()
    s0, s1, s2, s3, s4, t0, t1, t2 = (float(v) for v in m)
    p0, p1, p2 = np.linalg.solve(np.array([[s0, s1, s2], [s1, s2, s3], [s2, s3, s4]]), np.array([t0, t1, t2]))
    a = p2 / (sx * sx)
    b = p1 / sx - 2.0 * p2 * mx / (sx * sx)
    c = p0 - p1 * mx / sx + p2 * mx * mx / (sx * sx)
    return {"a": float(a), "b": float(b), "c": float(c), "lo": float(st["lo"]), "hi": float(st["hi"])}


def polynomial_trend(df: DataFrame, x: str = "km_driven", y: str = "price") -> DataFrame:
    """The quadratic trend's coefficients as a one-row table (nulls when undefined)."""
    coef = trend_coefficients(df, x, y)
    row = (coef["a"], coef["b"], coef["c"]) if coef else (None, None, None)
    return df.sparkSession.createDataFrame([row], "a double, b double, c double")


def trend_curve(df: DataFrame, x: str = "km_driven", y: str = "price", points: int = 100) -> DataFrame:
    """The quadratic trend at ``points`` evenly spaced x values, both ends included."""
    coef = trend_coefficients(df, x, y)
    spark = df.sparkSession
    schema = f"point int, {x} double, {y} double"
    if coef is None:
        return spark.createDataFrame([], schema)
    i = F.col("id")
    xv = F.lit(coef["lo"]) + i.cast("double") * F.lit((coef["hi"] - coef["lo"]) / (points - 1))
    return spark.range(points).select(
        i.cast("int").alias("point"),
        xv.alias(x),
        (F.lit(coef["a"]) * xv * xv + F.lit(coef["b"]) * xv + F.lit(coef["c"])).alias(y),
    )


def describe_numeric(df: DataFrame, cols=("price", "km_driven", "age")) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column, from one aggregation."""
    parts = []
    for c in cols:
        v = F.when(~F.isnan(c), F.col(c))
        q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(v).alias("count"),
                F.avg(v).alias("mean"),
                F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("std"),
                F.min(v).alias("min"),
                q[0].alias("q25"),
                q[1].alias("q50"),
                q[2].alias("q75"),
                F.max(v).alias("max"),
            )
        )
    return df.agg(F.array(*parts).alias("d")).select(F.explode("d").alias("r")).select("r.*")


def missing_values(df: DataFrame) -> DataFrame:
    """Null (and NaN) counts per column; only columns with some, most missing first."""
    exprs = []
    for name, dtype in df.dtypes:
        missing = F.col(name).isNull()
        if dtype in ("double", "float"):
            missing = missing | F.isnan(name)
        exprs.append(F.struct(F.lit(name).alias("column_name"), F.count_if(missing).alias("missing_count")))
    total = F.count(F.lit(1))
    per_col = df.agg(F.array(*exprs).alias("m"), total.alias("rows")).select(
        F.explode("m").alias("r"), "rows"
    ).select("r.column_name", "r.missing_count", "rows")
    kept = per_col.where(F.col("missing_count") > 0)
    from pyspark.sql import Window

    # At most one row per column of the table, so an unpartitioned window is fine.
    w = Window.orderBy(F.desc("missing_count"), F.asc("column_name"))
    return kept.select(
        "column_name",
        "missing_count",
        round_half_even(F.lit(100.0) * F.col("missing_count") / F.col("rows"), 2).alias("percent"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def table_shape(df: DataFrame) -> DataFrame:
    cols = df.columns
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in cols[:10]]).cast(T.ArrayType(T.StringType())).alias("first_columns"),
    )
