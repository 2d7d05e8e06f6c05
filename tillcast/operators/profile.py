"""Column profiles of any DataFrame: types, counts, statistics, frequencies,
histograms and correlations.

Per-column summaries are computed in **one** aggregation over the table, whose
partial aggregates run on the executors; the single result row is then
exploded into one row per column. Exact quartiles of whole columns come from
running counts over sorted (value, count) pairs; per-group quartiles
(``describe_grouped``, whose groups are bounded daily series) use
``percentile``. The ``approx`` variants use ``percentile_approx`` and
``approx_count_distinct`` with fixed-size sketches and skip the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tillcast.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]
# Rank error of percentile_approx is about 1/accuracy of the row count.
APPROX_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
APPROX_DISTINCT_RSD = 0.02


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, name: str, nan_as_null: bool = True) -> Column:
    """True where the column is null (or NaN, for floating columns)."""
    c = _col(name)
    if nan_as_null and _is_float(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _present(df: DataFrame, name: str, nan_as_null: bool = True) -> Column:
    """The column's value where it is present, else null."""
    return F.when(~missing(df, name, nan_as_null), _col(name))


def _explode_rows(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    return agg_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def schema_report(df: DataFrame) -> DataFrame:
    """Name, SQL type and non-null count per column, with the row count."""
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(_col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col("_rows").alias("rows"),
        )
        for i, f in enumerate(fields)
    ]
    return _explode_rows(row, structs)


def null_counts(df: DataFrame, nan_as_null: bool = True) -> DataFrame:
    """Missing values per column, in table order."""
    names = df.columns
    row = df.agg(*[F.count_if(missing(df, n, nan_as_null)).alias(f"_m{i}") for i, n in enumerate(names)])
    structs = [F.struct(F.lit(n).alias("column_name"), F.col(f"_m{i}").alias("nulls")) for i, n in enumerate(names)]
    return _explode_rows(row, structs)


def distinct_counts(df: DataFrame, approx: bool = False, nan_as_null: bool = True, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Distinct non-null values per column, exact or from a HyperLogLog++ sketch."""
    names = df.columns

    def agg(i: int, n: str) -> Column:
        v = _present(df, n, nan_as_null)
        return (F.approx_count_distinct(v, rsd) if approx else F.count_distinct(v)).alias(f"_d{i}")

    row = df.agg(*[agg(i, n) for i, n in enumerate(names)])
    structs = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"_d{i}").cast("bigint").alias("distinct")) for i, n in enumerate(names)
    ]
    return _explode_rows(row, structs)


def _quartiles(x: Column, approx: bool) -> Column:
    if approx:
        return F.percentile_approx(x, QUARTILES, APPROX_ACCURACY)
    return F.percentile(x, F.array(*[F.lit(q) for q in QUARTILES]))


def _numeric_aggs(x: Column, i: int, approx: bool) -> list[Column]:
    return [
        F.count(x).alias(f"_n{i}"),
        F.avg(x).alias(f"_mean{i}"),
        F.stddev_samp(x).alias(f"_std{i}"),
        F.min(x).alias(f"_min{i}"),
        F.max(x).alias(f"_max{i}"),
        _quartiles(x, approx).alias(f"_q{i}"),
    ]


def _numeric_struct(i: int, quartiles: Sequence[Column] | None = None) -> list[Column]:
    q = quartiles if quartiles is not None else [F.col(f"_q{i}")[k] for k in range(len(QUARTILES))]
    return [
        F.col(f"_mean{i}").cast("double").alias("mean"),
        F.col(f"_std{i}").cast("double").alias("std"),
        F.col(f"_min{i}").cast("double").alias("min"),
        q[0].cast("double").alias("q25"),
        q[1].cast("double").alias("q50"),
        q[2].cast("double").alias("q75"),
        F.col(f"_max{i}").cast("double").alias("max"),
    ]


def _null_stats() -> list[Column]:
    return [F.lit(None).cast("double").alias(n) for n in ("mean", "std", "min", "q25", "q50", "q75", "max")]


def describe(df: DataFrame, cols: Sequence[str] | None = None, approx: bool = False, nan_as_null: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    Exact quartiles interpolate linearly at position p*(n-1) of the sorted
    values and are computed when this is called;
    with ``approx`` they are sketch values whose rank is within
    1/APPROX_ACCURACY of the row count of the exact position.
    """
    names = list(cols) if cols is not None else numeric_columns(df)
    vals = [_present(df, n, nan_as_null).cast("double") for n in names]
    aggs = []
    for i, x in enumerate(vals):
        aggs += _numeric_aggs(x, i, approx) if approx else _numeric_aggs(x, i, approx)[:5]
    row = df.agg(*aggs)
    if approx:
        stats = [_numeric_struct(i) for i in range(len(names))]
    else:
        exact = exact_quantiles(df, vals, QUARTILES)
        stats = [_numeric_struct(i, [F.lit(q).cast("double") for q in exact[i]]) for i in range(len(names))]
    structs = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"_n{i}").alias("count"), *stats[i])
        for i, n in enumerate(names)
    ]
    return _explode_rows(row, structs)


def describe_grouped(df: DataFrame, col: str, keys: Sequence[str], count_name: str = "count", approx: bool = False) -> DataFrame:
    """The ``describe`` statistics of one column per group."""
    x = _col(col).cast("double")
    g = df.groupBy(*keys).agg(*_numeric_aggs(x, 0, approx))
    return g.select(*keys, F.col("_n0").alias(count_name), *_numeric_struct(0))


def profile(df: DataFrame, approx: bool = False, nan_as_null: bool = True) -> DataFrame:
    """One row per column: position, type, rows, nulls, distinct values and numeric statistics.

    Three one-pass aggregations (counts, distinct values, numeric statistics)
    are joined on the column name. Kept apart, the quantile aggregates stay in
    a plain global aggregation instead of being dragged through the row
    expansion that exact distinct counts plan.
    """
    fields = df.schema.fields
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(_present(df, f.name, nan_as_null)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    counts = _explode_rows(
        row,
        [
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("rows"),
                F.col(f"_nn{i}").alias("non_null"),
                (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
            )
            for i, f in enumerate(fields)
        ],
    )
    distinct = distinct_counts(df, approx=approx, nan_as_null=nan_as_null)
    numeric = numeric_columns(df)
    stats_cols = ["mean", "std", "min", "q25", "q50", "q75", "max"]
    out = counts.join(distinct, "column_name", "left")
    if numeric:
        stats = describe(df, numeric, approx=approx, nan_as_null=nan_as_null).drop("count")
        out = out.join(stats, "column_name", "left")
    else:
        out = out.select("*", *_null_stats())
    return out.select(
        "position", "column_name", "data_type", "rows", "non_null", "nulls", "distinct", *stats_cols
    ).orderBy("position")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value, most frequent first, ties by value."""
    return (
        df.where(_col(col).isNotNull())
        .groupBy(_col(col).alias(col))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), _col(col).asc())
    )


def cross_counts(df: DataFrame, x: str, hue: str) -> DataFrame:
    """Rows per pair of non-null categories."""
    return (
        df.where(_col(x).isNotNull() & _col(hue).isNotNull())
        .groupBy(_col(x).alias(x), _col(hue).alias(hue))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def histogram_discrete(df: DataFrame, col: str) -> DataFrame:
    """Unit bins [v - 0.5, v + 0.5) for every integer v from the smallest to the largest value.

    Counts are aggregated first; only their extremes reach the driver, and the bins
    between, empty ones included, are made by the tasks.
    """
    v = F.floor(_col(col).cast("double") + F.lit(0.5))
    counts = df.where(_col(col).isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("count"))
    lo, hi = counts.agg(F.min("v"), F.max("v")).first()
    all_bins = df.sparkSession.range(0 if lo is None else lo, 0 if hi is None else hi + 1).withColumnRenamed("id", "v")
    return (
        all_bins.join(counts, "v", "left")
        .select(
            (F.col("v") - F.lit(0.5)).cast("double").alias("bin_left"),
            (F.col("v") + F.lit(0.5)).cast("double").alias("bin_right"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def histogram_equal_width(spark: SparkSession, df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins between the column's extremes, all listed.

    The two extremes are fetched as scalars first (one small aggregation), then
    each row is placed by comparing it with the same left edges that are
    reported, so a value on an edge always lands in the bin that starts there.
    """
    x = _col(col).cast("double")
    lo, hi = df.agg(F.min(x), F.max(x)).first()
    schema = "bin int, bin_left double, bin_right double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    edges = [lo + i * width for i in range(bins + 1)]
    index = sum((F.when(x >= F.lit(edges[i]), 1).otherwise(0) for i in range(1, bins)), F.lit(0))
    counts = df.where(x.isNotNull()).groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    left = F.lit(lo) + F.col("bin").cast("double") * F.lit(width)
    right = F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(width)
    return frame.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        left.alias("bin_left"),
        right.alias("bin_right"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def corr_matrix(df: DataFrame, cols: Sequence[str] | None = None, nan_as_null: bool = True) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, over rows where both are present.

    Each row is turned into one (pair, x, y) row per column pair, and a single
    ``groupBy(pair)`` aggregates the co-moments about the pair's own means. Each
    pair yields both orders, so the matrix is exactly symmetric; a pair with fewer
    than two complete rows or a side that is constant over them is null, and the
    diagonal is 1 where the column varies.
    """
    spark = df.sparkSession
    names = list(cols) if cols is not None else numeric_columns(df)
    k = len(names)
    clean = df.select(*[_present(df, n, nan_as_null).cast("double").alias(f"_v{i}") for i, n in enumerate(names)])
    first = clean.agg(*[F.min(f"_v{i}") for i in range(k)], *[F.max(f"_v{i}") for i in range(k)]).first()
    diagonal = [(n, n, 1.0 if first[i] is not None and first[i] < first[k + i] else None) for i, n in enumerate(names)]
    out = spark.createDataFrame(diagonal, "col_a string, col_b string, corr double")
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
    if not pairs:
        return out

    per_pair = F.array(*[F.struct(F.lit(p).alias("p"), F.col(f"_v{i}").alias("x"), F.col(f"_v{j}").alias("y")) for p, (i, j) in enumerate(pairs)])
    long = clean.select(F.explode(per_pair).alias("s")).select("s.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    sums = long.groupBy("p").agg(F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("corr"))
    firsts = F.array(*[F.lit(names[i]) for i, _ in pairs])
    seconds = F.array(*[F.lit(names[j]) for _, j in pairs])
    scored = sums.select(
        F.element_at(firsts, F.col("p") + 1).alias("a"), F.element_at(seconds, F.col("p") + 1).alias("b"), "corr"
    )
    forward = scored.select(F.col("a").alias("col_a"), F.col("b").alias("col_b"), "corr")
    backward = scored.select(F.col("b").alias("col_a"), F.col("a").alias("col_b"), "corr")
    return out.unionByName(forward).unionByName(backward)


def head(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in an explicit order (planned as a distributed top-n)."""
    return df.orderBy(*order_by).limit(n)


def scatter_points(df: DataFrame, x: str, y: str, n: int, order_by: str, keep: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows' (x, y) points; rows with a missing coordinate are dropped after the limit."""
    first = head(df.select(*dict.fromkeys([*keep, order_by, x, y])), n, [order_by])
    return first.where(_col(x).isNotNull() & _col(y).isNotNull()).select(*keep, x, y)
