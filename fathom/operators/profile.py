"""Column profiles and histograms: the data side of the load and cleaning charts.

An exact profile follows from the number of rows of each distinct value; an approximate
one is a single wide aggregation, turned into one row per column with ``stack``.
Numeric ranges and means use finite values only; timestamps are profiled as
epoch seconds; text columns get null ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import FLOAT_TYPES, as_number, is_finite, kind_of


def _ranged(df: DataFrame, name: str) -> bool:
    return kind_of(df.schema[name].dataType) in ("numeric", "time")


def _stack(df: DataFrame, columns: list[str], fields: list[str]) -> DataFrame:
    """Turn ``<field>__<i>`` columns of a one-row frame into one row per column."""
    parts = []
    for i, name in enumerate(columns):
        parts.append(F.lit(name))
        parts.extend(F.col(f"{f}__{i}") for f in fields)
    expr = F.stack(F.lit(len(columns)), *parts).alias("column_name", *fields)
    return df.select(expr)


def _as_text(df: DataFrame, name: str) -> Column:
    """Text that two values of a column share exactly if they are equal."""
    dtype, col = df.schema[name].dataType, F.col(name)
    if isinstance(dtype, FLOAT_TYPES):
        return (col + F.lit(0.0).cast(dtype)).cast("string")  # turns -0.0 into 0.0, as both are one value
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col).cast("string")  # local times repeat when clocks go back
    return F.to_json(col) if isinstance(dtype, (T.ArrayType, T.StructType)) else col.cast("string")


def value_counts(df: DataFrame) -> DataFrame:
    """(column_name, value, n, num): the rows of each distinct value, and its number if that is finite.

    Each cell is a narrow row of its own.  Distinct counts of all columns in one aggregation would
    instead carry the whole table's columns and sums along with every value.
    """
    cells = []
    for place, name in enumerate(df.columns):
        num = as_number(df, name)
        cells.append(F.struct(F.lit(place).alias("place"), _as_text(df, name).alias("value"),
                              F.when(is_finite(num), num).alias("num")))
    counts = (df.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
              .groupBy("place", "value").agg(F.count("*").alias("n"), F.max("num").alias("num")))
    names = F.array(*[F.lit(name) for name in df.columns])
    return counts.select(names[F.col("place")].alias("column_name"), "value", "n", "num")


def profile_of_counts(counts: DataFrame, columns: list[str]) -> DataFrame:
    """The profile that follows from the :func:`value_counts` of a table with these columns."""
    has = F.col("value").isNotNull()
    found = counts.groupBy("column_name").agg(
        F.sum(F.when(has, F.col("n"))).alias("n_values"), F.sum(F.when(~has, F.col("n"))).alias("n_null"),
        F.count_if(has).alias("n_distinct"), F.min("num").alias("min_value"), F.max("num").alias("max_value"),
        (F.sum(F.col("num") * F.col("n")) / F.sum(F.when(F.col("num").isNotNull(), F.col("n")))).alias("mean"))
    # a table without rows has a profile too; only one row a column is joined, never the values
    names = counts.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return names.join(found, "column_name", "left").select(
        "column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_values", "n_null", "n_distinct")],
        "min_value", "max_value", "mean")


def profile(df: DataFrame) -> DataFrame:
    """Per column: n_values, n_null, exact n_distinct, and finite min, max, mean."""
    return profile_of_counts(value_counts(df), df.columns)


def approx_distinct(col, lg_k: int = 14):
    """HyperLogLog distinct-count estimate (DataSketches; about 0.8% error at lg_k 14).

    The sketch is one binary aggregation buffer, so many columns can be
    sketched in the same pass without the code-size cost of wide register
    buffers.  Values are sketched by their text form.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col.cast("string"), lg_k))


def approx_profile(df: DataFrame, lg_k: int = 14, accuracy: int = 2_000) -> DataFrame:
    """A one-pass profile: exact counts, sketched distinct counts, approximate medians.

    Uses no distinct aggregation, so it needs no Expand and only a partial
    aggregation on each executor plus one tiny merge.
    """
    columns = df.columns
    aggs = []
    for i, name in enumerate(columns):
        col = F.col(name)
        num = as_number(df, name)
        fin = F.when(is_finite(num), num)
        median = (F.percentile_approx(fin, 0.5, accuracy) if _ranged(df, name)
                  else F.lit(None).cast("double"))
        aggs += [
            F.count(col).alias(f"n_values__{i}"),
            F.count_if(col.isNull()).alias(f"n_null__{i}"),
            approx_distinct(col, lg_k).alias(f"n_distinct_est__{i}"),
            median.cast("double").alias(f"median_est__{i}"),
        ]
    wide = df.agg(*aggs)
    fields = ["n_values", "n_null", "n_distinct_est", "median_est"]
    return _stack(wide, columns, fields).select(
        "column_name", F.col("n_values").cast("bigint"), F.col("n_null").cast("bigint"),
        F.col("n_distinct_est").cast("double"), "median_est")


def profile_stages(stages: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several versions of a table, one row per (stage, column)."""
    out = None
    for stage, frame in stages.items():
        part = profile(frame).select(F.lit(stage).alias("stage"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def equal_width_bins(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Add ``bin``, ``lower`` and ``upper`` for equal-width bins of ``column``.

    bin = 1 + floor(bins * (v - min) / (max - min)); the maximum falls in
    the last bin and every row falls in bin 1 when max = min.  Rows with a
    null value get a null bin.  The range is one aggregate row joined back
    with a broadcast, so the binning is a map-only step.
    """
    value = F.col(column).cast("double")
    stats = df.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    joined = df.crossJoin(F.broadcast(stats))
    lo, hi = F.col("_lo"), F.col("_hi")
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor(F.lit(float(bins)) * (value - lo) / (hi - lo)) + 1
    b = (F.when(value.isNull(), F.lit(None))
         .when(hi == lo, F.lit(1))
         .otherwise(F.least(raw, F.lit(bins)))).cast("int")
    return (joined.withColumn("bin", b)
            .withColumn("lower", F.when(hi == lo, lo).otherwise(lo + (F.col("bin") - 1) * width))
            .withColumn("upper", F.when(hi == lo, hi).otherwise(lo + F.col("bin") * width))
            .drop("_lo", "_hi"))


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """One row per non-empty equal-width bin: bin, lower, upper, n."""
    binned = equal_width_bins(df.select(column), column, bins)
    return (binned.filter(F.col("bin").isNotNull())
            .groupBy("bin", "lower", "upper").agg(F.count(F.lit(1)).alias("n")))


def top_values(df: DataFrame, columns: list[str], group_col: str, limit: int = 20) -> DataFrame:
    """The most frequent values of text columns in each group, for bar charts.

    Ties rank by value in code point order.  Rows are counted before they are
    ranked, so a large group costs no more than its distinct values.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counts = (df.select(group_col, pairs.alias("p")).select(group_col, "p.*").filter("value is not null")
              .groupBy(group_col, "column_name", "value").agg(F.count("*").alias("n")))
    order = Window.partitionBy(group_col, "column_name").orderBy(F.desc("n"), "value")
    return (counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
            .select(group_col, "column_name", "rank", "value", "n"))
