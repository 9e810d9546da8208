"""Chart data for model steps: confusion counts, residual bins, cluster summaries.

Each reduces a step's output to the few rows a chart needs with one
aggregation; partial aggregation keeps the shuffle to a row per group and
partition, whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .profile import equal_width_bins


def confusion(predictions: DataFrame, actual: str, predicted: str = "prediction") -> DataFrame:
    """Rows per (actual, predicted) pair that occurs; accuracy follows from the diagonal."""
    return (predictions.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
            .agg(F.count(F.lit(1)).alias("n")))


def residuals(predictions: DataFrame, actual: str, predicted: str = "prediction",
              bins: int = 20) -> DataFrame:
    """Per equal-width bin of the actual value: n, mean prediction, MAE and RMSE."""
    binned = equal_width_bins(predictions.select(actual, predicted), actual, bins)
    err = F.col(predicted) - F.col(actual)
    return (binned.filter(F.col("bin").isNotNull())
            .groupBy("bin", "lower", "upper")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(predicted).alias("mean_prediction"),
                 F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse")))


def cluster_means(predictions: DataFrame, cluster_col: str, features: list[str]) -> DataFrame:
    """Per cluster that occurs: its size and the mean of each feature."""
    return (predictions.groupBy(F.col(cluster_col).cast("int").alias("cluster"))
            .agg(F.count(F.lit(1)).alias("n"),
                 *[F.avg(F.col(c).cast("double")).alias(c) for c in features]))


def within_cluster_cost(predictions: DataFrame, cluster_col: str, features: list[str]) -> DataFrame:
    """Sum over rows of the squared distance to the mean of the row's cluster.

    Two passes (means, then centred squares) so the sum stays accurate.
    """
    means = predictions.groupBy(cluster_col).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in features])
    # one row per cluster: k rows, so the broadcast is bounded by k
    joined = predictions.join(F.broadcast(means), on=cluster_col)
    sq = sum(((F.col(c).cast("double") - F.col(f"_m_{c}")) ** 2 for c in features), F.lit(0.0))
    return joined.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(sq).alias("cost"))
