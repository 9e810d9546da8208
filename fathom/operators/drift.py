"""Distance of each file's values from those of an archive (two-sample Kolmogorov-Smirnov).

For each number column, the distance is the largest gap between two shares: of the file's
values that are at most v, and of the archive's, over all v.  It needs running counts over
sorted values, which a plain window would take to one task for each column.  So values
are first counted once each and dealt into pieces at approximate quantiles.  Each piece is sorted by
itself and starts from the total of the pieces before it.  The counts are exact wherever the
quantiles fall, and a file with a large part of all rows is spread over the pieces too.
"""

from __future__ import annotations

from math import ceil

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import is_finite
from ..session import checkpoint_dir

PIECE_VALUES = 10_000_000  # about as many different values are sorted in one task

_VALUE = ["column_name", "value"]


def _counted(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """How often each finite value occurs in each column; -0.0 counts as 0.0."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col(c).cast("double") + F.lit(0.0)).alias("value"))
                      for c in columns])
    return (df.select(*keys, F.explode(cells).alias("_c")).select(*keys, "_c.*").filter(is_finite(F.col("value")))
            .groupBy(*keys, *_VALUE).agg(F.count(F.lit(1)).alias("n")))


def _running(counted: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Add, within ``keys``, the count of values up to each value and of all, as ``<prefix>upto`` and ``<prefix>all``."""
    pieces = counted.groupBy(*keys, "piece").agg(F.sum("n").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(*keys, "piece", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"),
                           F.sum("_n").over(Window.partitionBy(*keys)).alias(f"{prefix}all"))
    within = Window.partitionBy(*keys, "piece").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return counted.join(starts, [*keys, "piece"]).withColumn(
        f"{prefix}upto", F.col("_start") + F.sum("n").over(within)).drop("_start")


def distances_from_archive(files: DataFrame, archive: DataFrame, file_col: str, columns: list[str],
                           piece_values: int = PIECE_VALUES) -> DataFrame:
    """Per file and column for which both sides have a finite value: ``n_values`` of the file, and ``distance``.

    Repeated rows count each time.  Rows without a file name are left out.
    """
    own = _counted(files.filter(F.col(file_col).isNotNull()), [file_col], columns).persist(StorageLevel.DISK_ONLY)
    both = _counted(archive, [], columns).unionByName(own.select(*_VALUE, F.lit(0).cast("bigint").alias("n")))
    values = both.groupBy(*_VALUE).agg(F.sum("n").alias("n")).persist(StorageLevel.DISK_ONLY)

    n_pieces = 1 + ceil(values.count() / piece_values)
    shares = [i / n_pieces for i in range(1, n_pieces)]
    edges = values.groupBy("column_name").agg(
        F.percentile_approx("value", shares, max(10_000, 10 * n_pieces)).alias("_edges"))
    # one row per column with a number for each piece: small however many values there are
    placed = values.join(F.broadcast(edges), "column_name").select(
        *_VALUE, "n", F.size(F.filter("_edges", lambda e: e < F.col("value"))).alias("piece"))
    theirs = _running(placed, ["column_name"], "archive_").filter("archive_all > 0").withColumnRenamed("n", "archive_n")

    shares = _running(own.join(theirs, _VALUE), [file_col, "column_name"], "file_")
    # the gap is widest at one of the file's values or just below it
    at = F.abs(F.col("file_upto") / F.col("file_all") - F.col("archive_upto") / F.col("archive_all"))
    below = F.abs((F.col("file_upto") - F.col("n")) / F.col("file_all")
                  - (F.col("archive_upto") - F.col("archive_n")) / F.col("archive_all"))
    found = shares.groupBy(file_col, "column_name").agg(
        F.max("file_all").alias("n_values"), F.max(F.greatest(at, below)).alias("distance"))
    # written out, so that the counted values can be released
    checkpoint_dir(files.sparkSession)
    held = found.persist(StorageLevel.DISK_ONLY)
    result = held.checkpoint()
    for frame in (held, own, values):
        frame.unpersist()
    return result
