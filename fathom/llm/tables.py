"""What the corpus operators share: reading texts and cutting lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.session import checkpoint_dir, new_run_dir, read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table; whole texts go to Python in small batches, so that long ones fit in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where a lost executor doesn't matter."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared folder: for long tables, smaller than a checkpoint."""
    folder = new_run_dir(df.sparkSession, "corpus-steps")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


FILTER_BITS = 1 << 26  # 8 MB, whatever the number of ids


def rows_with_ids(df: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` that may have one of ``ids``, found without a shuffle of ``df``.

    A bitmap of fixed size holds a bit for each id's hash.  Ids that share a bit
    with a wanted one come along, so a join with the ids has to follow.
    """
    def place(part: str) -> Column:
        return F.expr(f"{part}(pmod(xxhash64({id_col}), {FILTER_BITS}) + 1)")

    bitmaps = ids.groupBy(place("bitmap_bucket_number").alias("_bucket")).agg(
        F.bitmap_construct_agg(place("bitmap_bit_position")).alias("_bits"))
    return (df.withColumns({"_at": place("bitmap_bucket_number"), "_bit": place("bitmap_bit_position")})
            .join(F.broadcast(bitmaps), F.col("_at") == F.col("_bucket"))
            .filter("getbit(cast(conv(hex(substring(_bits, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int),"
                    " cast(_bit % 8 as int)) = 1")
            .drop("_at", "_bit", "_bucket", "_bits"))
