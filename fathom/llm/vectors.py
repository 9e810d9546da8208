"""Vectors in packed blocks, so that a task compares many at once with matrix products."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Vectors in a block: a pair of blocks is a row.
BLOCK = 2048
QUERIES = 128


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) as double, without vectors that are null, empty or hold null or non-finite components."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & finite))


def resized(vector: Column, size: int) -> Column:
    """The vector with ``size`` components: zeros stand for those that it lacks."""
    filled = F.slice(F.concat(vector, F.array_repeat(F.lit(0.0), size)), 1, size)
    return F.when(F.size(vector) == size, vector).otherwise(filled)


def stacked(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of one matrix, shorter ones followed by zeros."""
    sizes = vectors.map(len)
    if sizes.nunique() > 1:
        vectors = vectors.map(lambda v: np.pad(v, (0, sizes.max() - len(v))))
    return np.stack(vectors)


def packed(vectors: DataFrame, size: int, keys: str = "") -> DataFrame:
    """Blocks of at most ``size`` vectors: (keys, ids, matrix).

    ``keys`` names integer columns (``"list int"``); rows of one block agree in them.
    """
    names = [k.split()[0] for k in keys.split(",")] if keys else []

    def block(key: tuple, rows: pd.DataFrame) -> dict:
        return dict(zip(names, key)) | {"ids": rows["id"].to_numpy("<i8").tobytes(),
                                        "matrix": stacked(rows["vector"]).astype("<f8").tobytes()}

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[tuple, list[pd.DataFrame]] = {}
        for batch in batches:
            for key, rows in batch.groupby(names) if names else [((), batch)]:
                held = pd.concat([*waiting.pop(key, []), rows])
                while len(held) >= size:
                    yield pd.DataFrame([block(key, held[:size])])
                    held = held[size:]
                if len(held):
                    waiting[key] = [held]
        if waiting:
            yield pd.DataFrame([block(key, rows[0]) for key, rows in waiting.items()])

    return vectors.select(*names, "id", "vector").mapInPandas(
        pack, ", ".join([*([keys] if keys else []), "ids binary", "matrix binary"]))


def unpacked(ids: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, "<i8")
    return found, np.frombuffer(matrix, "<f8").reshape(len(found), -1)


def compared(pairs: DataFrame, search: Callable[..., list[tuple]], score_type: str) -> DataFrame:
    """(query_id, vec_id, score) that ``search`` finds in pairs of query and candidate blocks.

    Pairs go to Python by their bytes, a few at a time: a full block is a megabyte.
    """
    pairs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                yield pd.DataFrame(search(*pair), columns=["query_id", "vec_id", "score"])

    return pairs.select("query_ids", "query_matrix", "ids", "matrix").mapInPandas(
        searched, f"query_id long, vec_id long, score {score_type}")


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their rank, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
