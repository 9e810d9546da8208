"""k-means for many datasets and many numbers of clusters at once.

One pass over the rows moves the centres of every model: all datasets, and all
values of ``k`` for each of them.  Rows are packed once into blocks, matrices of
at most one Arrow batch of rows of one dataset, and stay packed for all passes.
A pass joins each block with its dataset's centres, adds up how far the rows of every
cluster lie from their centre, and sums that over the blocks.  A dataset with a third of
all rows is just many blocks, and no task ever holds more than a few of them.

A dataset of few rows needs no passes of its own: the task that draws its first centres has all
of its rows, and fits it.  There may be very many such datasets.

Each pass writes its centres, a small table, to the shared output folder, so a
lost executor costs at most one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir

SEED = 42
SEED_ROWS = 1024  # rows of a dataset, drawn at random, on which its first centres are fitted
STARTS = 8  # fits on these rows, of which the best one goes on
_G = "_grp"
_CENTRES = f"{_G} string, ks array<int>, centres array<double>"


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for group, rows in batch.groupby(_G, sort=False):
            points = rows.drop(columns=_G).to_numpy(dtype=float)
            yield pd.DataFrame({_G: [group], "points": [points.tobytes()]})


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """From each point to each centre, for one or many sets of centres."""
    far = np.zeros((*centres.shape[:-2], len(points), centres.shape[-2]))
    for i in range(points.shape[1]):
        far += (points[:, i, None] - centres[..., None, :, i]) ** 2
    return far


def _means(points: np.ndarray, nearest: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of each centre and their means, for many sets of centres; a centre without rows stays."""
    sets, k, width = centres.shape
    place = (nearest + k * np.arange(sets)[:, None]).ravel()
    counts = np.bincount(place, minlength=sets * k)
    sums = np.column_stack([np.bincount(place, np.tile(points[:, i], sets), sets * k) for i in range(width)])
    means = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres.reshape(-1, width))
    return counts.reshape(sets, k), means.reshape(centres.shape)


def _first_centres(points: np.ndarray, k: int, starts: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ for each start: far rows are likelier to become a centre; fewer than k if the rows don't differ enough."""
    k, each = min(k, len(np.unique(points, axis=0))), np.arange(starts)
    chosen, draws = np.empty((starts, k), dtype=int), np.empty((starts, k - 1, 4))
    for start in each:
        chosen[start, 0], draws[start] = rng.integers(len(points)), rng.random((k - 1, 4))
    apart = _squared_distances(points, points)
    gap = apart[chosen[:, 0]]
    for i in range(1, k):
        share = gap.cumsum(axis=1)
        tried = (share[:, None] <= draws[:, i - 1, :, None] * share[:, None, -1:]).sum(axis=2).clip(max=len(points) - 1)
        gaps = np.minimum(gap[:, None], apart[tried])
        best = gaps.sum(axis=2).argmin(axis=1)
        chosen[:, i], gap = tried[each, best], gaps[each, best]
    return points[chosen]


def _best_start(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Move the centres of all starts to the means of their rows until they rest, and take those of the lowest cost."""
    centres = _first_centres(points, k, STARTS if k > 1 else 1, rng)
    cost, rests = np.full(len(centres), np.inf), np.zeros(len(centres), dtype=bool)
    while True:
        far = _squared_distances(points, centres)
        found = far.min(axis=2).sum(axis=1)
        rests |= found >= cost * (1 - 1e-3)  # also when both are 0
        if rests.all():
            return centres[cost.argmin()]
        cost = np.where(rests, cost, found)
        centres = np.where(rests[:, None, None], centres, _means(points, far.argmin(axis=2), centres)[1])


def _fitted(points: np.ndarray, centres: np.ndarray, passes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres after all passes over a small dataset, with their numbers of rows and costs."""
    for _ in range(passes):
        before, nearest = centres, _squared_distances(points, centres).argmin(axis=1)
        counts, centres = (found[0] for found in _means(points, nearest[None], centres[None]))
        if np.array_equal(before, centres):
            break
    return centres, counts, np.bincount(nearest, ((points - centres[nearest]) ** 2).sum(axis=1), len(centres))


def _start(width: int, passes: int):
    """First centres of each dataset, or its whole fit where all of its rows are at hand."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for group, ks, size, drawn in zip(batch[_G], batch["ks"], batch["size"], batch["points"]):
                points, rng = np.asarray(drawn, dtype=float).reshape(-1, width)[:SEED_ROWS], np.random.default_rng(SEED)
                starts = [_best_start(points, int(k), rng) for k in ks]
                of_model = np.repeat(ks, [len(centres) for centres in starts])
                if size > SEED_ROWS:
                    rows.append((group, of_model, np.concatenate(starts).ravel(), None, None))
                    continue
                centres, counts, costs = zip(*(_fitted(points, centres, passes) for centres in starts))
                rows.append((group, of_model, np.concatenate(centres).ravel(), np.concatenate(counts), np.concatenate(costs)))
            yield pd.DataFrame(rows, columns=[_G, "ks", "centres", "n", "cost"])
    return run


def _distances_from_centres(width: int):
    """Per block and centre: number of nearest rows, the sum of their offsets and of squared distances."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, packed, ks, centres in zip(batch[_G], batch["points"], batch["ks"], batch["centres"]):
                points = np.frombuffer(packed).reshape(-1, width)
                centres = np.asarray(centres, dtype=float).reshape(-1, width)
                out = np.zeros((len(centres), width + 2))
                # one matrix product gives the distances to the centres of all models
                far = (centres ** 2).sum(axis=1) - 2 * points @ centres.T
                for k in np.unique(ks):
                    of_model = np.flatnonzero(np.asarray(ks) == k)
                    nearest = of_model[far[:, of_model].argmin(axis=1)]
                    offsets = points - centres[nearest]
                    found = np.column_stack([np.ones(len(points)), (offsets ** 2).sum(axis=1), offsets])
                    for j in range(width + 2):
                        out[:, j] += np.bincount(nearest, found[:, j], len(centres))
                yield pd.DataFrame(out, columns=["n", "cost", *[f"s{i}" for i in range(width)]]).assign(
                    **{_G: group, "centre": np.arange(len(centres))})
    return run


def fit_kmeans(df: DataFrame, features: list[str], models: DataFrame, group_col: str | None = None,
               passes: int = 20, tolerance: float = 1e-4) -> DataFrame:
    """Fit one k-means model for each row of ``models`` (the group as text, if any, and ``k``).

    Returns per group and k: ``centres`` (an array of points), their row counts ``sizes``, ``n_rows`` and
    ``cost``, the sum of squared distances of the rows to the mean of their cluster.  Passes end once no
    centre moves further than ``tolerance``.  A group whose rows hold fewer than k different points may have fewer
    centres.  Features must be finite numbers; rows without a group, and groups without rows, take no part.
    """
    spark, width = df.sparkSession, len(features)
    group = F.lit("all") if group_col is None else F.col(group_col).cast("string")
    rows = df.select(group.alias(_G), *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)])
    rows = rows.filter(F.col(_G).isNotNull())
    wanted = models.groupBy(group.alias(_G)).agg(F.sort_array(F.collect_set(F.col("k").cast("int"))).alias("ks"))
    wanted = wanted.join(rows.groupBy(_G).agg(F.count("*").alias("size")), _G)

    # a few more rows than needed are drawn, of which the first ones are taken
    drawn = df.select(group.alias(_G), F.array(*[F.col(c).cast("double") for c in features]).alias("point"),
                      F.rand(SEED).alias("_draw")).join(wanted, _G)
    drawn = drawn.filter(F.col("_draw") * F.col("size") <= SEED_ROWS + 8 * SEED_ROWS ** 0.5)
    in_order = F.sort_array(F.collect_list(F.struct("_draw", "point")))
    state = (drawn.groupBy(_G).agg(F.first("ks").alias("ks"), F.first("size").alias("size"), F.flatten(in_order["point"]).alias("points"))
             .repartition(4 * spark.sparkContext.defaultParallelism)  # few bytes make much work here
             .mapInPandas(_start(width, passes), f"{_CENTRES}, n array<bigint>, cost array<double>"))
    folder = new_run_dir(spark, "kmeans")
    state.write.parquet(f"{folder}/starts")
    starts = spark.read.schema(state.schema).parquet(f"{folder}/starts")
    fitted = starts.filter("n is not null")
    starts.filter("n is null").select(_G, "ks", "centres").write.parquet(f"{folder}/centres-0")
    large = spark.read.schema(_CENTRES).parquet(f"{folder}/centres-0")
    if not large.isEmpty():
        if group_col is not None:
            # rows of a dataset side by side; partitions too large for a task are split, small ones are joined
            rows = rows.join(large.select(_G), _G, "left_semi").hint("rebalance", _G).sortWithinPartitions(_G)
        fitted = fitted.unionByName(_passes(rows, width, folder, passes, tolerance))

    points = F.transform(F.sequence(F.lit(0), F.size("ks") - 1),
                         lambda i: F.slice("centres", i * width + 1, F.lit(width)))
    each = fitted.select(_G, F.posexplode(F.arrays_zip("ks", points.alias("point"), "n", "cost"))).select(
        _G, "pos", F.col("col.ks").alias("k"), "col.point", "col.n", "col.cost")
    ordered = F.sort_array(F.collect_list(F.struct("pos", "point", "n")))
    found = each.groupBy(_G, "k").agg(ordered.alias("_c"), F.sum("n").alias("n_rows"), F.sum("cost").alias("cost"))
    name = [] if group_col is None else [F.col(_G).alias(group_col)]
    return found.select(*name, "k", F.col("_c.point").alias("centres"), F.col("_c.n").alias("sizes"),
                        "n_rows", "cost")


def _passes(rows: DataFrame, width: int, folder: str, passes: int, tolerance: float) -> DataFrame:
    """Move the centres stored at ``<folder>/centres-0`` by passes over all rows of their datasets."""
    spark = rows.sparkSession
    rows.mapInPandas(_pack, f"{_G} string, points binary").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    mean_offset = F.array(*[F.when(F.col("n") > 0, F.col(f"s{i}") / F.col("n")).otherwise(0.0) for i in range(width)])
    for done in range(1, passes + 1):
        before = spark.read.schema(_CENTRES).parquet(f"{folder}/centres-{done - 1}")
        sums = blocks.join(before, _G).mapInPandas(
            _distances_from_centres(width),
            f"{_G} string, centre int, n double, cost double, " + ", ".join(f"s{i} double" for i in range(width)))
        moves = sums.groupBy(_G, "centre").agg(*[F.sum(c).alias(c) for c in sums.columns[2:]]).select(
            _G, "centre", "n", "cost", mean_offset.alias("move")).withColumn(
            "length", F.aggregate("move", F.lit(0.0), lambda total, x: total + x * x))
        # distances were taken from the old centre; those from the mean are smaller by the centre's own move
        found = F.struct("centre", "move", F.col("n").cast("bigint").alias("n"),
                         F.greatest(F.col("cost") - F.col("n") * F.col("length"), F.lit(0.0)).alias("cost"))
        after = moves.groupBy(_G).agg(F.sort_array(F.collect_list(found)).alias("_f"),
                                      F.sqrt(F.max("length")).alias("moved"))
        after.join(before, _G).select(
            _G, "ks", F.zip_with("centres", F.flatten("_f.move"), lambda c, m: c + m).alias("centres"),
            F.col("_f.n").alias("n"), F.col("_f.cost").alias("cost"), "moved",
        ).write.parquet(f"{folder}/centres-{done}")
        last = spark.read.parquet(f"{folder}/centres-{done}")
        if (last.agg(F.max("moved")).first()[0] or 0.0) <= tolerance:
            break
    return last.select(_G, "ks", "centres", "n", "cost")


def nearest_centre(features: list[str], centres: str = "centres") -> F.Column:
    """Number of the centre nearest to a row, the smaller one of two at equal distance."""
    row = F.array(*[F.col(c).cast("double") for c in features])
    def squared(centre):
        return F.aggregate(F.zip_with(row, centre, lambda x, c: (x - c) * (x - c)), F.lit(0.0), lambda a, b: a + b)
    return F.array_min(F.transform(centres, lambda c, i: F.struct(squared(c).alias("d"), i.alias("i")))).getField("i")
