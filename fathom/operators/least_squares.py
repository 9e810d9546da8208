"""Exact least squares with intercept, as distributed aggregation.

Spark's own normal-equation solver stops on a singular matrix, yet one
indicator per category level plus an intercept is always collinear.  The
fitted values of least squares are unique even then, so this module
computes the normal equations with Spark aggregations and solves them with
a minimum-norm solution.

The category with the most levels never enters the system.  Given the other
coefficients, a level's own effect is the mean of what is left in its rows.  So every
other column is taken relative to its mean within the level: the sums of
each level are multiplied with each other and taken off the normal
equations.  What is left to solve has one row per number and per level of the
smaller categories, however many vessels or customers there are.  The effects of
the levels follow by a join of their sums with the solution.

Each group's task sees the entries of its system, never its rows, so a hot
group costs no more than a cold one.  Predictions are joins of the rows with
coefficient tables; a level unseen in training joins to nothing and adds 0.
With ``group_col`` the same code fits one model per group in one job.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_G = "_grp"
_COEF_SCHEMA = "_grp string, term string, col string, level string, coef double"


@dataclass
class LinearModel:
    """Coefficients of a fitted model, as two small tables.

    ``numeric``: one row per group with ``b0`` and one coefficient column per
    numeric feature.  ``levels``: one row per (group, column, level, coef).
    """

    numeric: DataFrame
    levels: DataFrame
    numeric_cols: list[str]
    cat_cols: list[str]
    group_col: str | None

    def save(self, path: str) -> None:
        self.numeric.write.parquet(f"{path}/numeric")
        self.levels.write.parquet(f"{path}/levels")
        columns = [(self.numeric_cols, self.cat_cols, self.group_col)]
        self.numeric.sparkSession.createDataFrame(
            columns, "numeric_cols array<string>, cat_cols array<string>, group_col string").write.json(f"{path}/columns")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        columns = spark.read.schema("numeric_cols array<string>, cat_cols array<string>, group_col string").json(
            f"{path}/columns").first()
        return cls(spark.read.parquet(f"{path}/numeric"), spark.read.parquet(f"{path}/levels"), **columns.asDict())

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the fitted value; levels unseen in training contribute nothing."""
        rows = df.withColumn(_G, _group_key(self.group_col))
        if self.group_col is None:
            rows = rows.crossJoin(F.broadcast(self.numeric.drop(_G)))
        else:
            rows = rows.join(self.numeric, on=_G, how="left")
        pred = F.coalesce(F.col("_b0"), F.lit(0.0))
        for i, name in enumerate(self.numeric_cols):
            pred = pred + F.coalesce(F.col(f"_b{i + 1}"), F.lit(0.0)) * F.col(name).cast("double")
        helper = [f"_b{i}" for i in range(len(self.numeric_cols) + 1)]
        for j, name in enumerate(self.cat_cols):
            coefs = (self.levels.filter(F.col("col") == name)
                     .select(F.col(_G).alias(f"_g{j}"), F.col("level").alias(f"_lv{j}"),
                             F.col("coef").alias(f"_c{j}")))
            cond = F.col(_G).eqNullSafe(F.col(f"_g{j}")) & (F.col(name).cast("string") == F.col(f"_lv{j}"))
            rows = rows.join(coefs, cond, "left")
            pred = pred + F.coalesce(F.col(f"_c{j}"), F.lit(0.0))
            helper += [f"_g{j}", f"_lv{j}", f"_c{j}"]
        return rows.withColumn(output_col, pred).drop(_G, *helper)


def _group_key(group_col: str | None):
    return F.lit("all") if group_col is None else F.col(group_col).cast("string")


def _widest(df: DataFrame, cat_cols: list[str]) -> str | None:
    """The category with about the most levels."""
    if len(cat_cols) < 2:
        return cat_cols[0] if cat_cols else None
    counts = df.agg(*[F.approx_count_distinct(F.col(c).cast("string")).alias(f"_{i}") for i, c in enumerate(cat_cols)])
    return max(zip(counts.first(), cat_cols))[1]


def _entry(t1, t2, value) -> F.Column:
    return F.struct(t1.alias("t1"), t2.alias("t2"), value.cast("double").alias("v"))


@dataclass
class _Sums:
    """What a fit needs to know of its rows."""

    moments: DataFrame  # entries of each group's normal equations
    levels: DataFrame  # sums of each level of the widest category
    wide: str | None  # that category
    kept: list[DataFrame]  # persisted tables, to be released after the fit

    def release(self) -> None:
        for frame in self.kept:
            frame.unpersist()


def _sums(df: DataFrame, target: str, numeric_cols: list[str], cat_cols: list[str], group_col: str | None) -> _Sums:
    wide = _widest(df, cat_cols)
    narrow = {f"_k{j}": c for j, c in enumerate(cat_cols) if c != wide}
    ks = list(narrow)
    base = df.select(_group_key(group_col).alias(_G), F.col(target).cast("double").alias("_y"),
                     *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(numeric_cols)],
                     *[F.col(c).cast("string").alias(k) for k, c in narrow.items()],
                     (F.lit("") if wide is None else F.col(wide).cast("string")).alias("_w"))
    p = len(numeric_cols)
    xs = [f"_x{i}" for i in range(p)]

    # pass 1: per-group means, for centring (keeps squares of epoch seconds exact enough)
    means = base.groupBy(_G).agg(F.count(F.lit(1)).alias("_n"), F.avg("_y").alias("_my"),
                                 *[F.avg(x).alias(f"_m{x}") for x in xs]).persist(StorageLevel.MEMORY_AND_DISK)
    centred = base.join(means, on=_G) if group_col is not None else base.crossJoin(F.broadcast(means.drop(_G)))
    centred = centred.select(_G, (F.col("_y") - F.col("_my")).alias("_y"),
                             *[(F.col(x) - F.col(f"_m{x}")).alias(x) for x in xs], *ks, "_w")
    # the centred rows feed the aggregation passes; keep them for the fit only
    centred = centred.persist(StorageLevel.MEMORY_AND_DISK)

    def entries(frame: DataFrame, part: str, found: F.Column) -> DataFrame:
        return frame.select(_G, F.lit(part).alias("part"), F.explode(found).alias("e")).filter(
            "e is not null").select(_G, "part", "e.*")

    # row count and means of each group travel to the solver as entries of their own
    facts = [("n", "_n"), ("y", "_my"), *[(f"n{i}", f"_m{x}") for i, x in enumerate(xs)]]
    parts = [entries(means, "fact", F.array(*[_entry(F.lit(t), F.lit(t), F.col(c)) for t, c in facts]))]
    # pass 2: products of numbers with each other and with the target, one row per group
    pairs = [(f"n{a}", f"n{b}", F.col(xs[a]) * F.col(xs[b])) for a in range(p) for b in range(a, p)]
    pairs += [(f"n{a}", "y", F.col(xs[a]) * F.col("_y")) for a in range(p)] + [("y", "y", F.col("_y") * F.col("_y"))]
    sums = centred.groupBy(_G).agg(*[F.sum(v).alias(f"_s{i}") for i, (_, _, v) in enumerate(pairs)])
    parts.append(entries(sums, "whole", F.array(*[_entry(F.lit(t1), F.lit(t2), F.col(f"_s{i}"))
                                                  for i, (t1, t2, _) in enumerate(pairs)])))
    # pass 3: sums by level of the smaller categories, and counts of their pairs
    term = {k: F.concat(F.lit(f"c{k[2:]}="), F.col(k)) for k in ks}
    if ks:
        both = list(combinations(ks, 2))
        sets = centred.groupingSets([[_G, k] for k in ks] + [[_G, a, b] for a, b in both], _G, *ks).agg(
            F.grouping_id().alias("_gid"), F.count("*").alias("_n"), F.sum("_y").alias("_y"),
            *[F.sum(x).alias(x) for x in xs])
        found = []
        for k in ks:
            own = [(term[k], term[k], "_n"), (term[k], F.lit("y"), "_y"),
                   *[(F.lit(f"n{i}"), term[k], x) for i, x in enumerate(xs)]]
            found += [F.when(F.col("_gid") == _gid_for(ks, [k]), _entry(t1, t2, F.col(v))) for t1, t2, v in own]
        found += [F.when(F.col("_gid") == _gid_for(ks, [a, b]), _entry(term[a], term[b], F.col("_n"))) for a, b in both]
        parts.append(entries(sets, "whole", F.array(*found)))

    # pass 4: the sums of each level of the widest category, with its rows per level of the others
    sets = centred.groupingSets([[_G, "_w"]] + [[_G, "_w", k] for k in ks], _G, "_w", *ks).agg(
        F.grouping_id().alias("_gid"), F.count("*").cast("double").alias("_n"), F.sum("_y").alias("_y"),
        *[F.sum(x).alias(x) for x in xs])
    whole_level = F.col("_gid") == _gid_for(["_w", *ks], ["_w"])
    other = F.coalesce(F.lit(None).cast("string"), *[
        F.when(F.col("_gid") == _gid_for(["_w", *ks], ["_w", k]), term[k]) for k in ks])
    levels = sets.withColumn("_t", other).groupBy(_G, "_w").agg(
        *[F.max(F.when(whole_level, F.col(c))).alias(c) for c in ("_n", "_y", *xs)],
        F.collect_list(F.when(F.col("_t").isNotNull(), F.struct(F.col("_t").alias("t"), F.col("_n").alias("s"))))
        .alias("_others")).persist(StorageLevel.MEMORY_AND_DISK)
    sums = levels.groupBy(_G).agg(*[F.sum(v / F.col("_n")).alias(f"_s{i}") for i, (_, _, v) in enumerate(pairs)])
    parts.append(entries(sums, "level", F.array(*[_entry(F.lit(t1), F.lit(t2), F.col(f"_s{i}"))
                                                  for i, (t1, t2, _) in enumerate(pairs)])))
    if ks:
        products = F.flatten(F.transform("_others", lambda a: F.concat(
            F.array(_entry(a.t, F.lit("y"), a.s * F.col("_y") / F.col("_n")),
                    *[_entry(F.lit(f"n{i}"), a.t, a.s * F.col(x) / F.col("_n")) for i, x in enumerate(xs)]),
            F.transform(F.filter("_others", lambda b: b.t >= a.t),
                        lambda b: _entry(a.t, b.t, a.s * b.s / F.col("_n"))))))
        parts.append(entries(levels, "level", products).groupBy(_G, "part", "t1", "t2").agg(F.sum("v").alias("v")))

    moments = parts[0]
    for part in parts[1:]:
        moments = moments.unionByName(part)
    return _Sums(moments, levels, wide, [levels, centred, means])


def fit_least_squares(df: DataFrame, target: str, numeric_cols: list[str],
                      cat_cols: list[str], group_col: str | None = None,
                      rcond: float = 1e-10) -> LinearModel:
    """Fit y = b0 + sum b_i x_i + sum a_level [c = level] by least squares.

    Rows with a null target or feature must be removed by the caller.
    """
    found = _sums(df, target, numeric_cols, cat_cols, group_col)
    levels, wide = found.levels, found.wide
    p = len(numeric_cols)
    xs = [f"_x{i}" for i in range(p)]
    # a written-out table of coefficients, so that later joins don't fit again
    checkpoint_dir(df.sparkSession)
    solved = found.moments.groupBy(_G).applyInPandas(
        lambda pdf: _solve_group(pdf, p, rcond), schema=_COEF_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    coefs = solved.checkpoint()  # of persisted rows, or each system would be solved twice
    solved.unpersist()

    numbers = {"_b0": "b0"} | {f"_b{i + 1}": f"n{i}" for i in range(p)}
    numeric = coefs.filter("col is null").groupBy(_G).agg(
        *[F.max(F.when(F.col("term") == t, F.col("coef"))).alias(c) for c, t in numbers.items()])
    names = F.array(*[F.lit(c) for c in cat_cols] or [F.lit("")])
    effects = coefs.filter("col is not null").select(
        _G, F.element_at(names, F.col("col").cast("int") + 1).alias("col"), "level", "coef")
    if wide is not None:
        own = [("1", "_n"), ("y", "_y"), *[(f"n{i}", x) for i, x in enumerate(xs)]]
        sums = F.array(*[F.struct(F.lit(t).alias("t"), F.col(c).alias("s")) for t, c in own])
        left = levels.select(_G, "_w", "_n", F.explode(F.concat(sums, "_others")).alias("e")).select(
            _G, "_w", "_n", F.col("e.t").alias("term"), "e.s").join(coefs.select(_G, "term", "coef"), [_G, "term"])
        own = left.groupBy(_G, "_w").agg((-F.sum(F.col("s") * F.col("coef")) / F.max("_n")).alias("coef"))
        effects = effects.unionByName(own.select(_G, F.lit(wide).alias("col"), F.col("_w").alias("level"), "coef"))
    effects = effects.checkpoint()
    found.release()
    return LinearModel(numeric, effects, list(numeric_cols), list(cat_cols), group_col)


def errors_without_columns(df: DataFrame, target: str, numeric_cols: list[str], cat_cols: list[str],
                           group_col: str | None = None, rcond: float = 1e-10) -> DataFrame:
    """Root mean squared error of the least-squares fit, and of the fit without each column.

    One row per column (and group): ``column_name``, ``rmse`` and ``rmse_without``.  No row is predicted: the errors
    follow from the sums that a fit needs anyway.  One set of sums serves all columns but the category that
    it eliminates; a second set, without that category, serves this one.  A table without rows gives none.
    """
    p, cats = len(numeric_cols), list(cat_cols)

    def errors(found: _Sums, used: list[str], left_out: list[str | None]) -> DataFrame:
        # a fit's terms are named by the places of their columns
        places = {c: f"n{i}" for i, c in enumerate(numeric_cols)} | {c: f"c{i}=" for i, c in enumerate(used)}
        names = [(c, places.get(c)) for c in left_out]
        return found.moments.groupBy(_G).applyInPandas(
            lambda pdf: _errors(pdf, p, names, rcond), f"{_G} string, column_name string, error double")

    first = _sums(df, target, numeric_cols, cats, group_col)
    parts, used = [first], errors(first, cats, [None, *[c for c in numeric_cols + cats if c != first.wide]])
    if first.wide is not None:
        others = [c for c in cats if c != first.wide]
        parts.append(_sums(df, target, numeric_cols, others, group_col))
        without = errors(parts[1], others, [None]).withColumn("column_name", F.lit(first.wide))
        used = used.unionByName(without)
    checkpoint_dir(df.sparkSession)
    held = used.persist(StorageLevel.MEMORY_AND_DISK)
    found = held.checkpoint()
    held.unpersist()
    for part in parts:
        part.release()
    whole = found.filter("column_name is null").select(_G, F.col("error").alias("rmse"))
    name = [] if group_col is None else [F.col(_G).alias(group_col)]
    return found.filter("column_name is not null").join(whole, _G).select(
        *name, "column_name", "rmse", F.col("error").alias("rmse_without"))


def _gid_for(all_cols: list[str], kept: list[str]) -> int:
    """grouping_id over (_grp, *all_cols): a bit is set for each column left out."""
    cols = [_G] + all_cols
    gid = 0
    for c in cols:
        gid = (gid << 1) | (0 if c in kept or c == _G else 1)
    return gid


def _system(pdf: pd.DataFrame, p: int) -> tuple[dict, list[str], np.ndarray, np.ndarray, np.ndarray]:
    """One group's means, terms, sums of products, the same relative to the levels' means, and each term's scale."""
    facts = {t: v for part, t, v in zip(pdf["part"], pdf["t1"], pdf["v"]) if part == "fact"}
    whole, level = pdf[pdf["part"] == "whole"], pdf[pdf["part"] == "level"]
    terms = [f"n{i}" for i in range(p)] + sorted(t for t in set(whole["t1"]) if t.startswith("c"))
    index = {t: i for i, t in enumerate([*terms, "y"])}

    def products(found: pd.DataFrame) -> np.ndarray:
        out = np.zeros((len(index), len(index)))
        i, j = (found[t].map(index).to_numpy(dtype=int) for t in ("t1", "t2"))
        out[i, j] = out[j, i] = np.nan_to_num(found["v"].to_numpy(dtype=float))
        return out

    total = products(whole)
    # each column in units of its own spread: what hardly varies within the levels has no effect of its own
    spread = np.diag(total)[:-1].copy()
    spread[p:] -= spread[p:] ** 2 / facts["n"]
    scale = np.where(spread > 0, 1 / np.sqrt(np.where(spread > 0, spread, 1)), 0)
    return facts, terms, total, total - products(level), scale


def _directions(system: np.ndarray, scale: np.ndarray, rcond: float) -> tuple[np.ndarray, np.ndarray]:
    """Independent directions of the scaled columns, each in units of its own length, and the target along them."""
    values, vectors = np.linalg.eigh(system[:-1, :-1] * np.outer(scale, scale))
    kept = values > rcond * max(len(scale), 1)
    unit = vectors[:, kept] / np.sqrt(values[kept])
    return unit, unit.T @ (system[:-1, -1] * scale)


def _errors(pdf: pd.DataFrame, p: int, left_out: list[tuple[str | None, str | None]], rcond: float) -> pd.DataFrame:
    """One group's error of the fit without each of the named columns (null: with all)."""
    facts, terms, _, system, scale = _system(pdf, p)
    rows = []
    for name, place in left_out:
        used = [i for i, t in enumerate(terms) if place is None or not (t == place or (
            place.endswith("=") and t.startswith(place)))]
        _, along = _directions(system[np.ix_([*used, -1], [*used, -1])], scale[used], rcond)
        rows.append((pdf[_G].iloc[0], name, float(np.sqrt(max(system[-1, -1] - along @ along, 0.0) / facts["n"]))))
    return pd.DataFrame(rows, columns=[_G, "column_name", "error"])


def _solve_group(pdf: pd.DataFrame, p: int, rcond: float) -> pd.DataFrame:
    """Solve one group's normal equations, relative to the levels' means, with a minimum-norm solution."""
    g = pdf["_grp"].iloc[0]
    facts, terms, total, system, scale = _system(pdf, p)
    means = np.array([facts[t] for t in terms[:p]] + list(np.diag(total)[p:-1] / facts["n"]))
    unit, along = _directions(system, scale, rcond)
    beta = scale * (unit @ along)
    average = float(beta[p:] @ means[p:])
    rows = [("b0", None, None, float(facts["y"] - beta @ means)), ("y", None, None, -1.0), ("1", None, None, -average)]
    rows += [(t, None, None, float(b)) for t, b in zip(terms[:p], beta)]
    rows += [(t, *t[1:].split("=", 1), float(b)) for t, b in zip(terms[p:], beta[p:])]
    return pd.DataFrame([(g, *row) for row in rows], columns=["_grp", "term", "col", "level", "coef"])
