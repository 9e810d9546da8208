"""Distances between the values of files and of an archive, against a brute-force version."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from fathom.operators.drift import distances_from_archive
from fathom.session import read_table


def brute_force(files: pd.DataFrame, archive: pd.DataFrame, columns) -> dict:
    """Compare the shares at every value of both sides."""
    def finite(values):
        values = values.to_numpy(dtype=float, na_value=np.nan)
        return np.sort(values[np.isfinite(values)])

    out, theirs = {}, {c: finite(archive[c]) for c in columns}
    for name, rows in files.groupby("f"):
        for c in columns:
            a, b = finite(rows[c]), theirs[c]
            if len(a) and len(b):
                v = np.concatenate([a, b])
                gap = np.searchsorted(a, v, "right") / len(a) - np.searchsorted(b, v, "right") / len(b)
                out[name, c] = (len(a), np.abs(gap).max())
    return out


def assert_distances(rows, expected):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in rows}
    assert len(got) == len(rows) and set(got) == set(expected)
    for key, (n, distance) in expected.items():
        assert got[key] == (n, pytest.approx(distance, abs=1e-12))


@pytest.mark.parametrize("piece_values", [3, 40, 10_000])
def test_distances_whatever_the_pieces(spark, piece_values):
    # made-up values with ties, gaps, both zeros, and columns or files that hold no number at all
    rng = np.random.default_rng(2)
    archive = pd.DataFrame({"x": rng.integers(0, 30, 500) / 2, "y": rng.normal(size=500), "z": np.nan})
    files = pd.DataFrame({"f": rng.choice(["a", "b", "c", "d"], 300, p=[0.7, 0.2, 0.09, 0.01]),
                          "x": rng.integers(-5, 40, 300) / 2, "y": rng.normal(size=300) * 2 + 1, "z": 1.0})
    files.loc[::7, "x"], files.loc[::11, "y"], files.loc[::13, "x"] = np.inf, np.nan, -0.0
    files = pd.concat([files, pd.DataFrame({"f": ["empty"], "x": [np.nan], "y": [np.nan], "z": [np.nan]})])
    got = distances_from_archive(spark.createDataFrame(files), spark.createDataFrame(archive), "f", ["x", "y", "z"],
                                 piece_values)
    assert_distances(got.collect(), brute_force(files, archive, ["x", "y", "z"]))


def test_no_files_or_no_archive(spark):
    rows = spark.createDataFrame([("a", 1.0)], "f string, x double")
    assert distances_from_archive(rows.limit(0), rows, "f", ["x"]).count() == 0
    assert distances_from_archive(rows, rows.limit(0), "f", ["x"]).count() == 0
