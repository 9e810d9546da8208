"""Cleaning rules and the shrink limit on small built tables, odd rows included."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fathom.operators import cleaning

SCHEMA = "id bigint, name string, x double"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_trim_blank_nan_inf_and_repeats(spark):
    df = rows(spark, [
        (1, "  a  ", 1.0),      # trimmed to "a"
        (1, "a", 1.0),          # repeats the first row once trimmed
        (2, "   ", 2.0),        # blank text becomes null
        (3, "b", float("nan")),
        (4, "c", float("inf")),
        (5, "d", float("-inf")),
        (6, None, 3.0),
        (7, "b  c", 4.0),       # inner spaces stay
    ])
    out = sorted(tuple(r) for r in cleaning.clean_rows(df).collect())
    assert out == [(1, "a", 1.0), (7, "b  c", 4.0)]


def test_loss_reasons_add_up(spark):
    df = rows(spark, [(1, "a", 1.0), (1, " a", 1.0), (2, None, 1.0), (3, "", 1.0), (4, "x", float("nan"))])
    df = df.withColumn("dataset", F.lit("d"))
    r = cleaning.loss_by_reason(df).collect()[0]
    assert (r.n_in, r.n_null_given, r.n_made_null, r.n_repeated, r.n_out) == (5, 1, 2, 1, 1)


def test_empty_table(spark):
    df = rows(spark, [])
    assert cleaning.clean(df, max_shrink=0.0).count() == 0


def test_all_rows_invalid(spark):
    df = rows(spark, [(1, None, 1.0), (2, "", 1.0)])
    with pytest.raises(cleaning.ShrinkLimitExceeded):
        cleaning.clean(df, max_shrink=0.5)
    assert cleaning.clean(df, max_shrink=1.0).count() == 0


def test_shrink_equal_to_limit_passes(spark):
    df = rows(spark, [(1, "a", 1.0), (2, "b", 2.0), (3, None, 3.0), (4, None, 4.0)])
    assert cleaning.clean(df, max_shrink=0.5).count() == 2
    with pytest.raises(cleaning.ShrinkLimitExceeded):
        cleaning.clean(df, max_shrink=0.49)


def test_zero_limit_forbids_any_loss(spark):
    df = rows(spark, [(1, "a", 1.0), (1, "a", 1.0)])
    with pytest.raises(cleaning.ShrinkLimitExceeded):
        cleaning.clean(df, max_shrink=0.0)


def test_limit_out_of_range_raises(spark):
    with pytest.raises(ValueError):
        cleaning.clean(rows(spark, [(1, "a", 1.0)]), max_shrink=1.5)


def test_schema_conformance(spark):
    schema = {"required": ["id"], "properties": {
        "name": {"enum": ["a", "b"]}, "x": {"minimum": 0, "maximum": 10}}}
    df = rows(spark, [(1, "a", 5.0), (2, "c", 5.0), (3, None, None), (4, "b", 11.0), (None, "a", 1.0),
                      (1, "a", 5.0)])
    out = sorted(tuple(r) for r in cleaning.clean_schema(df, schema).collect())
    assert out == [(1, "a", 5.0), (3, None, None)]


def test_schema_rejects_unknown_keyword(spark):
    with pytest.raises(ValueError):
        cleaning.clean_schema(rows(spark, [(1, "a", 1.0)]), {"properties": {"x": {"multipleOf": 2}}})


def test_shrink_report_matches_brute_force(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/samples.parquet")
    report = {r.dataset: r for r in cleaning.clean_max_shrink_report(raw, 0.56).collect()}
    pdf = raw.toPandas()
    for name, group in list(pdf.groupby("dataset"))[:40]:
        clean = []
        for rec in group.itertuples(index=False):
            vals = []
            for v in rec:
                if isinstance(v, str):
                    v = v.strip(" \t\n\r\f\v") or None
                elif v is None or pd.isna(v) or (isinstance(v, float) and math.isinf(v)):
                    v = None
                vals.append(v)
            if all(v is not None for v in vals):
                clean.append(tuple(vals))
        assert report[name].rows_in == len(group)
        assert report[name].rows_out == len(set(clean))
