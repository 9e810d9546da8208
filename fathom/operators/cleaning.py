"""The cleaning step: remove unusable and repeated rows within a shrink limit.

Rules, in order: trim leading and trailing white space of text (inner spaces,
case and Unicode stay); an empty text, NaN and +/-infinity become null; drop
every row with a null; keep one row of each set of equal rows.  Out-of-range
values are kept: cleaning removes unusable rows, it does not judge values.

Everything is one or two shuffles.  Grouping by the whole cleaned row is
both the de-duplication and the place where per-dataset statistics are
counted, so reports need no join back to the input.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import normalized_column
from ..session import checkpoint_dir


class ShrinkLimitExceeded(ValueError):
    """Cleaning would remove a larger share of the rows than allowed."""


def normalize(df: DataFrame) -> DataFrame:
    """Apply the value rules (trim, empty/NaN/inf to null) to every column."""
    return df.select(*[normalized_column(df, c) for c in df.columns])


def _no_nulls(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns], F.lit(True))


def _any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns], F.lit(False))


def clean_rows(df: DataFrame) -> DataFrame:
    """Cleaned rows: normalized values, no nulls, each distinct row once."""
    cleaned = normalize(df)
    return cleaned.filter(_no_nulls(cleaned.columns)).dropDuplicates()


def shrink_of(rows_in: Column, rows_out: Column) -> Column:
    """(rows_in - rows_out) / rows_in; an empty input shrinks by 0."""
    return F.when(rows_in == 0, F.lit(0.0)).otherwise(
        (rows_in - rows_out).cast("double") / rows_in)


def clean_counts(df: DataFrame, group_col: str) -> DataFrame:
    """Per group: rows_in (repeats included) and rows_out after cleaning.

    Cleaning a group alone equals cleaning the whole table and counting
    the group's rows, because the group column is part of every row.
    """
    cleaned = normalize(df)
    valid = _no_nulls(cleaned.columns)
    per_row = cleaned.groupBy(*cleaned.columns).agg(
        F.count(F.lit(1)).alias("_n"), F.max(valid).alias("_valid"))
    return per_row.groupBy(group_col).agg(
        F.sum("_n").alias("rows_in"),
        F.count_if(F.col("_valid")).alias("rows_out"))


def clean_max_shrink_report(df: DataFrame, max_shrink: float | None,
                            group_col: str = "dataset") -> DataFrame:
    """Per dataset: rows_in, rows_out, shrink and whether it passes the limit."""
    counts = clean_counts(df, group_col)
    shrink = shrink_of(F.col("rows_in"), F.col("rows_out"))
    passes = F.lit(True) if max_shrink is None else shrink <= F.lit(float(max_shrink))
    return counts.select(group_col, "rows_in", "rows_out",
                         shrink.alias("shrink"), passes.alias("passes"))


def check_shrink(rows_in: int, rows_out: int, max_shrink: float | None) -> float:
    """Raise when the shrink exceeds the limit; equality passes, 0 allows no loss."""
    shrink = 0.0 if rows_in == 0 else (rows_in - rows_out) / rows_in
    if max_shrink is not None and shrink > max_shrink:
        raise ShrinkLimitExceeded(
            f"cleaning removes {rows_in - rows_out} of {rows_in} rows "
            f"(shrink {shrink:.4f}) which exceeds max_shrink {max_shrink}")
    return shrink


def clean(df: DataFrame, max_shrink: float | None = None,
          schema: dict | str | None = None) -> DataFrame:
    """The cleaning step with a shrink limit.

    With a limit, the cleaned rows are computed once, counted and returned
    from the checkpoint folder.  Raises :class:`ShrinkLimitExceeded` when the limit is broken.
    """
    if max_shrink is not None and not (0.0 <= float(max_shrink) <= 1.0):
        raise ValueError(f"max_shrink must lie in [0, 1], got {max_shrink}")
    out = clean_schema(df, schema) if schema is not None else clean_rows(df)
    if max_shrink is not None:
        checkpoint_dir(df.sparkSession)
        out = out.checkpoint()
        row = out.agg(F.count(F.lit(1)).alias("n")).crossJoin(
            df.agg(F.count(F.lit(1)).alias("m"))).first()
        check_shrink(row["m"], row["n"], float(max_shrink))
    return out


def loss_by_reason(df: DataFrame, group_col: str = "dataset") -> DataFrame:
    """Per dataset, where cleaning loses rows.

    n_null_given: rows with a null in the table; n_made_null: rows that get
    a null only from trimming to empty, NaN or infinity; n_repeated: valid
    rows removed as copies; n_out: rows kept.  The four add up to n_in.
    """
    given_null = _any_null(df.columns)
    cleaned = df.select(*[normalized_column(df, c) for c in df.columns],
                        given_null.cast("int").alias("_given"))
    cols = [c for c in cleaned.columns if c != "_given"]
    valid = _no_nulls(cols)
    per_row = cleaned.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_given").alias("_given_n"),
        F.max(valid).alias("_valid"))
    return per_row.groupBy(group_col).agg(
        F.sum("_n").alias("n_in"),
        F.sum("_given_n").alias("n_null_given"),
        F.sum(F.when(~F.col("_valid"), F.col("_n") - F.col("_given_n")).otherwise(0)).alias("n_made_null"),
        F.sum(F.when(F.col("_valid"), F.col("_n") - 1).otherwise(0)).alias("n_repeated"),
        F.count_if(F.col("_valid")).alias("n_out"),
    ).select(group_col, *[F.col(c).cast("bigint") for c in
                          ("n_in", "n_null_given", "n_made_null", "n_repeated", "n_out")])


# --- schema conformance -------------------------------------------------

_SUPPORTED_KEYWORDS = {"type", "minimum", "maximum", "enum", "pattern"}
_JSON_TYPES = {
    "integer": ("bigint", True),
    "number": ("double", False),
    "string": ("string", False),
    "boolean": ("boolean", False),
}


def _constraint(col: Column, spec: dict, name: str) -> Column:
    unknown = set(spec) - _SUPPORTED_KEYWORDS
    if unknown:
        raise ValueError(f"unsupported schema keywords for {name}: {sorted(unknown)}")
    ok = F.lit(True)
    if "type" in spec:
        if spec["type"] not in _JSON_TYPES:
            raise ValueError(f"unsupported type {spec['type']!r} for {name}")
        target, integral = _JSON_TYPES[spec["type"]]
        cast = F.expr(f"try_cast({_quoted(name)} AS {target})") if target != "string" else col.cast("string")
        ok = ok & cast.isNotNull()
        if integral:
            ok = ok & (F.expr(f"try_cast({_quoted(name)} AS double)") == cast.cast("double"))
    if "minimum" in spec:
        ok = ok & (col.cast("double") >= F.lit(float(spec["minimum"])))
    if "maximum" in spec:
        ok = ok & (col.cast("double") <= F.lit(float(spec["maximum"])))
    if "enum" in spec:
        ok = ok & col.isin(list(spec["enum"]))
    if "pattern" in spec:
        ok = ok & col.cast("string").rlike(spec["pattern"])
    # a null value meets every constraint; required-ness is checked apart
    return col.isNull() | F.coalesce(ok, F.lit(False))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def schema_predicate(df: DataFrame, schema: dict | str) -> Column:
    """Compile a flat JSON Schema subset into one row predicate.

    Supported: ``properties`` with ``type`` (integer, number, string,
    boolean), ``minimum``, ``maximum``, ``enum`` and ``pattern``, plus
    ``required``.  Required columns must be non-null; every non-null value
    must meet its constraints.  Other keywords raise.
    """
    if isinstance(schema, str):
        schema = json.loads(schema)
    extra = set(schema) - {"type", "properties", "required", "$schema", "title"}
    if extra:
        raise ValueError(f"unsupported schema keywords: {sorted(extra)}")
    props = schema.get("properties", {})
    pred = F.lit(True)
    for name in schema.get("required", []):
        if name not in df.columns:
            raise KeyError(f"required column {name!r} not in table")
        pred = pred & F.col(name).isNotNull()
    for name, spec in props.items():
        if name not in df.columns:
            raise KeyError(f"schema column {name!r} not in table")
        pred = pred & _constraint(F.col(name), spec, name)
    return pred


def clean_schema(df: DataFrame, schema: dict | str) -> DataFrame:
    """Conform rows to a schema: normalize values, keep conforming rows, de-duplicate."""
    cleaned = normalize(df)
    return cleaned.filter(schema_predicate(cleaned, schema)).dropDuplicates()
