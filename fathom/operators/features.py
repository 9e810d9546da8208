"""Feature preparation: every column but the target becomes a numeric feature.

Numbers and booleans become doubles, timestamps and dates epoch seconds,
text columns categories, numeric arrays vectors.  A category has one
indicator per level seen in training, and a level unseen there gets none.
For trees, a category is one number instead: the mean target of its level,
so that a split separates levels with low targets from those with high ones.  Maps,
structs and binary columns raise.  The result is a pyspark.ml pipeline, so
a fitted featurizer is saved and reused with the model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, TargetEncoder, VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..functions.values import kind_of

FEATURES = "features"
SMOOTHING = 20.0  # a level's mean counts as much as the overall mean at so many rows, so rare levels don't tell the target


@dataclass
class FeatureSpec:
    """Which columns feed a model, by kind."""

    numeric: list[str] = field(default_factory=list)
    times: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    arrays: list[str] = field(default_factory=list)

    @property
    def all(self) -> list[str]:
        return self.numeric + self.times + self.text + self.arrays


def feature_spec(df: DataFrame, target: str | None, exclude: list[str] = (),
                 features: list[str] | None = None) -> FeatureSpec:
    """Sort the feature columns of ``df`` by kind; raise on unsupported types."""
    skip = {c.lower() for c in exclude} | ({target.lower()} if target else set())
    names = features if features is not None else [c for c in df.columns if c.lower() not in skip]
    spec = FeatureSpec()
    for name in names:
        dtype = df.schema[name].dataType
        kind = kind_of(dtype)
        if kind == "numeric":
            spec.numeric.append(name)
        elif kind == "time":
            spec.times.append(name)
        elif kind == "text":
            spec.text.append(name)
        elif isinstance(dtype, T.ArrayType) and kind_of(dtype.elementType) == "numeric":
            spec.arrays.append(name)
        else:
            raise TypeError(f"column {name!r} of type {dtype.simpleString()} cannot be a feature")
    if not spec.all:
        raise ValueError("no feature columns")
    return spec


def numeric_view_sql(spec: FeatureSpec, keep: list[str]) -> str:
    """SQL that adds numeric views: ``_num_<c>`` doubles, ``_vec_<c>`` vectors."""
    parts = ["*"]
    parts += [f"CAST(`{c}` AS DOUBLE) AS `_num_{c}`" for c in spec.numeric]
    parts += [f"unix_micros(CAST(`{c}` AS TIMESTAMP)) / 1000000.0 AS `_num_{c}`" for c in spec.times]
    return f"SELECT {', '.join(parts)} FROM __THIS__"


def featurizer(spec: FeatureSpec, one_hot: bool = True, scale: bool = False,
               mean_of: str | None = None) -> Pipeline:
    """Unfitted pipeline producing a ``features`` vector from the columns of ``spec``.

    ``mean_of`` names a numeric target, by whose mean the levels of a category become one number.
    """
    stages = [SQLTransformer(statement=numeric_view_sql(spec, []))]
    numbers = [f"_num_{c}" for c in spec.numeric + spec.times]
    vectors = [f"_vec_{c}" for c in spec.arrays]
    indicators = []
    if spec.text:
        idx = [f"_idx_{c}" for c in spec.text]
        stages.append(StringIndexer(inputCols=spec.text, outputCols=idx, handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        if mean_of:
            stages.append(TargetEncoder(inputCols=idx, outputCols=[f"_level_{c}" for c in spec.text], labelCol=mean_of,
                                        handleInvalid="keep", targetType="continuous", smoothing=SMOOTHING))
            # the sum is a plain number, where the encoder's output still counts as a category
            stages.append(SQLTransformer(statement="SELECT *, " + ", ".join(
                f"`_level_{c}` + 0.0 AS `_mean_{c}`" for c in spec.text) + " FROM __THIS__"))
            indicators = [f"_mean_{c}" for c in spec.text]
        elif one_hot:
            ohe = [f"_ohe_{c}" for c in spec.text]
            # dropLast drops the extra "unseen" slot: known levels keep their indicator
            stages.append(OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True, handleInvalid="keep"))
            indicators = ohe
        else:
            indicators = idx
    if spec.arrays:
        stages.append(SQLTransformer(statement="SELECT *, " + ", ".join(
            f"array_to_vector(transform(`{c}`, x -> CAST(x AS DOUBLE))) AS `_vec_{c}`" for c in spec.arrays)
            + " FROM __THIS__"))
    inputs = numbers + indicators + vectors
    if scale and numbers + vectors:
        # indicators stay 0 or 1; scaling would inflate rare ones
        stages.append(VectorAssembler(inputCols=numbers + vectors, outputCol="_raw_features", handleInvalid="error"))
        stages.append(StandardScaler(inputCol="_raw_features", outputCol="_num_scaled", withMean=True, withStd=True))
        inputs = ["_num_scaled", *indicators]
    stages.append(VectorAssembler(inputCols=inputs, outputCol=FEATURES, handleInvalid="error"))
    return Pipeline(stages=stages)


def helper_columns(df: DataFrame) -> list[str]:
    """Columns added by the featurizer, to drop from user-facing output."""
    return [c for c in df.columns if c.startswith(("_num_", "_idx_", "_ohe_", "_level_", "_mean_", "_vec_", "_raw_features"))]


def prepare_features(df: DataFrame, target: str | None, exclude: list[str] = (),
                     one_hot: bool = True, scale: bool = False) -> DataFrame:
    """Fit the featurizer on ``df`` and return it with a ``features`` vector column."""
    spec = feature_spec(df, target, exclude)
    model = featurizer(spec, one_hot=one_hot, scale=scale).fit(df)
    out = model.transform(df)
    return out.drop(*helper_columns(out))
