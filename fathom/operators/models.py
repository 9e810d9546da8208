"""Model steps: classification, regression and clustering by algorithm name.

The names are those a playbook uses.  Every model is a pyspark.ml
estimator except two exact paths: ordinary least squares (and the Gaussian,
identity-link generalized linear model, which is the same fit) runs as
distributed normal equations (:mod:`.least_squares`), because the fitted
values must stay unique when category indicators are collinear.

Each step fits once on its training rows and predicts every row; labels
are indexed with the training levels only, so a prediction is always a
target value seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
    MultilayerPerceptronClassifier, OneVsRest, RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.regression import (
    DecisionTreeRegressor, GBTRegressor, GeneralizedLinearRegression, RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.algorithms import CLASSIFIERS, CLUSTERERS, DEFAULT_ALGORITHMS, REGRESSORS
from ..functions.values import find_column, kind_of
from .features import FEATURES, FeatureSpec, feature_spec, featurizer, helper_columns
from .fourier import RandomFourierFeatures
from .least_squares import LinearModel, errors_without_columns, fit_least_squares

SEED = 42
HIDDEN_UNITS = 32  # of the multilayer perceptron, unless the caller names another number

LEAST_SQUARES = ["linear regression", "generalized linear regression"]  # solved exactly by default

DEFAULT_CLASSIFIER = DEFAULT_ALGORITHMS["classification"]
DEFAULT_REGRESSOR = DEFAULT_ALGORITHMS["regression"]
DEFAULT_CLUSTERER = DEFAULT_ALGORITHMS["clustering"]


class UnknownAlgorithm(ValueError):
    """A model step named an algorithm it cannot run."""


def resolve_algorithm(name: Any, allowed: list[str], default: str) -> str:
    """``False``/``None`` select the default; any other name must match exactly."""
    if name is None or name is False:
        return default
    if not isinstance(name, str) or name not in allowed:
        raise UnknownAlgorithm(f"unknown algorithm {name!r}; expected one of {allowed}")
    return name


@dataclass
class ModelResult:
    """Predictions (input columns plus ``prediction``) and the fitted model."""

    predictions: DataFrame
    model: Any
    algorithm: str


def _tree_based(algorithm: str) -> bool:
    return "tree" in algorithm or "forest" in algorithm


def _classifier(algorithm: str, n_features: int, n_classes: int, params: dict):
    p = dict(params)
    if algorithm == "logistic regression":
        return LogisticRegression(family="multinomial", maxIter=p.pop("maxIter", 50), **p)
    if algorithm == "decision tree classifier":
        return DecisionTreeClassifier(seed=SEED, maxDepth=p.pop("maxDepth", 8), **p)
    if algorithm == "random forest classifier":
        return RandomForestClassifier(seed=SEED, numTrees=p.pop("numTrees", 30), **p)
    if algorithm == "gradient-boosted tree classifier":
        gbt = GBTClassifier(seed=SEED, maxIter=p.pop("maxIter", 10), **p)
        return gbt if n_classes <= 2 else OneVsRest(classifier=gbt, parallelism=4)
    if algorithm == "multilayer perceptron classifier":
        hidden = p.pop("hidden", HIDDEN_UNITS)
        return MultilayerPerceptronClassifier(layers=[n_features, hidden, n_classes], seed=SEED,
                                              maxIter=p.pop("maxIter", 100), **p)
    if algorithm in ("linear support vector machine", "support vector machine"):
        svm = LinearSVC(maxIter=p.pop("maxIter", 25), **p)
        return svm if n_classes <= 2 else OneVsRest(classifier=svm, parallelism=4)
    raise UnknownAlgorithm(algorithm)


def classify(df: DataFrame, column: str, algorithm: Any = None, exclude: list[str] = (),
             features: list[str] | None = None, train: DataFrame | None = None,
             **params) -> ModelResult:
    """Fit a classifier of ``column`` on ``train`` (default: ``df``) and predict ``df``.

    The label is indexed over the training values in ascending order; the
    prediction is mapped back to the label's values and type.
    """
    algorithm = resolve_algorithm(algorithm, CLASSIFIERS, DEFAULT_CLASSIFIER)
    target = find_column(df, column)
    train = df if train is None else train
    spec = feature_spec(train, target, exclude, features)
    tree = _tree_based(algorithm)
    fz = featurizer(spec, scale=not tree, mean_of="_label" if tree else None)
    label_indexer = StringIndexer(inputCol=target, outputCol="_label", stringOrderType="alphabetAsc")

    prep = Pipeline(stages=[label_indexer, *fz.getStages()]).fit(train)
    labels = prep.stages[0].labels
    fitted_rows = prep.transform(train).select(FEATURES, "_label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_features = fitted_rows.first()[FEATURES].size if not fitted_rows.isEmpty() else 0
        if algorithm == "support vector machine":
            rff = RandomFourierFeatures(inputCol=FEATURES, outputCol="_rff", inputSize=n_features,
                                        numFeatures=params.pop("numFeatures", 256), seed=SEED)
            est = _classifier(algorithm, 256, len(labels), params)
            est.setFeaturesCol("_rff").setLabelCol("_label")
            estimator = Pipeline(stages=[rff, est])
        else:
            estimator = _classifier(algorithm, n_features, len(labels), params)
            estimator.setFeaturesCol(FEATURES).setLabelCol("_label")
        if len(labels) < 2 and algorithm not in ("decision tree classifier", "random forest classifier"):
            raise ValueError(f"target {target!r} has fewer than two classes in training")
        model = estimator.fit(fitted_rows)
    finally:
        fitted_rows.unpersist()

    to_value = IndexToString(inputCol="prediction", outputCol="_class", labels=labels)
    to_type = SQLTransformer(statement=f"SELECT * EXCEPT (prediction, _class), CAST(_class AS "
                                       f"{df.schema[target].dataType.simpleString()}) AS prediction FROM __THIS__")
    pipeline = PipelineModel(stages=[*prep.stages[1:], model, to_value, to_type])
    return ModelResult(pipeline.transform(df).select(*df.columns, "prediction"), pipeline, algorithm)


def _regressor(algorithm: str, params: dict):
    p = dict(params)
    if algorithm == "decision tree regression":
        return DecisionTreeRegressor(seed=SEED, maxDepth=p.pop("maxDepth", 8), **p)
    if algorithm == "random forest regression":
        return RandomForestRegressor(seed=SEED, numTrees=p.pop("numTrees", 30), **p)
    if algorithm == "gradient-boosted tree regression":
        return GBTRegressor(seed=SEED, maxIter=p.pop("maxIter", 20), lossType="squared", **p)
    if algorithm == "generalized linear regression":
        link = p.pop("link", None)
        if link is not None:
            p["link"] = link
        return GeneralizedLinearRegression(family=p.pop("family", "gaussian"),
                                           maxIter=p.pop("maxIter", 25), **p)
    raise UnknownAlgorithm(algorithm)


def _exact_linear(algorithm: str, params: dict) -> bool:
    if algorithm == "linear regression":
        return True
    if algorithm == "generalized linear regression":
        family = params.get("family", "gaussian")
        link = params.get("link", "identity")
        return family == "gaussian" and link in (None, "identity") and not params.get("regParam")
    return False


def predict_stored(df: DataFrame, path: str, algorithm: str) -> DataFrame:
    """``df`` with the ``prediction`` of the model of ``algorithm`` that was saved at ``path``."""
    if algorithm not in LEAST_SQUARES:
        return PipelineModel.load(path).transform(df).select(*df.columns, "prediction")
    model = LinearModel.load(df.sparkSession, path)
    times = [c.removeprefix("_num_") for c in model.numeric_cols if c.startswith("_num_")]
    return model.predict(_with_seconds(df, FeatureSpec(times=times))).select(*df.columns, "prediction")


def _with_seconds(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add a column ``_num_<c>`` of epoch seconds for each time column."""
    return df.select("*", *[(F.unix_micros(F.col(c).cast("timestamp")) / 1e6).alias(f"_num_{c}") for c in spec.times])


def _least_squares_numbers(spec: FeatureSpec) -> list[str]:
    if spec.arrays:
        raise TypeError("array features are not supported by the exact least-squares path")
    return spec.numeric + [f"_num_{c}" for c in spec.times]


def feature_losses(df: DataFrame, column: str, exclude: list[str] = ()) -> DataFrame:
    """Per feature column: the error of the linear regression of ``column`` with all features, and without this one."""
    target = find_column(df, column)
    spec = feature_spec(df, target, exclude)
    found = errors_without_columns(_with_seconds(df, spec), target, _least_squares_numbers(spec), spec.text)
    return found.replace({f"_num_{c}": c for c in spec.times}, subset=["column_name"]) if spec.times else found


def regress(df: DataFrame, column: str, algorithm: Any = None, exclude: list[str] = (),
            features: list[str] | None = None, train: DataFrame | None = None,
            group_col: str | None = None, **params) -> ModelResult:
    """Fit a regressor of ``column`` on ``train`` (default: ``df``) and predict ``df``.

    ``group_col`` (least squares only) fits one model per group in one job.
    """
    algorithm = resolve_algorithm(algorithm, REGRESSORS, DEFAULT_REGRESSOR)
    target = find_column(df, column)
    train = df if train is None else train
    skip = list(exclude) + ([group_col] if group_col else [])
    spec = feature_spec(train, target, skip, features)
    if kind_of(train.schema[target].dataType) != "numeric":
        raise TypeError(f"regression target {target!r} must be numeric")

    if _exact_linear(algorithm, params):
        numeric = _least_squares_numbers(spec)
        model = fit_least_squares(_with_seconds(train, spec), target, numeric, spec.text, group_col)
        out = model.predict(_with_seconds(df, spec)).select(*df.columns, "prediction")
        return ModelResult(out, model, algorithm)

    if group_col:
        raise ValueError("per-group fits are supported for least squares only")
    labelled = train.withColumn("_label", F.col(target).cast("double"))
    prep = featurizer(spec, mean_of="_label" if _tree_based(algorithm) else None).fit(labelled)
    rows = prep.transform(labelled).select(FEATURES, "_label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        est = _regressor(algorithm, params).setFeaturesCol(FEATURES).setLabelCol("_label")
        model = est.fit(rows)
    finally:
        rows.unpersist()
    scored = model.transform(prep.transform(df))
    out = scored.select(*df.columns, F.col("prediction").cast("double"))
    return ModelResult(out, PipelineModel(stages=[*prep.stages, model]), algorithm)


def cluster(df: DataFrame, column: str | None = None, algorithm: Any = None,
            k: int | None = None, features: list[str] | None = None,
            exclude: list[str] = (), **params) -> ModelResult:
    """k-means clustering; ``column`` is carried through, not used as a feature.

    ``k`` defaults to the number of distinct values of ``column`` (2 without
    one).  The output adds ``prediction``, the cluster number in 0..k-1.
    """
    algorithm = resolve_algorithm(algorithm, CLUSTERERS, DEFAULT_CLUSTERER)
    carried = find_column(df, column) if column else None
    spec = feature_spec(df, carried, exclude, features)
    if k is None:
        k = df.select(carried).distinct().count() if carried else 2
    k = max(int(k), 1)
    fz = featurizer(spec, one_hot=True, scale=params.pop("scale", False))
    prep = fz.fit(df)
    rows = prep.transform(df)
    # KMeans caches its own input for the iterations
    est = KMeans(k=k, seed=SEED, featuresCol=FEATURES, predictionCol="prediction",
                 maxIter=params.pop("maxIter", 20), **params)
    model = est.fit(rows.select(FEATURES)) if k > 1 else None
    scored = model.transform(rows) if model is not None else rows.withColumn("prediction", F.lit(0))
    out = scored.select(*df.columns, F.col("prediction").cast("int"))
    pipeline = PipelineModel(stages=[*prep.stages, model]) if model is not None else prep
    return ModelResult(out, pipeline, algorithm)
