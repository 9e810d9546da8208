"""Algorithm names a model step accepts, exactly as a playbook writes them."""

CLASSIFIERS = [
    "logistic regression",
    "decision tree classifier",
    "random forest classifier",
    "gradient-boosted tree classifier",
    "multilayer perceptron classifier",
    "linear support vector machine",
    "support vector machine",
]
REGRESSORS = [
    "linear regression",
    "generalized linear regression",
    "decision tree regression",
    "random forest regression",
    "gradient-boosted tree regression",
]
CLUSTERERS = ["k-means clustering"]

ALLOWED_ALGORITHMS = {
    "classification": CLASSIFIERS,
    "regression": REGRESSORS,
    "clustering": CLUSTERERS,
}
DEFAULT_ALGORITHMS = {
    "classification": "logistic regression",
    "regression": "linear regression",
    "clustering": "k-means clustering",
}
