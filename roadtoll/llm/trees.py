"""Tree ensembles trained with MLlib on a bounded sample and compiled to plain SQL expressions for scoring."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.storage import store

MAX_TRAINING_ROWS = 20_000

_SEED = 7


@dataclass(frozen=True)
class Ensemble:
    """A fitted classifier as a SQL template, which can be saved and used wherever Spark SQL runs."""

    template: str

    def probability(self, features_sql: str) -> str:
        """Return a SQL expression for the positive class probability, given one for the feature array."""
        return self.template.format(features=features_sql)


def _node_to_sql(lines: Iterator[str]) -> str:
    tokens = next(lines).strip(" )").split()
    if tokens[0] == "Predict:":
        return f"{float(tokens[1])!r}D"
    _, _, feature_index, _, threshold = tokens
    left_sql = _node_to_sql(lines)
    next(lines)
    return f"if({{features}}[{feature_index}] <= {float(threshold)!r}D, {left_sql}, {_node_to_sql(lines)})"


def _weighted_sum_sql(debug_strings: list[str], weights: list[float]) -> str:
    tree_exprs = [
        _node_to_sql(iter(debug_string.splitlines()[1:]))
        for debug_string in debug_strings
    ]
    return " + ".join(
        f"{weight!r}D * {tree_expr}" for weight, tree_expr in zip(weights, tree_exprs)
    )


def sample_training_rows(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by hash, so the result is independent of partitioning."""
    hash_fraction = F.pmod(F.xxhash64(*labelled_df.columns), F.lit(2**32)) / 2**32
    # Prefilter to twice the required fraction, so the exact limit sorts few rows at any input size.
    oversampled_df = labelled_df.filter(
        hash_fraction * labelled_df.count() <= 2 * max_rows
    )
    return store(
        oversampled_df.distinct()
        .orderBy(hash_fraction, *labelled_df.columns)
        .limit(max_rows)
    )


def _fit_ensemble(
    sample_df: DataFrame, fit_to_sql: Callable[[DataFrame], str]
) -> Ensemble:
    typed_df = sample_df.selectExpr(
        "cast(features AS array<double>)", "cast(label AS double)"
    )
    train_df = store(typed_df.repartition(1).sortWithinPartitions("features", "label"))
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return Ensemble(f"{max_label or 0.0}D")
    return Ensemble(
        fit_to_sql(train_df.withColumn("features", array_to_vector(F.col("features"))))
    )


def fit_forest(sample_df: DataFrame, trees: int = 25, max_depth: int = 8) -> Ensemble:
    """Fit a random forest on ``features`` and a Boolean ``label``. The probability is the fraction of positive votes.

    A single-class sample always predicts that class, and an empty sample predicts the negative class.
    """

    def fit_to_sql(train_df: DataFrame) -> str:
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=max_depth, minInstancesPerNode=3, seed=_SEED
        )
        model = classifier.setFeatureSubsetStrategy("onethird").fit(train_df)
        return f"({_weighted_sum_sql([tree.toDebugString for tree in model.trees], model.treeWeights)}) / {trees}"

    return _fit_ensemble(sample_df, fit_to_sql)


def fit_boosted_trees(
    sample_df: DataFrame, trees: int = 12, max_depth: int = 4, step_size: float = 0.3
) -> Ensemble:
    """Fit gradient-boosted trees with logistic loss. See ``fit_forest`` for the input schema and edge cases."""

    def fit_to_sql(train_df: DataFrame) -> str:
        classifier = GBTClassifier(
            maxIter=trees,
            maxDepth=max_depth,
            stepSize=step_size,
            minInstancesPerNode=3,
            seed=_SEED,
        )
        model = classifier.setMinInfoGain(1e-9).fit(train_df)
        return f"1 / (1 + exp(-2 * ({_weighted_sum_sql([tree.toDebugString for tree in model.trees], model.treeWeights)})))"

    return _fit_ensemble(sample_df, fit_to_sql)
