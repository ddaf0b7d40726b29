"""The four tree learners, defined as presets of MLlib's distributed estimators.

All expect a ``features`` vector and a ``demand`` label. Large datasets are trained by ``boosted`` and ``forests``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.types import ArrayType

from slotcast.models.boosted import Booster, train_boosters
from slotcast.models.exchange import to_mllib_model
from slotcast.models.forests import BinnedRows, TableForest
from slotcast.models.trees import TreeModel
from slotcast.operators.folds import SEED
from slotcast.session import concurrently, release_shuffle_files

# When boosting one tree at a time, recompute and cache the residuals after at most this many rounds.
_ROUNDS_PER_BLOCK = 50

# Above this row count, a forest has too many nodes for MLlib to manage on the driver.
MAX_MLLIB_FOREST_ROWS = 50_000

# Above this row count (including validation rows), boosted models share one binned copy of the data.
MAX_MLLIB_BOOSTING_ROWS = 250_000


@dataclass(frozen=True)
class Boosting:
    """Squared-error gradient boosting. MLlib gives the first tree full weight and applies shrinkage to the rest.

    If ``patience`` is set, training stops early after that many rounds without improvement in validation error.
    """

    rate: float
    max_depth: int
    min_leaf_rows: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    patience: int | None = None
    trees: int = 2000
    max_bins: int = 64

    # Each partition sends one histogram per tree node; in smaller partitions that overhead dominates.
    MIN_PARTITION_ROWS: ClassVar[int] = 50_000

    def fit(self, train_df: DataFrame, val_df: DataFrame | None = None) -> TreeModel:
        """Train the full tree budget or, given ``patience`` and ``val_df``, keep the trees up to the best round."""
        if uses_binned_boosting(
            self, train_df.count() + (0 if val_df is None else val_df.count())
        ):
            model, _ = self._fit_binned(train_df, val_df)
        elif self.patience is None or val_df is None:
            model = self.estimator(self.trees).fit(train_df)
        else:
            full_model, errors = self.boost(train_df, val_df)
            model = truncate_model(
                train_df.sparkSession, full_model, find_best_round(errors)
            )
        return TreeModel.of(train_df.sparkSession, [(model, 1.0)])

    def fit_with_errors(
        self, train_df: DataFrame, val_df: DataFrame
    ) -> tuple[GBTRegressionModel, list[float], list[float]]:
        """Return the model at the best round, and the training and validation MSE of every completed round."""
        if uses_binned_boosting(self, train_df.count() + val_df.count()):
            model, booster = self._fit_binned(train_df, val_df)
            return model, booster.train_errors, booster.held_out_errors
        full_model, errors = self.boost(train_df, val_df)
        model = truncate_model(
            train_df.sparkSession, full_model, find_best_round(errors)
        )
        return (
            model,
            list(full_model.evaluateEachIteration(train_df, "squared")),
            errors,
        )

    def boost(
        self, train_df: DataFrame, val_df: DataFrame
    ) -> tuple[GBTRegressionModel, list[float]]:
        """Boost until early stopping or the tree budget; return the untruncated model and per-round validation MSE.

        Rounds run in blocks that never extend past the current best round plus ``patience``, so no tree
        is trained unnecessarily or twice.
        """
        spark = train_df.sparkSession
        model = self.estimator(min(self.trees, self.patience + 1)).fit(train_df)
        errors = list(model.evaluateEachIteration(val_df, "squared"))
        trees, weights = model.trees, model.treeWeights
        while rounds := range(
            len(errors), min(self.trees, find_best_round(errors) + self.patience)
        )[:_ROUNDS_PER_BLOCK]:
            new_trees = self._grow_on(_compute_residuals(train_df, model), rounds)
            errors += self._shrunk(spark, new_trees).evaluateEachIteration(
                _compute_residuals(val_df, model), "squared"
            )
            trees = trees + new_trees
            weights = weights + [self.rate] * len(new_trees)
            model = _build_gbt_model(spark, trees, weights)
        return model, errors

    def _fit_binned(
        self, train_df: DataFrame, val_df: DataFrame | None
    ) -> tuple[GBTRegressionModel, Booster]:
        df = train_df.withColumn("_is_fitted", lit(True))
        booster = self._booster(0)
        if val_df is not None:
            df = df.unionByName(
                val_df.withColumn("_is_fitted", lit(False)), allowMissingColumns=True
            )
        train_boosters(
            df,
            [(col("_is_fitted"), ~col("_is_fitted"))],
            [booster],
            self.max_bins,
            SEED,
        )
        return (
            self._kept(train_df.sparkSession, booster, _count_features(train_df)),
            booster,
        )

    def _booster(self, split_idx: int) -> Booster:
        tree_params = (
            self.max_depth,
            self.min_leaf_rows,
            self.row_share,
            self.feature_share,
        )
        return Booster(split_idx, self.rate, *tree_params, self.patience, self.trees)

    def _kept(
        self, spark: SparkSession, grown: Booster, n_features: int
    ) -> GBTRegressionModel:
        """Convert a trained booster to an MLlib model, truncated to its best round if early stopping applies."""
        stops_early = self.patience is not None and grown.held_out_errors
        n_trees = (
            find_best_round(grown.held_out_errors) if stops_early else len(grown.trees)
        )
        estimator = self.estimator(n_trees)
        params = {
            param.name: estimator.getOrDefault(param)
            for param in estimator.params
            if estimator.isSet(param)
        }
        return to_mllib_model(
            spark, grown.trees[:n_trees], grown.weights[:n_trees], n_features, params
        )

    def _grow_on(
        self, residuals: DataFrame, rounds: range
    ) -> list[DecisionTreeRegressionModel]:
        """Run additional rounds with one fit each, since a multi-round MLlib fit gives its first tree full weight."""
        trees, current_residuals = [], residuals.persist()
        try:
            for round_idx in rounds:
                trees += (
                    self.estimator(1, SEED + round_idx).fit(current_residuals).trees
                )
                current_residuals = _compute_residuals(
                    residuals, self._shrunk(residuals.sparkSession, trees)
                )
        finally:
            residuals.unpersist()
        return trees

    def _shrunk(
        self, spark: SparkSession, trees: Sequence[DecisionTreeRegressionModel]
    ) -> GBTRegressionModel:
        return _build_gbt_model(spark, trees, [self.rate] * len(trees))

    def estimator(self, n_trees: int, seed: int = SEED) -> GBTRegressor:
        """Build the MLlib estimator for these hyperparameters."""
        return GBTRegressor(
            labelCol="demand",
            maxIter=n_trees,
            # MLlib fits twice the residual, so halve the step size to get the intended learning rate.
            stepSize=self.rate / 2,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=(
                "all" if self.feature_share == 1 else str(self.feature_share)
            ),
            seed=seed,
        )


@dataclass(frozen=True)
class Forest:
    """Random forest without bootstrapping that samples sqrt(n_features) candidate features per split.

    Trees are trained in batches, each with its own seed, so memory use does not scale with the tree budget.
    The hyperparameters are the same for any dataset size.
    """

    max_depth: int
    min_leaf_rows: int
    trees: int = 500
    trees_per_batch: int = 4
    max_bins: int = 32

    # Using the same partitioning lets forests and boosted trees share one cached copy of the data.
    MIN_PARTITION_ROWS: ClassVar[int] = Boosting.MIN_PARTITION_ROWS

    def fit(self, train_df: DataFrame, val_df: DataFrame | None = None) -> TreeModel:
        """Train the full tree budget. ``val_df`` is ignored, and ``features`` may be a vector or an array."""
        sizes = [
            min(self.trees_per_batch, self.trees - start)
            for start in range(0, self.trees, self.trees_per_batch)
        ]
        n_rows, mean_label = train_df.agg(count("*"), avg("demand")).first()
        if n_rows <= MAX_MLLIB_FOREST_ROWS:
            if isinstance(train_df.schema["features"].dataType, ArrayType):
                train_df = train_df.withColumn(
                    "features", array_to_vector(col("features"))
                )
            batches = (
                self.estimator(size, SEED + i).fit(train_df)
                for i, size in enumerate(sizes)
            )
        else:
            batches = self._grow_as_tables(
                BinnedRows.of(train_df, n_rows, mean_label, self.max_bins, SEED), sizes
            )
        return TreeModel.of(
            train_df.sparkSession,
            zip(batches, (size / self.trees for size in sizes), strict=True),
        )

    def _grow_as_tables(
        self, rows: BinnedRows, sizes: Sequence[int]
    ) -> Iterator[TableForest]:
        rows.packs.persist()
        try:
            for batch_idx, size in enumerate(sizes):
                if batch_idx:
                    release_shuffle_files(rows.packs.sparkSession)
                first_seed = SEED + batch_idx * self.trees_per_batch
                yield rows.grow(
                    range(first_seed, first_seed + size),
                    self.max_depth,
                    self.min_leaf_rows,
                )
        finally:
            rows.packs.unpersist()

    def estimator(self, n_trees: int, seed: int = SEED) -> RandomForestRegressor:
        """Build the MLlib estimator for these hyperparameters."""
        return RandomForestRegressor(
            labelCol="demand",
            numTrees=n_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            bootstrap=False,
            cacheNodeIds=True,
            seed=seed,
        )


Learner = Boosting | Forest

# Learner presets, in tie-breaking order.
LEARNERS: dict[str, Learner] = {
    "boost_deep": Boosting(
        rate=0.03, max_depth=8, min_leaf_rows=20, feature_share=0.8, patience=100
    ),
    "boost_sampled": Boosting(
        rate=0.03, max_depth=7, min_leaf_rows=5, row_share=0.8, feature_share=0.8
    ),
    "boost_fast": Boosting(rate=0.05, max_depth=8, patience=100),
    "forest": Forest(max_depth=20, min_leaf_rows=2),
}
MODEL_NAMES = tuple(LEARNERS)

# Used by jobs that train a single learner.
MAIN_LEARNER = "boost_deep"


@dataclass(frozen=True)
class TreeBudget:
    """Maximum number of trees per fit, by learner type."""

    boosting: int
    forest: int


FULL_BUDGET = TreeBudget(boosting=2000, forest=500)


def select_learners(
    names: Sequence[str], budget: TreeBudget = FULL_BUDGET
) -> dict[str, Learner]:
    """Return the named learners in ``LEARNERS`` order, with the given tree budget."""
    if not names or not set(names) <= set(LEARNERS):
        raise ValueError(
            f"Choose one or more of {', '.join(LEARNERS)}; got {list(names)}."
        )
    return {
        name: replace(
            learner,
            trees=budget.forest if isinstance(learner, Forest) else budget.boosting,
        )
        for name, learner in LEARNERS.items()
        if name in names
    }


def main_learner(budget: TreeBudget = FULL_BUDGET) -> Boosting:
    """Return ``MAIN_LEARNER`` with the given tree budget."""
    return select_learners([MAIN_LEARNER], budget)[MAIN_LEARNER]


def uses_binned_boosting(learner: Learner, n_rows: int) -> bool:
    """Return whether the learner uses binned boosting for ``n_rows`` rows, and so needs no other copy of the data."""
    return isinstance(learner, Boosting) and n_rows > MAX_MLLIB_BOOSTING_ROWS


def boost_together(
    rows: DataFrame,
    learners: Mapping[str, Boosting],
    splits: Sequence[tuple[Column, Column | None]],
) -> dict[str, list[TreeModel]]:
    """Fit every learner on every split, as in ``Boosting.fit``. Learners with the same ``max_bins`` share scans."""
    spark = rows.sparkSession
    n_features = _count_features(rows)
    boosters = {
        name: [learner._booster(i) for i in range(len(splits))]
        for name, learner in learners.items()
    }
    for n_bins in {learner.max_bins for learner in learners.values()}:
        group = [
            booster
            for name in learners
            if learners[name].max_bins == n_bins
            for booster in boosters[name]
        ]
        train_boosters(rows, splits, group, n_bins, SEED)
        release_shuffle_files(spark)

    def build_model(name: str, booster: Booster) -> TreeModel:
        return TreeModel.of(
            spark, [(learners[name]._kept(spark, booster, n_features), 1.0)]
        )

    models = iter(
        concurrently(
            spark,
            [
                partial(build_model, name, booster)
                for name in boosters
                for booster in boosters[name]
            ],
        )
    )
    return {name: [next(models) for _ in splits] for name in boosters}


def find_best_round(errors: Sequence[float]) -> int:
    """Return the earliest round (1-based) with the lowest error."""
    return errors.index(min(errors)) + 1


def truncate_model(
    spark: SparkSession, model: GBTRegressionModel, n_trees: int
) -> GBTRegressionModel:
    """Truncate the model to its first ``n_trees`` trees."""
    if n_trees >= model.getNumTrees:
        return model
    return _build_gbt_model(spark, model.trees[:n_trees], model.treeWeights[:n_trees])


def _count_features(rows: DataFrame) -> int:
    return len(rows.select("features").first()[0])


def _compute_residuals(rows: DataFrame, model: GBTRegressionModel) -> DataFrame:
    return model.transform(rows).select(
        "features", (col("demand") - col("prediction")).alias("demand")
    )


def _build_gbt_model(
    spark: SparkSession,
    trees: Sequence[DecisionTreeRegressionModel],
    weights: Sequence[float],
) -> GBTRegressionModel:
    """Build a GBT model from weighted trees. Only MLlib's JVM class has a constructor for this."""
    gateway = spark.sparkContext._gateway
    regression = spark._jvm.org.apache.spark.ml.regression
    jvm_trees = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    jvm_weights = gateway.new_array(gateway.jvm.double, len(trees))
    for i, (tree, weight) in enumerate(zip(trees, weights, strict=True)):
        jvm_trees[i], jvm_weights[i] = tree._java_obj, float(weight)
    jvm_model = regression.GBTRegressionModel(
        f"boosted_{trees[-1].uid}", jvm_trees, jvm_weights, trees[0].numFeatures
    )
    return GBTRegressionModel(jvm_model.set(jvm_model.labelCol(), "demand"))
