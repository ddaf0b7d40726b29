"""Fitted tree ensembles of any size, represented as weighted sums of blocks (MLlib models or ``TableForest``).

Only blocks within a node budget stay in memory. The rest are spilled to shared storage and loaded at
scoring time, in passes that each broadcast a bounded number of nodes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Model
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from slotcast.models.forests import TableForest, weighted_prediction
from slotcast.sources.storage import (
    IterativeScratchTable,
    read_json,
    new_scratch_path,
    write_json,
)
from slotcast.sources.tables import create_small_df

MAX_HELD_NODES = 500_000
MAX_BROADCAST_NODES = 2_500_000
MAX_BLOCKS_PER_PASS = 32

# This many ``TableForest`` nodes use no more memory than one MLlib node, so they count as one in a broadcast.
_TABLE_NODES_PER_NODE = 10

_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (GBTRegressionModel, RandomForestRegressionModel, TableForest)
}


@dataclass(frozen=True)
class Block:
    """A group of trees and its weight in the ensemble. ``source`` is the model or the path it is saved at."""

    source: Model | TableForest | str
    kind: str
    weight: float
    n_nodes: int

    @property
    def broadcast_nodes(self) -> float:
        """Effective node count charged against ``MAX_BROADCAST_NODES``."""
        return (
            self.n_nodes / _TABLE_NODES_PER_NODE
            if self.kind == TableForest.__name__
            else self.n_nodes
        )

    def model(self) -> Model | TableForest:
        """Return the model, loading it from storage if needed."""
        return (
            _MODEL_CLASSES[self.kind].load(self.source)
            if isinstance(self.source, str)
            else self.source
        )

    def stored(self, spark: SparkSession) -> Block:
        """Return the block with a path as its source, saving the model to scratch storage if needed."""
        if isinstance(self.source, str):
            return self
        path = new_scratch_path(spark)
        self.source.save(path)
        return replace(self, source=path)


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble that predicts the weighted sum of its blocks' predictions."""

    blocks: Sequence[Block]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        weighted_models: Iterable[tuple[Model | TableForest, float]],
    ) -> TreeModel:
        """Build an ensemble from models as they are fitted, spilling those beyond ``MAX_HELD_NODES`` to storage."""
        blocks, n_nodes = [], 0
        for model, weight in weighted_models:
            if isinstance(model, TableForest):
                block = Block(
                    model.path, TableForest.__name__, weight, model.nodes(spark).count()
                )
            else:
                block = Block(model, type(model).__name__, weight, model.totalNumNodes)
            n_nodes += block.n_nodes
            blocks.append(block if n_nodes <= MAX_HELD_NODES else block.stored(spark))
        return cls(blocks)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from ``features``."""
        return add_predictions(df, {"prediction": [(self, lit(1.0))]})

    def top_features(
        self, spark: SparkSession, features: Sequence[str], k: int = 25
    ) -> DataFrame:
        """Return the top ``k`` features by split count in the node tables, breaking ties by name."""
        nodes_df = spark.read.parquet(
            *(f"{block.stored(spark).source}/data" for block in self.blocks)
        )
        split_counts = dict(
            nodes_df.groupBy("nodeData.split.featureIndex").count().collect()
        )
        ranked = sorted(
            (-split_counts.get(i, 0), name) for i, name in enumerate(features)
        )[:k]
        rows = [
            (rank, name, -neg_count) for rank, (neg_count, name) in enumerate(ranked, 1)
        ]
        return create_small_df(
            spark, rows, "rank_no int, feature string, importance bigint"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save each block in its model's native format, along with a ``blocks.json`` manifest."""
        for i, block in enumerate(self.blocks):
            block.model().save(f"{folder}/block_{i}")
        manifest = [
            {"kind": block.kind, "weight": block.weight, "n_nodes": block.n_nodes}
            for block in self.blocks
        ]
        write_json(spark, f"{folder}/blocks.json", {"blocks": manifest})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeModel:
        """Load a model written by ``save``. Blocks beyond ``MAX_HELD_NODES`` are loaded lazily."""
        blocks, n_nodes = [], 0
        for i, metadata in enumerate(
            read_json(spark, f"{folder}/blocks.json")["blocks"]
        ):
            block = Block(f"{folder}/block_{i}", **metadata)
            n_nodes += block.n_nodes
            blocks.append(
                replace(block, source=block.model())
                if n_nodes <= MAX_HELD_NODES
                else block
            )
        return cls(blocks)


def add_predictions(
    df: DataFrame, sums: Mapping[str, Sequence[tuple[TreeModel, Column]]]
) -> DataFrame:
    """Add one column per key in ``sums``: the weighted sum of its models' predictions, with per-row weights.

    A model is not evaluated on rows where its weight is 0. Running sums are materialized between passes.
    """
    sum_cols = {name: f"_sum_{i}" for i, name in enumerate(sums)}
    df = df.withColumns(dict.fromkeys(sum_cols.values(), lit(0.0)))
    scratch_table, pending = IterativeScratchTable(), []
    for name, terms in sums.items():
        for block, row_weight in (
            (block, row_weight) for model, row_weight in terms for block in model.blocks
        ):
            n_nodes = block.broadcast_nodes + sum(
                other.broadcast_nodes for _, other, _ in pending
            )
            if pending and (
                n_nodes > MAX_BROADCAST_NODES or len(pending) == MAX_BLOCKS_PER_PASS
            ):
                df, pending = (
                    scratch_table.store(_add_block_predictions(df, pending)),
                    [],
                )
            pending.append((sum_cols[name], block, row_weight))
    return _add_block_predictions(df, pending).withColumnsRenamed(
        {column: name for name, column in sum_cols.items()}
    )


def _add_block_predictions(
    df: DataFrame, terms: Sequence[tuple[str, Block, Column]]
) -> DataFrame:
    """Add each block's weighted prediction to its running-sum column."""
    forests_by_column = defaultdict(list)
    for column, block, row_weight in terms:
        model = block.model()
        if isinstance(model, TableForest):
            forests_by_column[column].append((model, row_weight * block.weight))
        else:
            # The prediction is referenced once, inside a conditional, so Spark skips it on rows with zero weight.
            term = when(row_weight == 0, 0.0).otherwise(
                col("prediction") * row_weight * block.weight
            )
            df = (
                model.transform(df)
                .withColumn(column, col(column) + term)
                .drop("prediction")
            )
    for column, weighted_forests in forests_by_column.items():
        df = df.withColumn(
            column, col(column) + weighted_prediction(df.sparkSession, weighted_forests)
        )
    return df
