"""Convert trees trained outside MLlib into MLlib models that support native scoring, saving and loading."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from slotcast.models.splitting import TreeRouter
from slotcast.sources.storage import new_scratch_path, scratch_scope, write_bytes
from slotcast.sources.tables import create_small_df

# Training does not track the sum of squared labels, so node impurities are unknown.
_NODE_DATA_SQL = """struct(
    id, prediction, double('nan') AS impurity,
    array(double(n_rows), n_rows * prediction, double('nan')) AS impurityStats, n_rows AS rawCount, gain,
    if(feature < 0, -1, child) AS leftChild, if(feature < 0, -1, child + 1) AS rightChild,
    struct(
        feature AS featureIndex, if(feature < 0, array(), array(value)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    n_features: int,
    params: Mapping,
) -> GBTRegressionModel:
    """Build a GBT model with ``params`` by writing the weighted trees in MLlib's save format and loading them."""

    def build_metadata(class_name: str, param_map: Mapping, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": f"boosted_{uuid.uuid4().hex[:12]}",
        }
        param_maps = {
            "paramMap": param_map,
            "defaultParamMap": {"impurity": "variance"},
        }
        return json.dumps(
            {**header, "timestamp": 0, "sparkVersion": version, **param_maps, **extra}
        )

    version = spark.version
    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=n_features, numTrees=len(trees)
    )
    tree_rows = [
        (i, build_metadata("DecisionTreeRegressionModel", {}), weight)
        for i, weight in enumerate(weights)
    ]
    tree_metadata_df = create_small_df(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    nodes_df = spark.createDataFrame(
        pa.concat_tables(_build_node_table(i, tree) for i, tree in enumerate(trees))
    )
    with scratch_scope(spark):
        path = new_scratch_path(spark)
        write_bytes(spark, f"{path}/metadata/part-00000", model_metadata.encode())
        tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
        nodes_df.selectExpr("treeID", _NODE_DATA_SQL).coalesce(1).write.parquet(
            f"{path}/data"
        )
        return GBTRegressionModel.load(path)


def _build_node_table(tree_id: int, nodes: np.ndarray) -> pa.Table:
    """Build a node table with positional ids, deriving each split's mean and variance reduction from its children."""
    router = TreeRouter.of(nodes["feature"], nodes["value"])
    n_rows = nodes["n_rows"].copy()
    means = router.value.copy()
    gains = np.full(len(nodes), -1.0)
    for parent in np.flatnonzero(router.feature >= 0)[::-1]:
        left = router.left[parent]
        left_frac = n_rows[left] / n_rows[parent]
        mean_diff = means[left] - means[left + 1]
        means[parent], gains[parent] = (
            means[left + 1] + left_frac * mean_diff,
            left_frac * (1 - left_frac) * mean_diff**2,
        )
    id_cols = {
        "treeID": np.full(len(nodes), tree_id, np.int32),
        "id": np.arange(len(nodes), dtype=np.int32),
    }
    split_cols = {
        "feature": router.feature,
        "value": router.value,
        "child": router.left,
    }
    return pa.table(
        {**id_cols, **split_cols, "prediction": means, "gain": gains, "n_rows": n_rows}
    )
