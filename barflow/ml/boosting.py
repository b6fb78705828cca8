"""Gradient-boosted regression trees on binned examples, one model per scope.

The training strategy depends on the model type, never on data volume. Models with few features have a bounded number
of cells and are trained in parallel, each within a single task. Models with many features use distributed training
with MLlib's `GBTRegressor`. Both follow MLlib's update rule for squared loss: the first tree fits the label, and each
later tree adds `step` times its fit to the gradient, which is twice the residual.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow import schemas
from barflow.common.hints import repartition_by_keys
from barflow.common.scratch import materialize, new_scratch_path
from barflow.ml.binning import BinnedExamples, as_cut_matrix

MAX_TASK_CELLS = 32**4

FITTED_MODEL_SCHEMA = (
    f"scope string, {schemas.ENSEMBLE_SCHEMA}, trees int, max_depth int, step double, train_rows bigint, "
    "importances array<double>"
)


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 100
    max_depth: int = 5
    step: float = 0.1
    bins: int = 32


class _Node(NamedTuple):
    """A leaf, or a split that routes bins up to and including `last_bin` to the `below` child."""

    tree_no: int
    node_no: int
    leaf: float | None = None
    feature: int | None = None
    last_bin: int | None = None
    below: int | None = None
    above: int | None = None
    gain: float = 0.0


def fit_trees(binned: BinnedExamples, *candidates: BoostingParams) -> DataFrame:
    """Fit models with few features, returning one `FITTED_MODEL_SCHEMA` row per scope and candidate parameter set."""
    if binned.bins**binned.width > MAX_TASK_CELLS:
        raise ValueError(
            f"{binned.width} features with {binned.bins} bins can make over {MAX_TASK_CELLS} cells."
        )
    schema = to_arrow_schema(StructType.fromDDL(FITTED_MODEL_SCHEMA))

    def fit_group(
        key: tuple[pa.Scalar, ...], cells: pa.Table, grids: pa.Table
    ) -> pa.Table:
        grid = grids.to_struct_array()[0]
        settings = candidates[key[1].as_py()]
        cells = cells.sort_by("cell")
        codes = np.frombuffer(b"".join(cells["cell"].to_pylist()), np.uint8).reshape(
            cells.num_rows, -1
        )
        weights = cells["weight"].to_numpy().astype(float)
        nodes = _boost(
            np.ascontiguousarray(codes.T), weights, cells["total"].to_numpy(), settings
        )
        return pa.Table.from_pylist(
            [_build_model_row(grid, list(nodes), settings, int(weights.sum()))], schema
        )

    def group_by_model(df: DataFrame) -> GroupedData:
        exploded = df.withColumn(
            "candidate", F.explode(F.lit(list(range(len(candidates)))))
        )
        return repartition_by_keys(exploded, "scope", "candidate").groupBy(
            "scope", "candidate"
        )

    return materialize(
        group_by_model(binned.cells)
        .cogroup(group_by_model(binned.grids))
        .applyInArrow(fit_group, FITTED_MODEL_SCHEMA)
    )


def fit_trees_on_cluster(binned: BinnedExamples, settings: BoostingParams) -> DataFrame:
    """Fit one scope with any number of features. Return one `FITTED_MODEL_SCHEMA` row, or none for empty input."""
    grids = binned.grids.limit(2).select(F.struct("*").alias("grid")).toArrow()["grid"]
    if len(grids) > 1:
        raise ValueError("The whole cluster fits one scope at a time.")
    models = [_fit_with_mllib(binned, grid, settings) for grid in grids]
    table = pa.Table.from_pylist(
        models, to_arrow_schema(StructType.fromDDL(FITTED_MODEL_SCHEMA))
    )
    return materialize(
        binned.cells.sparkSession.createDataFrame(table, FITTED_MODEL_SCHEMA)
    )


def truncate_ensembles(models: DataFrame, num_trees: int) -> DataFrame:
    """Keep the first `num_trees` trees. This equals fitting only that many, as a tree never changes earlier ones."""
    is_truncated = F.col("trees") > num_trees
    return models.withColumns(
        {
            "nodes": F.filter("nodes", lambda node: node["tree_no"] < num_trees),
            "trees": F.least("trees", F.lit(num_trees)),
            "importances": F.when(~is_truncated, F.col("importances")),
        }
    )


def _boost(
    codes: np.ndarray,
    weights: np.ndarray,
    label_sums: np.ndarray,
    settings: BoostingParams,
) -> Iterator[_Node]:
    """Grow each tree level by level. `codes` has one row per feature, and node n has children 2n + 1 and 2n + 2."""
    cell_idx = np.arange(len(weights))
    num_bins = int(codes.max()) + 1
    tol = 1e-13 * np.abs(label_sums / weights).max()
    stats = np.stack([weights, label_sums])  # Example count and residual sum per cell
    for tree in range(settings.trees):
        tree_weight = 2 * settings.step if tree else 1.0
        node_idx = np.zeros(len(weights), np.intp)
        is_active = np.array([True])
        for level in range(settings.max_depth + 1):
            num_nodes = 1 << level
            means = np.bincount(node_idx, stats[1], num_nodes) / np.maximum(
                np.bincount(node_idx, weights, num_nodes), 1
            )
            gains = np.zeros(num_nodes)
            if level < settings.max_depth:
                if level == 0:
                    histograms = _histograms(
                        codes, stats, node_idx, num_nodes, num_bins
                    )
                else:
                    histograms = _child_histograms(histograms, codes, stats, node_idx)
                features, last_bins, gains = _best_splits(histograms, tol)
                node_idx = 2 * node_idx + (
                    codes[features[node_idx], cell_idx] > last_bins[node_idx]
                )
            for i in np.flatnonzero(is_active).tolist():
                n = num_nodes - 1 + i
                if gains[i] > 0:
                    yield _Node(
                        tree,
                        n,
                        None,
                        features[i],
                        last_bins[i],
                        2 * n + 1,
                        2 * n + 2,
                        gains[i],
                    )
                else:
                    yield _Node(tree, n, tree_weight * means[i])
            is_active = np.repeat(gains > 0, 2)
        stats[1] -= tree_weight * means[node_idx] * weights


def _histograms(
    codes: np.ndarray,
    stats: np.ndarray,
    node_idx: np.ndarray,
    num_nodes: int,
    num_bins: int,
) -> np.ndarray:
    """Compute histograms indexed by statistic, node within the level, feature and bin."""
    sums = np.empty((2, len(codes), num_nodes * num_bins))
    offsets = node_idx * num_bins
    for feature, feature_codes in enumerate(codes):
        flat_idx = offsets + feature_codes
        sums[:, feature] = [
            np.bincount(flat_idx, stat, num_nodes * num_bins) for stat in stats
        ]
    return sums.reshape(2, -1, num_nodes, num_bins).swapaxes(1, 2)


def _child_histograms(
    parents: np.ndarray, codes: np.ndarray, stats: np.ndarray, node_idx: np.ndarray
) -> np.ndarray:
    """Compute the histogram of each node's smaller child and derive its sibling's by subtracting from the parent."""
    _, num_nodes, num_features, num_bins = parents.shape
    nodes = np.arange(num_nodes)
    smaller = (
        np.bincount(node_idx, minlength=2 * num_nodes).reshape(-1, 2).argmin(axis=1)
    )
    cell_idx = np.flatnonzero(node_idx & 1 == smaller[node_idx >> 1])
    sums = _histograms(
        codes.take(cell_idx, axis=1),
        stats.take(cell_idx, axis=1),
        node_idx[cell_idx] >> 1,
        num_nodes,
        num_bins,
    )
    children = np.empty((2, 2 * num_nodes, num_features, num_bins))
    children[:, 2 * nodes + smaller] = sums
    children[:, 2 * nodes + 1 - smaller] = (parents - sums) * (parents[0] > sums[0])
    return children


def _best_splits(
    histograms: np.ndarray, tol: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature, last left bin and gain of the split that minimizes squared error at each node of a level."""
    _, num_nodes, _, num_bins = histograms.shape
    left_count, left_sum = histograms.cumsum(axis=3)
    count = left_count[..., -1:]
    right_count = left_count[..., -1:] - left_count
    delta = left_sum / np.maximum(left_count, 1) - (
        left_sum[..., -1:] - left_sum
    ) / np.maximum(right_count, 1)
    gains = (
        left_count
        * right_count
        / np.maximum(count, 1)
        * delta**2
        * (np.abs(delta) > tol)
    ).reshape(num_nodes, -1)
    features, last_bins = np.divmod(gains.argmax(axis=1), num_bins)
    best_gains = gains.max(axis=1)
    return features, np.where(best_gains > 0, last_bins, num_bins), best_gains


def _fit_with_mllib(
    binned: BinnedExamples, grid: pa.StructScalar, settings: BoostingParams
) -> dict:
    spark = binned.cells.sparkSession
    cells = binned.cells.withColumn("mean", F.col("total") / F.col("weight"))
    # MLlib stops splitting below a fixed variance, so scale labels to unit variance regardless of price level.
    train_rows, label_stddev = cells.agg(F.sum("weight"), F.stddev_pop("mean")).first()
    label_scale = label_stddev or 1.0
    codes = (
        F.conv(F.hex(F.substring("cell", i + 1, 1)), 16, 10).cast("double")
        for i in range(binned.width)
    )
    examples = cells.select(
        array_to_vector(F.array(*codes)).alias("features"),
        (F.col("mean") / label_scale).alias("label"),
        "weight",
    )
    model_path = new_scratch_path(spark, "trees")
    model = GBTRegressor(
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.step,
        maxBins=binned.bins,
        weightCol="weight",
        seed=0,
    ).fit(examples)
    model.save(model_path)
    tree_weights = model.treeWeights

    def convert_node(tree: int, node_data: Row) -> _Node:
        if node_data.leftChild < 0:
            return _Node(
                tree,
                node_data.id,
                node_data.prediction * tree_weights[tree] * label_scale,
            )
        feature, (threshold,), _ = node_data.split
        # MLlib reports gain per unit of weight and, after the first tree, computes it on twice the residual.
        gain = node_data.gain * node_data.impurityStats[0] / (4 if tree else 1)
        return _Node(
            tree,
            node_data.id,
            None,
            feature,
            int(threshold),
            node_data.leftChild,
            node_data.rightChild,
            gain,
        )

    saved_nodes = (
        spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData").collect()
    )
    return _build_model_row(
        grid, [convert_node(*row) for row in saved_nodes], settings, train_rows
    )


def _build_model_row(
    grid: pa.StructScalar, nodes: list[_Node], settings: BoostingParams, train_rows: int
) -> dict:
    """Build a `FITTED_MODEL_SCHEMA` row, converting bin indices to thresholds on the scaled features."""
    centers = np.array(grid["centers"].as_py())
    scales = np.array(grid["scales"].as_py())
    thresholds = (as_cut_matrix(grid) - centers[:, None]) / scales[:, None]
    gains, node_records = np.zeros(len(centers)), []
    for node in nodes:
        node_records.append(node._asdict())
        if node.leaf is None:
            node_records[-1]["threshold"] = thresholds[node.feature, node.last_bin]
            gains[node.feature] += node.gain
    return {
        "scope": grid["scope"].as_py(),
        "centers": centers,
        "scales": scales,
        "base_score": 0.0,
        "nodes": node_records,
        **asdict(settings),
        "train_rows": train_rows,
        "importances": gains / (gains.sum() or 1.0),
    }
