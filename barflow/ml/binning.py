"""Aggregate training examples into the counts and label sums needed to fit trees.

Boosted trees split only at bin edges, so examples in the same histogram cell (the same bin for every feature) always
get the same prediction. Under squared loss, their count and label sum are sufficient statistics. Four features with 32
bins produce at most 32**4 cells regardless of row count, so two passes over the data replace one pass per level of
every tree.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.common.scratch import materialize
from barflow.functions.arrays import array_to_columns
from barflow.ml.per_key import MatrixFunction, RecordFunction, apply_per_key
from barflow.ml.scaler import center_and_scale
from barflow.operators.sketches import bin_edges
from barflow.schemas import LABEL_COLUMN

CUT_ACCURACY = 1000
CUT_MARGIN = 1e-9


@dataclass(frozen=True)
class BinnedExamples:
    """Binned training data for each scope.

    `grids` holds the scaler parameters and bin edges (`cuts`). `cells` holds each histogram cell's row count
    (`weight`) and label sum (`total`).
    """

    grids: DataFrame
    cells: DataFrame
    width: int
    bins: int


def bin_examples(
    examples: DataFrame,
    num_features: int,
    bins: int = 32,
    scopes: DataFrame | None = None,
    shared_cuts: bool = False,
) -> BinnedExamples:
    """Bin training examples by scope and aggregate them into histogram cells.

    `examples` must contain `scope`, a feature vector `x` of length `num_features` and the label. If `scopes` is given,
    only those scopes are included.

    With `shared_cuts`, the last feature's quantiles are used as bin edges for all features, which is useful when the
    features are positions in a sliding window.
    """
    if not 2 <= bins <= 256:
        raise ValueError("A bin number must fit one byte.")
    examples = examples.select("scope", "x", LABEL_COLUMN)
    feature_cols = [f"x{i}" for i in range(num_features)]
    centers, scales = zip(*map(center_and_scale, feature_cols))
    cuts = (
        bin_edges(name, bins, CUT_ACCURACY)
        for name in (feature_cols[-1:] if shared_cuts else feature_cols)
    )
    agg_exprs = (
        F.array(*centers).alias("centers"),
        F.array(*scales).alias("scales"),
        F.array(*cuts).alias("cuts"),
    )
    grids = (
        examples.select("scope", *array_to_columns("x", num_features))
        .groupBy("scope")
        .agg(*agg_exprs)
    )
    grids = materialize(
        grids if scopes is None else grids.join(scopes, "scope", "left_semi")
    )
    encoder = RecordFunction(_make_cell_encoder, pa.binary())
    grid_bytes = F.size("cuts") * bins * 8
    encoded = apply_per_key(
        examples, grids, "scope", F.col("x"), encoder, "cell", grid_bytes
    )
    cells = encoded.groupBy("scope", "cell").agg(
        F.count("cell").alias("weight"), F.sum(LABEL_COLUMN).alias("total")
    )
    return BinnedExamples(
        grids, materialize(cells.filter(F.col("weight") > 0)), num_features, bins
    )


def _make_cell_encoder(grid: pa.StructScalar) -> MatrixFunction:
    """Return a function that encodes each feature vector as a binary cell key.

    The key has one byte per feature, holding its bin index: the number of bin edges at or below the value.
    """
    cuts = as_cut_matrix(grid)

    def encode_cells(features: np.ndarray) -> pa.Array:
        bin_indices = [
            np.searchsorted(edges, values, side="right")
            for edges, values in zip(cuts, features.T)
        ]
        packed = np.column_stack(bin_indices).astype(np.uint8).tobytes()
        return pa.Array.from_buffers(
            pa.binary(len(cuts)), len(features), [None, pa.py_buffer(packed)]
        )

    return encode_cells


def as_cut_matrix(grid: pa.StructScalar) -> np.ndarray:
    """Return the bin edges as a matrix with one row per feature.

    The edges are observed data values, so they are shifted down slightly to keep floating-point rounding from changing
    which bin a value falls in.
    """
    return (
        np.array(grid["cuts"].as_py())
        - CUT_MARGIN * np.array(grid["scales"].as_py())[:, None]
    )
