"""A scaler and tree ensemble stored as flat arrays for scoring on executors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_CHUNK_VALUES = (
    1 << 15
)  # Rows times trees per chunk, sized to keep the working set in the CPU cache


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length, non-null lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


@dataclass(frozen=True)
class Ensemble:
    """Flattened trees: node i routes a row to `children[2 * i + (feature < threshold)]`. Leaves point to themselves."""

    centers: np.ndarray
    scales: np.ndarray
    base_score: float
    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    leaves: np.ndarray
    depth: int

    @classmethod
    def from_record(cls, record: pa.StructScalar) -> "Ensemble":
        """Build an ensemble from a `schemas.ENSEMBLE_SCHEMA` row. Nodes may have any order and numbering."""
        nodes = record["nodes"].values
        columns = {
            field.name: values.fill_null(0).to_numpy()
            for field, values in zip(nodes.type, nodes.flatten())
        }
        is_split = nodes.field("feature").is_valid().to_numpy(zero_copy_only=False)
        tree_offsets = columns["tree_no"].astype(np.int64) << 32
        node_ids = tree_offsets + columns["node_no"]
        order = np.argsort(node_ids)

        def get_child_indices(side: str) -> np.ndarray:
            return order[
                np.searchsorted(
                    node_ids[order],
                    np.where(is_split, tree_offsets + columns[side], node_ids),
                )
            ]

        children = np.column_stack(
            [get_child_indices("above"), get_child_indices("below")]
        )
        roots = np.flatnonzero(columns["node_no"] == 0)
        depth, frontier = 0, roots
        while is_split[frontier].any():
            depth = depth + 1
            frontier = np.unique(children[frontier])
            if depth > len(node_ids):
                raise ValueError("The model's nodes form a cycle.")
        return cls(
            centers=record["centers"].values.to_numpy(),
            scales=record["scales"].values.to_numpy(),
            base_score=record["base_score"].as_py(),
            roots=roots,
            features=columns["feature"].astype(np.intp),
            thresholds=columns["threshold"],
            children=children.ravel(),
            leaves=columns["leaf"],
            depth=depth,
        )

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Predict one price per row of unscaled inputs. All trees are traversed together, one level at a time."""
        scaled = (inputs - self.centers) / self.scales
        chunks = np.array_split(
            scaled, 1 + len(scaled) * len(self.roots) // _CHUNK_VALUES
        )
        return self.base_score + np.concatenate(
            [self._leaf_sums(chunk) for chunk in chunks]
        )

    def _leaf_sums(self, scaled: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(len(scaled))[:, None] * scaled.shape[1]
        nodes = np.tile(self.roots, (len(scaled), 1))
        for _ in range(self.depth):
            is_below = scaled.take(
                row_offsets + self.features.take(nodes)
            ) < self.thresholds.take(nodes)
            nodes = self.children.take(2 * nodes + is_below)
        return self.leaves.take(nodes).sum(axis=1)
