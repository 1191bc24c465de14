"""A return classifier: a bias plus a sum of symmetric decision trees, on the log-odds scale."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from secondbite.functions.months import Month
from secondbite.ml.kernels import TreeArrays


class Split(NamedTuple):
    """The split condition for one tree level: ``feature > border``."""

    feature: str
    border: float


class Tree(NamedTuple):
    """A tree with one split per level. Bit i of a row's leaf index is the result of split i."""

    round_no: int
    splits: Sequence[Split]
    leaf_values: Sequence[float]
    leaf_weights: Sequence[float]


@dataclass(frozen=True)
class Model:
    """A boosted ensemble of symmetric trees.

    ``month`` is the end of the training window, ``features`` defines the input order, and ``trees``
    is ordered by boosting round.
    """

    month: Month
    bias: float
    features: Sequence[str]
    trees: Sequence[Tree]

    def until_round(self, round_no: int) -> Model:
        """Return the model truncated after boosting round ``round_no``."""
        return replace(
            self, trees=[tree for tree in self.trees if tree.round_no <= round_no]
        )

    def borders(self, feature: str) -> list[float]:
        """Return the distinct split thresholds for ``feature`` in ascending order."""
        splits = (split for tree in self.trees for split in tree.splits)
        return sorted({split.border for split in splits if split.feature == feature})

    def bind(self, feature_names: Sequence[str]) -> list[TreeArrays]:
        """Convert the trees to arrays, resolving each feature to its index in ``feature_names``."""
        positions = {name: position for position, name in enumerate(feature_names)}
        return [
            TreeArrays(
                tree.round_no,
                np.array(
                    [positions[split.feature] for split in tree.splits], dtype=np.intp
                ),
                np.array([split.border for split in tree.splits], dtype=float),
                np.array(tree.leaf_values, dtype=float),
                np.array(tree.leaf_weights, dtype=float),
            )
            for tree in self.trees
        ]
