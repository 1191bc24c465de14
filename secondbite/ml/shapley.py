"""Exact Shapley values for a symmetric tree, precomputed per leaf.

Uses the path-dependent TreeSHAP definition from Lundberg, Erion and Lee, "Consistent Individualized
Feature Attribution for Tree Ensembles" (2018): a split on a known feature takes the customer's
branch, and any other split averages its branches by training weight. In a symmetric tree, the leaf
determines the outcome of every split, so values are computed once per leaf and tasks only look
them up.
"""

from functools import cache
from math import comb

import numpy as np

from secondbite.ml.kernels import TreeArrays


def expected_value(tree: TreeArrays) -> float:
    """Return the tree's expected output when no feature is known."""
    return float(np.average(tree.values, weights=tree.weights))


def shapley_table(tree: TreeArrays) -> dict[int, np.ndarray]:
    """Map each feature position the tree splits on to its per-leaf Shapley values."""
    players, player_by_level = np.unique(tree.positions, return_inverse=True)
    coalitions = np.arange(2 ** len(players))
    known_level_masks = np.zeros_like(coalitions)
    for level, player in enumerate(player_by_level):
        known_level_masks |= (coalitions >> player & 1) << level
    shapley_values = (
        _coalition_weights(len(players)) @ _coalition_values(tree)[known_level_masks]
    )
    return dict(zip(players.tolist(), shapley_values))


def _coalition_values(tree: TreeArrays) -> np.ndarray:
    """Return the expected output by set of known levels (rows, as bit masks) and leaf (columns)."""
    leaves = np.arange(len(tree.values))
    values = tree.values[np.newaxis, :]
    for level in reversed(range(len(tree.positions))):
        num_branches = 2 ** (level + 1)
        siblings = leaves ^ (1 << level)
        branch_weights = tree.weights.reshape(-1, num_branches).sum(axis=0)[
            leaves % num_branches
        ]
        weighted = values * (
            branch_weights / (branch_weights + branch_weights[siblings])
        )
        averaged = weighted + weighted[:, siblings]
        values = np.stack([averaged, values], axis=1).reshape(-1, len(leaves))
    return values


@cache
def _coalition_weights(players: int) -> np.ndarray:
    """Return the signed Shapley weights by player (rows) and coalition (columns)."""
    weights = np.empty((players, 2**players))
    for player, coalition in np.ndindex(weights.shape):
        is_member = coalition >> player & 1
        num_other_members = coalition.bit_count() - is_member
        probability = 1 / (players * comb(players - 1, num_other_members))
        weights[player, coalition] = probability if is_member else -probability
    return weights
