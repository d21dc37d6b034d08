"""Represent fitted MLlib trees as plain values that can be serialized to JSON and scored in SQL."""

from __future__ import annotations

import re
from collections.abc import Sequence

from wickline.functions.numeric import double

type Tree = float | tuple[int, float, Tree, Tree]
"""A leaf value, or ``(feature_idx, threshold, left, right)``, where values ``<= threshold`` go left."""

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def parse_trees(model) -> list[Tree]:
    """Parse an MLlib tree or forest with continuous features. Its debug string lists nodes in preorder."""
    nodes = iter(_NODE_PATTERN.findall(model.toDebugString))

    def parse_subtree(feature_idx: str, threshold: str, leaf_value: str) -> Tree:
        if leaf_value:
            return float(leaf_value)
        return (
            int(feature_idx),
            float(threshold),
            parse_subtree(*next(nodes)),
            parse_subtree(*next(nodes)),
        )

    return [parse_subtree(*root) for root in nodes]


def tree_to_sql(tree: Tree, inputs: Sequence[str]) -> str:
    """Return SQL for the tree's prediction. ``inputs`` holds one SQL expression per feature."""
    if isinstance(tree, float):
        return double(tree)
    feature_idx, threshold, left, right = tree
    return f"IF({inputs[feature_idx]} <= {double(threshold)}, {tree_to_sql(left, inputs)}, {tree_to_sql(right, inputs)})"


def tree_sum_sql(trees: Sequence[Tree], inputs: Sequence[str]) -> str:
    """Return SQL for the sum of the trees' predictions.

    Spark interprets this expression. With codegen, even a few trees would exceed the JVM method size limit.
    """
    leaves = ", ".join(["0D", *(tree_to_sql(tree, inputs) for tree in trees)])
    return f"aggregate(array({leaves}), 0D, (total, leaf) -> total + leaf)"
