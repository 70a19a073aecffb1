"""Resolve the root of each node in a parent-child hierarchy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from reloadable.errors import LoadError
from reloadable.operators.joins import lookup_join
from reloadable.storage import written


def trace_to_roots(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for a forest given as ``node`` and ``parent``.

    A root has a null parent, and every other parent must be a node. Pointer jumping advances each
    node to its ancestor's ancestor, so chains of length n take about log2(n) iterations. Only nodes
    that have not reached their root are rewritten.
    """
    current = written(
        edges.selectExpr(
            "node",
            "coalesce(parent, node) AS ancestor",
            "IF(parent IS NULL, 0L, 1L) AS depth",
            "parent IS NULL AS rooted",
        )
    )
    resolved: list[DataFrame] = []
    prev_n_unresolved = None
    while n_unresolved := current.where("NOT rooted").count():
        if n_unresolved == prev_n_unresolved:
            raise LoadError("the parent links contain a cycle")
        prev_n_unresolved = n_unresolved
        jumps = reduce(DataFrame.union, resolved, current).selectExpr(
            "node AS ancestor", "struct(ancestor, depth, rooted) AS jump"
        )
        resolved.append(current.where("rooted"))
        current = written(
            lookup_join(
                current.where("NOT rooted"), jumps, ["ancestor"], "inner"
            ).selectExpr(
                "node", "jump.ancestor", "depth + jump.depth AS depth", "jump.rooted"
            )
        )
    return reduce(DataFrame.union, resolved, current).selectExpr(
        "node", "ancestor AS root", "depth"
    )
