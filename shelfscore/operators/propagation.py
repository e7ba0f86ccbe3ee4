"""Imputation of missing values by propagation along graph edges."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, lit, octet_length

from shelfscore.operators.joins import find_hot_keys, fits_broadcast, salted_join
from shelfscore.session import checkpointed

# Union and checkpoint the results after this many small steps to keep query plans short.
_STEPS_BETWEEN_MERGES = 8


def propagate_means(known_values: DataFrame, edges: DataFrame) -> DataFrame:
    """Impute each missing node value as the mean of the nearest linked nodes that have a value.

    ``known_values`` has a string ``node`` and its ``value``. ``edges`` links a ``node`` without a
    value to a ``target``; duplicate edges act as weights. At each step, every unresolved node that
    links to nodes with values is assigned the mean over those edges and is not updated again. Runs
    until no new nodes are reached, and returns ``node``, ``value`` and ``step`` per imputed node.

    The traversal is breadth-first: an unresolved node can only link to values from the previous
    step, so each step joins just that frontier to the pending edges. Later frontiers are small and
    are broadcast, which avoids shuffling and rewriting the edges at every step.
    """
    hot_keys = find_hot_keys(edges, "target")
    results = [known_values.withColumn("step", lit(0)).limit(0)]
    batch, batch_rows, batch_bytes = [], 0, 0
    frontier = known_values
    can_broadcast = False
    pending_edges = edges

    for step in count(1):
        targets = frontier.withColumnRenamed("node", "target")
        if can_broadcast:
            joined = pending_edges.join(broadcast(targets), "target")
        else:
            joined = salted_join(
                pending_edges,
                targets,
                "target",
                "inner",
                hot=hot_keys,
                spread_by="node",
            )
        frontier = checkpointed(joined.groupBy("node").agg(avg("value").alias("value")))
        frontier_rows, key_bytes = frontier.agg(
            F.count("*"), F.sum(octet_length("node"))
        ).first()
        if frontier_rows == 0:
            return _union_all(results + batch)

        batch.append(frontier.withColumn("step", lit(step)))
        batch_rows = batch_rows + frontier_rows
        batch_bytes = batch_bytes + key_bytes
        can_broadcast = fits_broadcast(batch_rows, batch_bytes)
        resolved = _union_all(batch)
        pending_edges = edges.join(
            broadcast(resolved) if can_broadcast else resolved, "node", "left_anti"
        )
        # Always checkpoint after the first step: it resolves most edges, regardless of its size.
        if step == 1 or not can_broadcast or len(batch) == _STEPS_BETWEEN_MERGES:
            edges = pending_edges = checkpointed(pending_edges)
            results.append(resolved if len(batch) == 1 else checkpointed(resolved))
            batch, batch_rows, batch_bytes = [], 0, 0


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
