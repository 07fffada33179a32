"""Connected components by iterative graph contraction.

Each task merges the nodes connected by its own edges, and the edges are then relabeled with the
remaining nodes. Edges are hash-partitioned on both endpoints, so high-degree nodes cause no skew.
Even a long chain shrinks by a constant factor per iteration. The final iteration is the one whose
remaining edges fit within the limit for a single task.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm import batches, corpus
from closecast.numerics.components import connected_components
from closecast.operators.partitioning import task_count
from closecast.sources.folders import Folder

LINKS_PER_TASK = 500_000

# The first iteration uses as many tasks as possible while giving each at least this many edges.
# Smaller partitions do not justify an extra iteration.
MIN_LINKS_PER_PARTITION = 10_000


def label_components(
    edges_df: DataFrame,
    folder: Folder | None = None,
    edges_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Return a component ``label`` for each ``node`` in the edges ``(a, b)``. The label is one
    representative node of the component. Edges are undirected and may contain duplicates.
    """
    labels_df = None
    edges_df = corpus.store(_deduplicate_edges(edges_df), folder)
    for iteration in count():
        num_edges = edges_df.count()
        num_tasks = max(-(-num_edges // edges_per_task), 1)
        if labels_df is None:
            num_tasks = max(
                num_tasks,
                min(
                    num_edges // MIN_LINKS_PER_PARTITION,
                    task_count(edges_df.sparkSession),
                ),
            )
        mapping_df = corpus.store(_merge(edges_df, num_tasks, iteration), folder)
        if labels_df is not None:
            labels_df = corpus.store(relabel(labels_df, "label", mapping_df), folder)
        else:
            labels_df = mapping_df
        if num_tasks == 1:
            return labels_df
        edges_df = corpus.store(
            _deduplicate_edges(
                relabel(relabel(edges_df, "a", mapping_df), "b", mapping_df)
            ),
            folder,
        )


def relabel(df: DataFrame, col_name: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in a column with its label from the materialized ``labels_df``, if any."""
    lookup_df = labels_df.select(
        F.col("node").alias(col_name), F.col("label").alias("new_label")
    )
    joined_df = df.join(corpus.broadcast_if_small(lookup_df), col_name, "left")
    return joined_df.withColumn(col_name, F.coalesce("new_label", col_name)).select(
        df.columns
    )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges_df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _merge(edges_df: DataFrame, num_tasks: int, iteration: int) -> DataFrame:
    """Label each node with the lowest-hash node that any task connects it to.

    The hash is reseeded on every iteration.
    """

    def label_partition(edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        hashes = batches.mix64(
            batches.mix64(endpoints.view(np.uint64)) + np.uint64(iteration)
        ).view(np.int64)
        unique_hashes, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = connected_components(len(unique_hashes), *inverse.reshape(2, -1))
        return pa.table(
            {
                "node": endpoints[first_indices],
                "label": endpoints[first_indices][roots],
                "draw": unique_hashes[roots],
            }
        )

    partitioned_df = edges_df.withColumn(
        "share", F.pmod(F.xxhash64("a", "b", F.lit(iteration)), F.lit(num_tasks))
    )
    candidates_df = partitioned_df.groupBy("share").applyInArrow(
        label_partition, "node long, label long, draw long"
    )
    if num_tasks == 1:
        return candidates_df.drop("draw")
    return candidates_df.groupBy("node").agg(F.min_by("label", "draw").alias("label"))
