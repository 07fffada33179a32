"""Exact Jaccard similarity self-join on word shingles, tiled by size band.

1. Documents with identical shingle sets are collapsed into one *node*.
2. With shingles in a global order, rare ones first, two similar sets must share a shingle in their
   prefixes (prefix filtering). Nodes in the same size band that share a prefix shingle form a
   *group*, keyed by its *leader*: the node with that shingle at the earliest position. Groups with
   the same leader are merged.
3. Groups are split into *tiles* of bounded size. Within a tile, bitmap popcounts give an upper
   bound on each overlap, and sorted shingles are loaded and intersected only for nodes that still
   belong to a candidate pair.

Near duplicates can make a group as large as a third of the corpus, so clustering runs in two
passes. The first compares every member with its leader. The second compares only the members left
outside the leader's component against all other members. No edge that could merge two clusters is
missed, and a group of near duplicates is processed in linear time.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecast.llm import batches, corpus, shingles
from closecast.llm.components import label_components, relabel
from closecast.llm.corpus import DOC_KEY, DOC_KEY_FIELDS
from closecast.llm.shingles import SimilarityConfig
from closecast.operators.partitioning import (
    salted_join,
    repartition_by_cores,
    task_count,
)
from closecast.sources.folders import Folder, create_scratch_folder, staging_folder

# The most frequent shingles sort last. The list is capped because it is broadcast. Any ordering
# yields the same edges; this one keeps boilerplate from forming large groups.
MAX_FREQUENT_SHINGLES = 1 << 20
FREQUENCY_SAMPLE_BYTES = 8 << 20

# Approximate number of nodes on each side of a tile, reduced when their shingle sets are large.
TILE_NODES = 1024
TILE_SHINGLES = 1 << 20

# A group is spread over as many tasks as possible while each still gets this many of its members.
MIN_NODES_PER_PARTITION = 32

_GROUP_KEY = ["leader", "band"]
_TILE_KEY = [*_GROUP_KEY, "low", "high"]
_TILE_FIELDS = (
    "leader long, band int, low long, high long, block long, node long, label long, size long, "
    "bitmap binary"
)
_SIGNATURE_FIELDS = (
    f"{DOC_KEY_FIELDS}, doc_id long, digest binary, size long, "
    "bands array<struct<band: int, bitmap: binary>>, rare array<long>, frequent array<long>"
)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Cluster near duplicates, returning ``DOC_KEY``, ``doc_id``, ``n_shingles``, ``component_id``,
    ``component_size`` and ``kept`` for each input row.

    Each cluster is a connected component of the similarity graph. Its id is its smallest
    ``doc_id``, or null if all are null, and exactly one document with that id is marked ``kept``.
    ASCII case and whitespace are ignored. A text without words has no shingles and matches nothing.
    """
    with staging_folder(docs.sparkSession) as staging, corpus.small_arrow_batches(
        docs.sparkSession
    ):
        join = _SimilarityJoin(docs, similarity, tile_nodes, staging)
        members = join.members.withColumn("label", F.col("node"))
        leaders = members.select(*_GROUP_KEY, "leader", "leader").distinct()
        is_leader = F.col("node") == F.col("leader")
        leader_edges = join.links(members.union(leaders).withColumn("probe", is_leader))

        labels = label_components(leader_edges, staging)
        labelled = relabel(members.withColumn("home", F.col("leader")), "home", labels)
        labelled = relabel(labelled, "label", labels)
        remaining_edges = join.links(
            labelled.withColumn("probe", F.col("label") != F.col("home"))
        )

        rows = relabel(join.rows.withColumnRenamed("node", "label"), "label", labels)
        rows = corpus.store(
            relabel(rows, "label", label_components(remaining_edges, staging)), staging
        )
        candidate = F.struct(*DOC_KEY, "doc_id")
        clusters = rows.groupBy("label").agg(
            F.min(candidate).alias("first"), F.count("*").alias("component_size")
        )
        return corpus.store(
            _salted_join(rows, clusters, ["label"], "doc_rank").select(
                *DOC_KEY,
                "doc_id",
                "n_shingles",
                F.col("first.doc_id").alias("component_id"),
                "component_size",
                (candidate == F.col("first")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row from each cluster found by :func:`cluster_near_duplicates`."""
    return corpus.filter_by_keys(
        docs, cluster_near_duplicates(docs, similarity).filter("kept")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_nodes: int = TILE_NODES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar node pairs ``(a, b)``, and each row's ``doc_id``, ``n_shingles``, ``node``.

    Rows with the same node have identical shingle sets and match each other. The output is
    quadratic in the size of a near-duplicate group, so prefer clusters when they are sufficient.
    """
    join = _SimilarityJoin(
        docs, similarity, tile_nodes, create_scratch_folder(docs.sparkSession)
    )
    all_members = join.members.union(
        join.members.select(*_GROUP_KEY, "leader").distinct()
    )
    edges = join.links(
        all_members.withColumns({"label": F.col("node"), "probe": F.lit(True)}), True
    )
    return edges.distinct(), join.rows.drop(*DOC_KEY)


class _SimilarityJoin:
    """Materialized stages of a similarity join: ``rows`` mapped to nodes, and group ``members``."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        tile_nodes: int,
        steps: Folder,
    ):
        self.similarity = similarity
        self.tile_nodes = tile_nodes
        self.steps = steps
        self.texts = docs.select(
            *corpus.key_columns(), corpus.doc_id(), corpus.text_bytes()
        )
        frequent_bc = docs.sparkSession.sparkContext.broadcast(
            self._frequent_shingles()
        )

        def build_signatures(
            partition: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _compute_signatures(batch, similarity, *frequent_bc.value)
                for batch in batches.iter_slices(partition)
            )

        signatures = corpus.store(
            self.texts.mapInArrow(build_signatures, _SIGNATURE_FIELDS), steps
        )
        frequent_bc.unpersist()
        representatives = signatures.groupBy("digest").agg(
            F.min(F.struct(*DOC_KEY)).alias("first")
        )
        node_id = F.monotonically_increasing_id().alias("node")
        self.nodes = corpus.store(
            representatives.select("digest", "first.*", node_id), steps
        )
        rows = signatures.select(
            "digest", *DOC_KEY, "doc_id", F.col("size").alias("n_shingles")
        )
        self.rows = _salted_join(
            rows, self.nodes.drop(*DOC_KEY), ["digest"], "doc_rank"
        ).drop("digest")
        self.signatures = signatures.join(self.nodes.drop("digest"), DOC_KEY)
        self.members = corpus.store(self._members(), steps)

    def links(self, members: DataFrame, exhaustive: bool = False) -> DataFrame:
        """Compare each ``probe`` with all members of its group that have a different ``label``.

        Return edges as label pairs ``(a, b)``: all of them if ``exhaustive``, otherwise enough to
        produce the same connected components.
        """
        similarity = self.similarity

        def filter_candidates(
            partition: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in _rebatch_by_tile(partition):
                is_candidate = np.zeros(rows.num_rows, bool)
                for i, candidates in _candidate_pairs(rows, similarity):
                    is_candidate[i] = is_candidate[candidates] = True
                yield from rows.filter(is_candidate).to_batches()

        def verify(partition: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _verify_candidates(rows, similarity, exhaustive)
                for rows in _rebatch_by_tile(partition)
            )

        banded = self.signatures.select("node", "size", F.inline("bands"))
        bitmaps = banded.dropDuplicates(["node", "band"])
        assignments = assign_tiles(corpus.store(members, self.steps), self.tile_nodes)
        tiles = assignments.join(bitmaps, ["node", "band"])
        tiles = tiles.select(*_TILE_KEY, "block", "node", "label", "size", "bitmap")
        candidate_rows = corpus.store(
            _partition_by_tile(tiles).mapInArrow(filter_candidates, _TILE_FIELDS),
            self.steps,
        )
        with_shingles = candidate_rows.join(
            self._sets(candidate_rows.select("node").distinct()), "node"
        )
        return _partition_by_tile(with_shingles).mapInArrow(verify, "a long, b long")

    def _frequent_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shingles that repeat within a corpus chunk, and their log2 counts."""
        similarity = self.similarity

        def count_repeats(
            partition: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in batches.coalesce_batches(partition, FREQUENCY_SAMPLE_BYTES):
                hashes = np.concatenate(list(similarity.sets(chunk)))
                hashes.sort()
                repeated, counts = np.unique(
                    hashes[1:][hashes[1:] == hashes[:-1]], return_counts=True
                )
                yield pa.record_batch({"shingle": repeated, "repeats": counts})

        counts = self.texts.select("body").mapInArrow(
            count_repeats, "shingle long, repeats long"
        )
        level = F.log2(F.sum("repeats") + 1).cast("byte").alias("level")
        levels = corpus.store(counts.groupBy("shingle").agg(level), self.steps)
        level_counts = dict(levels.groupBy("level").count().collect())
        while sum(level_counts.values()) > MAX_FREQUENT_SHINGLES:
            del level_counts[min(level_counts)]
        frequent = (
            levels.filter(F.col("level").isin(list(level_counts)))
            .toArrow()
            .sort_by("shingle")
        )
        return frequent["shingle"].to_numpy(), frequent["level"].to_numpy()

    def _members(self) -> DataFrame:
        """Return ``(leader, band, node)`` for every group member other than the leader."""

        def build_postings(prefix_col: str, offset) -> DataFrame:
            banded = self.signatures.withColumn("band", F.explode("bands.band"))
            exploded = banded.withColumn("skipped", offset).select(
                "node",
                "band",
                "skipped",
                F.posexplode(prefix_col).alias("place", "shingle"),
            )
            return exploded.withColumn("place", F.col("place") + F.col("skipped")).drop(
                "skipped"
            )

        shingle_window = Window.partitionBy("shingle", "band").orderBy("place", "node")
        leader = F.first("node").over(
            shingle_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        rare = build_postings("rare", F.lit(0)).withColumn("leader", leader)

        # A frequent shingle can appear in any fraction of the prefixes, so avoid shuffling all of
        # its postings to one partition.
        frequent = corpus.store(build_postings("frequent", F.size("rare")), self.steps)
        leaders = frequent.groupBy("shingle", "band").agg(
            F.min(F.struct("place", "node"))["node"].alias("leader")
        )
        postings = rare.unionByName(
            _salted_join(frequent, leaders, ["shingle", "band"], "node")
        )
        return (
            postings.filter(F.col("node") != F.col("leader"))
            .select(*_GROUP_KEY, "node")
            .distinct()
        )

    def _sets(self, nodes: DataFrame) -> DataFrame:
        """Compute the nodes' sorted shingle sets on demand, as they are larger than the text."""
        similarity = self.similarity

        def compute_shingles(
            partition: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches.iter_slices(partition):
                shingle_sets = [
                    shingle_set.tobytes() for shingle_set in similarity.sets(batch)
                ]
                yield pa.record_batch(
                    {"node": batch["node"], "shingles": pa.array(shingle_sets)}
                )

        node_keys = corpus.store(
            self.nodes.join(nodes, "node").drop("digest"), self.steps
        )
        texts = self.texts.join(corpus.broadcast_if_small(node_keys), DOC_KEY).select(
            "node", "body"
        )
        return texts.dropDuplicates(["node"]).mapInArrow(
            compute_shingles, "node long, shingles binary"
        )


def assign_tiles(members: DataFrame, tile_nodes: int = TILE_NODES) -> DataFrame:
    """Replicate materialized members ``(leader, band, node, label, probe)`` to tiles ``(low, high)``.

    A group's probes and non-probes are hashed into separate blocks, and a tile pairs a probe
    ``block`` with any block. Groups with no probes or only one label get no tiles.

    Smaller blocks increase replication, so they are used only when tasks would otherwise be idle.
    A probe block holds at most one task's share of all probes. Non-probes are split into blocks as
    small as their group's probe blocks, until there is one per task.
    """
    num_tasks = task_count(members.sparkSession)
    probes_per_task = max(
        members.filter("probe").count() // num_tasks, MIN_NODES_PER_PARTITION
    )
    max_block_size = F.least(
        F.lit(tile_nodes), F.ceil(TILE_SHINGLES / F.pow(2, "band"))
    )
    is_probe = F.col("probe")
    num_probes = F.col("probes")
    num_others = F.col("others")
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")

    groups = members.groupBy(*_GROUP_KEY).agg(
        F.count_if(is_probe).alias("probes"),
        F.count_if(~is_probe).alias("others"),
        (F.min("label") < F.max("label")).alias("mixed"),
    )
    max_splits = F.floor(
        num_others
        / F.greatest(num_probes / probe_blocks, F.lit(MIN_NODES_PER_PARTITION))
    )
    parallelism = F.least(max_splits, F.lit(num_tasks))
    active_groups = (
        groups.filter(F.col("mixed") & (num_probes > 0))
        .withColumn(
            "probe_blocks",
            F.ceil(num_probes / F.least(max_block_size, F.lit(probes_per_task))),
        )
        .withColumn(
            "other_blocks", F.greatest(F.ceil(num_others / max_block_size), parallelism)
        )
    )

    node_hash = F.xxhash64("node")
    block = F.when(is_probe, F.pmod(node_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(node_hash, other_blocks)
    )
    partner_blocks = probe_blocks + F.when(is_probe, other_blocks).otherwise(0)
    return (
        _salted_join(members, active_groups, _GROUP_KEY, "node")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), partner_blocks - 1)))
        .filter((F.col("block") != F.col("partner")) | (num_probes > 1))
        .withColumn("low", F.least("block", "partner"))
        .withColumn("high", F.greatest("block", "partner"))
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], row_key: str
) -> DataFrame:
    """Join a lookup table with unique keys. It is cheap to replicate, so salt hot keys finely."""
    return salted_join(
        df, lookup_df, on, row_key, users_per_salt=MIN_NODES_PER_PARTITION
    )


def _compute_signatures(
    batch: pa.RecordBatch,
    similarity: SimilarityConfig,
    frequent: np.ndarray,
    levels: np.ndarray,
) -> pa.RecordBatch:
    """Compute each shingle set's digest, size, per-band bitmaps, and rare and frequent prefix parts."""
    digests = []
    sizes = []
    bands = []
    rare_prefixes = []
    frequent_prefixes = []
    keys = np.column_stack([batch[name].to_numpy() for name in DOC_KEY])
    for key, shingle_set in zip(keys, similarity.sets(batch)):
        size = len(shingle_set)
        shingle_levels = batches.lookup_sorted(frequent, levels, shingle_set, 0)
        prefix_length = size - similarity.least_overlap(size) + 1
        prefix = shingle_set[np.argsort(shingle_levels, kind="stable")[:prefix_length]]
        rare_count = np.count_nonzero(shingle_levels == 0)
        # Empty sets match nothing, so each gets its own node.
        digests.append(
            xxhash.xxh3_128_digest(shingle_set.tobytes())
            if size
            else b"-" + key.tobytes()
        )
        sizes.append(size)
        bands.append(
            [
                (k, shingles.build_bitmap(shingle_set, k))
                for k in similarity.bands(size)
                if size
            ]
        )
        rare_prefixes.append(prefix[:rare_count])
        frequent_prefixes.append(prefix[rare_count:])
    band_type = pa.struct({"band": pa.int32(), "bitmap": pa.binary()})
    return pa.record_batch(
        {
            **{name: batch[name] for name in (*DOC_KEY, "doc_id")},
            "digest": pa.array(digests, pa.binary()),
            "size": pa.array(sizes, pa.int64()),
            "bands": pa.array(bands, pa.list_(band_type)),
            "rare": pa.array(rare_prefixes, pa.list_(pa.int64())),
            "frequent": pa.array(frequent_prefixes, pa.list_(pa.int64())),
        }
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return repartition_by_cores(df, *_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "block"
    )


def _tile_bounds(rows: pa.Table) -> np.ndarray:
    return batches.run_bounds(*(rows[name].to_numpy() for name in _TILE_KEY))


def _rebatch_by_tile(partition: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile is split across them."""
    buffered = []
    for batch in filter(len, partition):
        rows = pa.Table.from_batches([*buffered, batch])
        last_tile_start = _tile_bounds(rows)[-2]
        if last_tile_start:
            yield rows.slice(0, last_tile_start)
        buffered = rows.slice(last_tile_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _candidate_pairs(
    rows: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices, each with the later rows in its tile that pass the bitmap filter."""
    data, bounds = batches.flatten_binary(rows["bitmap"])
    sizes, labels, blocks, low, high = (
        rows[name].to_numpy() for name in ("size", "label", "block", "low", "high")
    )
    for start, stop in pairwise(_tile_bounds(rows)):
        bitmaps = (
            data[bounds[start] : bounds[stop]].view(np.uint64).reshape(stop - start, -1)
        )
        tile_sizes = sizes[start:stop]
        tile_labels = labels[start:stop]
        low_block_size = np.count_nonzero(blocks[start:stop] == low[start])
        for i in range(low_block_size):
            offset = i + 1 if low[start] == high[start] else low_block_size
            max_overlaps = shingles.overlap_upper_bounds(
                bitmaps, tile_sizes, i, slice(offset, None)
            )
            may_match = similarity.reached(
                max_overlaps, tile_sizes[offset:] + tile_sizes[i]
            )
            candidates = np.flatnonzero(
                may_match & (tile_labels[offset:] != tile_labels[i])
            )
            if len(candidates):
                yield start + i, start + offset + candidates


def _verify_candidates(
    rows: pa.Table, similarity: SimilarityConfig, exhaustive: bool
) -> pa.RecordBatch:
    data, bounds = batches.flatten_binary(rows["shingles"])
    shingle_sets = np.split(data.view(np.int64), bounds[1:-1] // 8)
    labels = rows["label"].to_pylist()
    parents = {}
    edges = []

    def find_root(label: int) -> int:
        while (parent := parents.get(label, label)) != label:
            parents[label] = label = parents.get(parent, parent)
        return label

    for i, candidates in _candidate_pairs(rows, similarity):
        for j in candidates.tolist():
            left = find_root(labels[i])
            right = find_root(labels[j])
            if (exhaustive or left != right) and similarity.linked(
                shingle_sets[i], shingle_sets[j]
            ):
                parents[right] = left
                edges.append(sorted([labels[i], labels[j]]))
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"a": a, "b": b})
