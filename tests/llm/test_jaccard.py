import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closecast.llm import corpus, jaccard, shingles
from closecast.llm.components import label_components
from closecast.llm.shingles import SimilarityConfig
from tests.llm import made_up


def shingle_set(text, shingle_size):
    words = made_up.words(made_up.lower(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def all_links(rows, config):
    shingle_sets = [shingle_set(text, config.words) for _, text, _ in rows]
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= config.percent * (len(a) + len(b) - overlap)
    ]


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force(rows, config):
    components = connected_components(range(len(rows)), all_links(rows, config))
    return Counter(
        (
            doc_id,
            len(shingle_set(text, config.words)),
            min(
                (rows[member][0] for member in components[index]),
                key=made_up.doc_id_sort_key,
            ),
        )
        for index, (doc_id, text, _) in enumerate(rows)
    )


def make_near_duplicate_rows():
    """Build variants near the similarity threshold, an edit chain, and texts spanning size bands."""
    texts = [
        made_up.mutate_text(made_up.generate_text(50, 150), n, 1 + n % 4)
        for n in range(120)
    ]
    edited_text = made_up.generate_text(51, 100)
    for n in range(40):
        texts.append(edited_text := made_up.mutate_text(edited_text, n, 1))
    texts += [
        " ".join(made_up.words(made_up.generate_text(52, 300))[:n])
        for n in range(1, 300, 9)
    ]
    ids = random.Random(0).sample(range(1000, 9000), len(texts))
    return [(doc_id, text, "s") for doc_id, text in zip(ids, texts)]


def collect_components(spark, rows, *cluster_args):
    clusters_df = jaccard.cluster_near_duplicates(
        made_up.table(spark, rows), *cluster_args
    )
    return made_up.collect_row_counts(
        clusters_df, "doc_id", "n_shingles", "component_id"
    )


def test_edge_case_and_near_duplicate_clusters_match_brute_force(spark):
    rows = made_up.make_edge_case_rows() + make_near_duplicate_rows()
    config = SimilarityConfig(4, 85)
    assert collect_components(spark, rows, config) == brute_force(rows, config)


def test_small_tiles_and_shuffle_joins_produce_same_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "MAX_FREQUENT_SHINGLES", 0)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)
    rows = make_near_duplicate_rows()
    assert collect_components(spark, rows, SimilarityConfig(), 7) == brute_force(
        rows, SimilarityConfig()
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicate_rows()
    config = SimilarityConfig(3, 80)
    edges_df, members_df = jaccard.find_similar_pairs(
        made_up.table(spark, rows), config, tile_nodes=16
    )
    node_by_doc_id = dict(members_df.select("doc_id", "node").collect())
    nodes = [node_by_doc_id[doc_id] for doc_id, _, _ in rows]
    pairs = {frozenset([nodes[a], nodes[b]]) for a, b in all_links(rows, config)}
    assert Counter(map(frozenset, edges_df.collect())) == Counter(
        p for p in pairs if len(p) == 2
    )


def test_dedup_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [
        (n, " ".join(doc_words), "s")
        for n, doc_words in [(3, words), (2, words[:17]), (1, words[4:])]
    ]
    docs = made_up.table(spark, [*rows, rows[1], (7, "", "s"), (8, None, "s")])
    deduped_df = jaccard.drop_near_duplicates(docs, SimilarityConfig(1, 85))
    assert deduped_df.dtypes == docs.dtypes
    assert made_up.collect_row_counts(deduped_df, "doc_id") == Counter(
        [(1,), (2,), (7,), (8,)]
    )


@pytest.mark.parametrize("probes", [1, 200, 600])
def test_tiling_splits_single_group_and_covers_each_probe_pair_once(
    spark, monkeypatch, probes
):
    monkeypatch.setattr(jaccard, "task_count", lambda _: 16)
    rows = [(0, 5, node, node, node < probes) for node in range(600)]
    schema = "leader long, band int, node long, label long, probe boolean"
    tiles = defaultdict(lambda: defaultdict(list))
    for row in jaccard.assign_tiles(spark.createDataFrame(rows, schema)).collect():
        tiles[row.low, row.high][row.block].append(row.node)

    pair_counts = Counter()
    for (low, high), blocks in tiles.items():
        assert sum(map(len, blocks.values())) < len(rows) / 4
        pairs = (
            combinations(blocks[low], 2)
            if low == high
            else product(blocks[low], blocks[high])
        )
        pair_counts.update(tuple(sorted(pair)) for pair in pairs)
    assert pair_counts == Counter(
        pair for pair in combinations(range(600), 2) if pair[0] < probes
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_components(spark, [])


@settings(deadline=None, database=None)
@given(st.sets(st.integers(-2000, 2000)), st.sets(st.integers(-2000, 2000)))
def test_bitmap_bound_never_underestimates_overlap(left, right):
    shingle_sets = [np.array(sorted(values), np.int64) for values in (left, right)]
    bitmaps = np.stack(
        [
            np.frombuffer(shingles.build_bitmap(values, 0), np.uint64)
            for values in shingle_sets
        ]
    )
    sizes = np.array([len(left), len(right)])
    assert shingles.overlap_upper_bounds(bitmaps, sizes, 0, [1])[0] >= len(left & right)


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_labels_connected_components_of_chain_and_star_graphs(spark, links_per_task):
    edges = [(n, n + 1) for n in range(150)] + [(n, 500) for n in range(400, 500)]
    edges += [(900, 901), (901, 900)]
    labels_df = label_components(
        spark.createDataFrame(edges, "a long, b long"), None, links_per_task
    )
    nodes_by_label = defaultdict(set)
    for node, label in labels_df.collect():
        nodes_by_label[label].add(node)
    assert all(label in nodes for label, nodes in nodes_by_label.items())
    assert sorted(map(sorted, nodes_by_label.values())) == [
        [*range(151)],
        [*range(400, 501)],
        [900, 901],
    ]
