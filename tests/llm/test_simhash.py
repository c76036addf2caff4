"""Test SimHash fingerprints against a Python reference and vantage-point tree clusters against all-pairs comparison."""

import numpy as np
import pytest
import xxhash

from earworm.llm import queries, vantage_trees
from earworm.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    with_fingerprints,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower_ascii,
    generate_text,
    read_sample_texts,
    words_of,
)
from tests.support import create_df, rows_of


def plain_fingerprint(text):
    words = words_of(lower_ascii(text))
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_components(adjacency):
    labels = np.arange(len(adjacency))
    while (
        (
            min_labels := np.where(
                adjacency | adjacency.T, labels, labels[:, None]
            ).min(axis=1)
        )
        < labels
    ).any():
        labels = np.minimum(min_labels, labels)[min_labels]
    return labels.tolist()


def reference_clusters(fingerprints, max_distance):
    points = np.array(fingerprints, np.uint64)
    return reference_components(
        np.bitwise_count(points[:, None] ^ points) <= max_distance
    )


def test_fingerprints_match_reference_for_edge_cases_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b C",
        "a b c d",
        "a b c d É",
        "a " * 50 + "b",
        generate_text(0, 70_000),
    ]
    rows = collect_sorted_by_id(with_fingerprints(documents(spark, texts)))
    assert [row["fingerprint"] % 2**64 for row in rows] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("max_distance", "capacity"),
    [(4, 1_000_000), (4, 150), (3, 1_000_000), (0, 1_000_000)],
)
def test_components_match_brute_force_for_chains_and_dense_cluster(
    spark, max_distance, capacity
):
    rng = np.random.default_rng(0)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, rng.integers(3, 6), replace=False))
        for _ in range(2400)
    ]
    chains = np.bitwise_xor.accumulate(np.array(flip_masks, np.uint64))
    points = np.unique(np.append(chains, rng.integers(0, 1 << 20, 500, np.uint64)))
    session = spark.newSession()
    session.conf.set(vantage_trees.FINGERPRINTS_PER_SHARD.name, capacity)
    session.conf.set("spark.sql.shuffle.partitions", 12)
    fingerprints_df = create_df(
        session, zip(points.view(np.int64).tolist()), "fingerprint long"
    )
    edges = rows_of(
        vantage_trees.find_spanning_edges(fingerprints_df, len(points), max_distance)
    )
    adjacency = np.zeros((len(points), len(points)), bool)
    adjacency[
        *np.searchsorted(
            points, np.array(edges, np.int64).view(np.uint64).reshape(-1, 2).T
        )
    ] = True
    assert reference_components(adjacency) == reference_clusters(points, max_distance)


def test_trees_prune_most_pairs_of_random_fingerprints():
    points = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    leaves = (
        leaf
        for field in vantage_trees._build_bit_fields(4)
        for leaf in vantage_trees._iter_leaves(points, field)
    )
    n_comparisons = sum(len(leaf) ** 2 for leaf in leaves)
    assert n_comparisons < 0.05 * len(points) ** 2


def test_deduplicates_similar_texts_identical_rows_and_blank_texts(spark):
    long_text = generate_text(1, 3000)
    second_text = generate_text(2, 100)
    third_text = generate_text(3, 100)
    rows = [
        (7, long_text + " more"),
        (9, long_text.upper().replace("É", "é")),
        (None, long_text),
        (3, second_text),
        (3, second_text),
        (3, third_text),
    ]
    docs_df = create_df(
        spark, [*rows, (None, "alone"), (11, None), (12, " ")], DOCUMENT_SCHEMA
    )
    expected_groups = [
        (None, None),
        (None, 7),
        (3, 3),
        (3, 3),
        (3, 3),
        (7, 7),
        (9, 7),
        (11, 11),
        (12, 11),
    ]
    assert (
        rows_of(near_duplicate_groups(docs_df).drop("fingerprint")) == expected_groups
    )
    assert rows_of(drop_near_duplicates(docs_df)) == rows_of(
        [rows[0], *rows[4:], (None, "alone"), (11, None)]
    )


def test_sample_groups_match_reference(spark, sample_folder):
    fingerprints = list(map(plain_fingerprint, read_sample_texts(sample_folder)))
    rows = collect_sorted_by_id(queries.simhash_groups(spark, str(sample_folder)))
    assert [row["fingerprint"] for row in rows] == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert [row["component_id"] for row in rows] == reference_clusters(fingerprints, 4)
