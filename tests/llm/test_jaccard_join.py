"""Tests for near-duplicate clustering against a brute-force all-pairs reference."""

import random

import pytest

from rotorwake.llm import jaccard_join
from rotorwake.llm.components import connected_components
from rotorwake.llm.jaccard_join import (
    JaccardConfig,
    choose_banding,
    find_similar_pairs,
    cluster_near_duplicates,
)
from rotorwake.llm.queries import near_duplicate_classes
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import (
    make_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    generate_text,
    read_texts_by_id,
)


def make_near_duplicates(seed, count):
    """Yield variants of one text with up to five words replaced, so similarities fall on both sides of the threshold."""
    rng = random.Random(seed)
    words = generate_text(seed, 150).split()
    for _ in range(count):
        replaced_indices = rng.sample(range(len(words)), rng.randint(0, 5))
        yield " ".join(
            f"x{rng.random()}" if i in replaced_indices else word
            for i, word in enumerate(words)
        )


def test_chooses_longest_bands_that_meet_target_recall():
    assert choose_banding(JaccardConfig()) == (24, 5)
    assert choose_banding(JaccardConfig(recall=0.9)) == (13, 8)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(JaccardConfig(threshold=0.1, max_hashes=8))


def test_handles_edge_case_rows_and_cluster_spanning_many_blocks(spark):
    short_texts = [
        "Two words",
        "two\nWORDS ",
        "two other words",
        "",
        "la " * 9,
        "la " * 50,
    ]
    rows = make_edge_case_rows(
        *make_near_duplicates(1, 90),
        *make_near_duplicates(2, 4),
        *short_texts,
        generate_text(99, 39_000),
    )
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), JaccardConfig(block_texts=8)
    )
    assert_same_rows(
        clusters_df.drop("copy_of"),
        brute_force.compute_similarity_classes(dict(drop_null_ids(rows))),
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    original_tiles, tile_dfs = jaccard_join._tiles, []

    def capture_tiles(*args):
        tile_dfs.append(original_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_tiles", capture_tiles)
    words = generate_text(5, 150).split()
    near_duplicates = [
        " ".join([*words[: n % 150], f"x{n}", *words[n % 150 + 1 :]])
        for n in range(400)
    ]
    borderline_texts = [
        f"{' '.join(words)} {generate_text(6, length)}" for length in (22, 30)
    ]
    texts = dict(enumerate([*borderline_texts, *near_duplicates, *near_duplicates[:7]]))
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), JaccardConfig(block_texts=16)
    )
    assert_same_rows(
        clusters_df.drop("copy_of"), brute_force.compute_similarity_classes(texts)
    )
    assert tile_dfs[0].count() < 2 * len(texts)


def test_pairs_exclude_exact_duplicates_and_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(14)]
    texts = {
        doc_id: " ".join(words[:length])
        for doc_id, length in {1: 14, 2: 12, 3: 11, 4: 14}.items()
    }
    assert_same_rows(
        find_similar_pairs(make_documents_df(spark, texts)),
        [(1, 2, 0.8), (2, 3, 0.875)],
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, 300),
    ]
    components_df = connected_components(
        make_df(spark, [{"a": a, "b": b} for a, b in edges], "a BIGINT, b BIGINT")
    )
    assert_same_rows(
        components_df,
        [
            *((node, 0) for node in range(1, 20)),
            *((node, 100) for node in [*range(101, 150), 200]),
        ],
    )


def test_sample_data_matches_reference(spark, sample_data):
    expected = brute_force.compute_similarity_classes(read_texts_by_id(sample_data))
    assert_same_rows(near_duplicate_classes(spark, sample_data), expected)
