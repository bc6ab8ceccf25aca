from collections import Counter

import numpy as np
import pytest

from strongroom.llm import embeddings
from strongroom.llm.crowds import NO_CLUSTER, DenseClusters
from strongroom.llm.quantiser import Quantiser, learn_rotation
from tests.llm.support import reference_connected_components


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_similar_vectors(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def table(spark, data, element_type="float"):
    data = spark.createDataFrame(
        data, f"vec_id bigint, embedding array<{element_type}>"
    )
    return data.selectExpr("*", "1 AS node", "2 AS digest", "3 AS n_links")


def reference_groups(vectors):
    normalized = normalize_vectors(vectors.astype(float))
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(normalized))
    ]


def test_learned_rotation_is_orthogonal_and_reduces_quantisation_error():
    centred = np.random.default_rng(0).standard_normal((1000, 64)) * np.linspace(
        0.2, 1, 64
    )
    initial, learned = (
        learn_rotation(centred, seed=1, iterations=iterations) for iterations in (0, 20)
    )
    assert np.allclose(learned.T @ learned, np.eye(64))
    assert np.abs(centred @ learned).sum() > 1.02 * np.abs(centred @ initial).sum()


@pytest.mark.parametrize(
    "dimensions, offset", [(8, 0), (64, 0), (64, 0.5), (64, 1.5), (200, 0)]
)
def test_held_out_pairs_at_the_threshold_are_retrieved(dimensions, offset):
    rng = np.random.default_rng(dimensions)
    sample, held_out = np.split(
        normalize_vectors(rng.standard_normal((3000, dimensions)) + offset), [2000]
    )
    quantiser = Quantiser.fit(sample, buckets=4096, threshold=0.95, recall=0.998)
    (keys, sketches), (other_keys, other_sketches) = map(
        quantiser.encode, (held_out, make_similar_vectors(held_out, 0.95, rng))
    )
    hamming_distances = np.bitwise_count(
        (sketches ^ other_sketches).view(np.uint64)
    ).sum(axis=1)
    assert (
        (keys == other_keys).any(axis=1) & (hamming_distances <= quantiser.radius)
    ).mean() >= 0.97
    if offset <= 0.5:
        assert (
            np.abs(
                np.unpackbits(sketches.view(np.uint8), axis=1).mean(axis=0) - 0.5
            ).max()
            < 0.12
        )


def test_link_counts_and_components_match_brute_force(spark, many_tasks):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.standard_normal((600, 64)))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(make_similar_vectors(chain[-1], 0.97, rng))
    cluster = make_similar_vectors(base[[1] * 120], 0.99, rng)
    duplicates = base[[2] * 200 + [1] * 3]
    near_threshold = make_similar_vectors(
        base[100:200], 0.97, rng
    ), make_similar_vectors(base[200:300], 0.9499, rng)
    vectors = np.vstack(
        [base, *chain, cluster, duplicates, *near_threshold, base[3:4] * 1e20]
    ).astype(np.float32)
    df = table(spark, list(enumerate(vectors.tolist())))
    actual = (
        embeddings.find_near_duplicates(df, sample_rows=500, part_rows=40)
        .orderBy("vec_id")
        .collect()
    )
    assert actual == reference_groups(vectors)


def test_dense_clusters_preserve_links_to_other_clusters_and_outliers(
    spark, many_tasks
):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.standard_normal((300, 64)))
    centres = np.vstack([base[:2], make_similar_vectors(base[:1], 0.975, rng)])
    clusters = make_similar_vectors(np.repeat(centres, 150, axis=0), 0.998, rng)
    outliers = [
        make_similar_vectors(base[[1] * 20], cosine, rng)
        for cosine in (0.9875, 0.9873, 0.97, 0.9)
    ]
    vectors = np.vstack([base, clusters, clusters[::7], *outliers]).astype(np.float32)
    df = table(spark, list(enumerate(vectors.tolist())))
    actual = (
        embeddings.find_near_duplicates(df, recall=1 - 1e-9, part_rows=40)
        .orderBy("vec_id")
        .collect()
    )
    assert actual == reference_groups(vectors)


def test_all_pairs_in_dense_cluster_meet_similarity_threshold():
    rng = np.random.default_rng(2)
    angles = np.concatenate(
        [rng.normal(0, 0.1, 500), rng.normal(2, 0.2, 500), rng.uniform(0, 6, 50)]
    )
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    labels = DenseClusters.find(vectors[::2], threshold=0.95, min_members=20).numbers(
        vectors
    )
    assert {NO_CLUSTER, 0, 1} <= set(labels)
    for label in set(labels) - {NO_CLUSTER}:
        assert (vectors[labels == label] @ vectors[labels == label].T).min() >= 0.95


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    original_tiles = embeddings._tiles
    row_counts = []

    def tiles_spy(*args):
        row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(embeddings, "_tiles", tiles_spy)
    cluster = make_similar_vectors(normalize_vectors(np.ones((3000, 16))), 0.9999, rng)
    result_df = embeddings.find_near_duplicates(
        table(spark, list(enumerate(cluster.tolist()))), part_rows=16
    )
    assert result_df.select("n_links", "component_id").distinct().collect() == [
        (2999, 0)
    ]
    assert row_counts[0] < len(cluster)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e-200, 0.0]),
        (20, [1e200, -0.0]),
        (None, [3.0, 0.0]),
        (21, [1.0, 0.0, 0.0]),
    ]
    rows += [(22, [2.0, 0.0, 0.0]), (None, [-1.0, 0.0])]
    actual = embeddings.find_near_duplicates(table(spark, rows, "double")).collect()
    expected_linked = [(20, 2, 20, True)] * 2 + [
        (None, 2, 20, False),
        (21, 1, 21, True),
        (22, 1, 21, False),
    ]
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), None]
    ]
    assert Counter(map(tuple, actual)) == Counter(expected_linked + expected_singletons)


def test_empty_input_returns_empty_result(spark):
    assert embeddings.find_near_duplicates(table(spark, [])).isEmpty()
