import random
import string
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from strongroom.llm import simhash
from strongroom.llm.components import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_preserved,
    documents,
    reference_connected_components,
    generate_text,
    split_words,
)

ALL_BITS = (1 << 64) - 1
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint_by_hand(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_strings = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(bit_strings)))
            for column in zip(*bit_strings)
        ),
        2,
    )


def find_close_pairs(fingerprints, max_distance=2):
    pairs = combinations(fingerprints.items(), 2)
    return [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def test_groups_match_all_pairs_reference(spark):
    words = generate_text(1, 400).split()
    revisions = []
    for step in range(120):
        words[step * 3] = f"edit{step}"
        revisions.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        *revisions,
        "a b c d",
        "A\tb  C\nd",
        generate_text(2, 30_000),
        *(generate_text(seed, 30) for seed in range(40)),
    ]
    fingerprints = dict(enumerate(map(fingerprint_by_hand, texts)))
    component_ids = reference_connected_components(
        fingerprints, find_close_pairs(fingerprints)
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_ids[doc_id]]).bit_count() > 2
        for doc_id in component_ids
    )

    actual = simhash.near_duplicates(documents(spark, list(enumerate(texts)))).collect()
    assert {
        row.doc_id: (row.fingerprint & ALL_BITS, row.component_id) for row in actual
    } == {
        doc_id: (fingerprints[doc_id], component_ids[doc_id])
        for doc_id in component_ids
    }


@pytest.mark.parametrize("max_distance, bucket_size", [(2, 4), (3, 32)])
def test_splits_oversized_buckets_without_losing_pairs(
    spark, max_distance, bucket_size
):
    rng = random.Random(max_distance)
    bits = [1, 2, 4, 8, 16, 32, 1 << 20, 1 << 45, 1 << 62, -1 << 63]
    nodes = {sum(bit for bit in bits if rng.random() < 0.5) for _ in range(200)}
    df = spark.createDataFrame([(node,) for node in nodes], "node bigint")
    buckets = [
        row.nodes
        for row in simhash._build_candidate_buckets(
            df, max_distance, 2, bucket_size
        ).collect()
    ]
    assert max(map(len, buckets)) <= bucket_size
    candidate_pairs = {
        frozenset(pair) for bucket in buckets for pair in combinations(bucket, 2)
    }
    assert candidate_pairs >= set(
        map(frozenset, find_close_pairs({node: node for node in nodes}, max_distance))
    )


def test_hamming_distance_counts_sign_bit_once(spark):
    buckets_df = spark.createDataFrame(
        [([0, (-1 << 63) + 1],), ([6, -7],)], "nodes array<bigint>"
    )
    assert simhash._find_verified_links(buckets_df, 2).collect() == [
        ((-1 << 63) + 1, 0)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_deduplication_keeps_one_row_per_group(
    spark, many_tasks, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("strongroom.llm.corpus._BROADCAST_BYTES", broadcast_bytes)
    copied_text, same_id_text, null_id_text, unique_text = (
        generate_text(seed, 40) for seed in range(4)
    )
    rows = [(doc_id, copied_text) for doc_id in range(10, 300)] + [
        (None, copied_text),
        (1, same_id_text),
        (1, same_id_text),
        (1, same_id_text + " "),
    ]
    rows += [
        (None, null_id_text),
        (None, null_id_text),
        (1, unique_text),
        (2, None),
        (3, ""),
        (4, " "),
    ]
    df = documents(spark, rows)
    deduplicated = assert_input_preserved(simhash.drop_near_duplicates(df), df)
    actual = Counter(
        (row.doc_id, row.text and row.text.strip()) for row in deduplicated
    )
    assert actual == Counter(
        [
            (10, copied_text),
            (1, same_id_text),
            (None, null_id_text),
            (1, unique_text),
            (2, None),
        ]
    )


def test_empty_input_returns_empty_output(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_across_multiple_tasks(spark):
    rng = random.Random(0)
    chain_links = [(node, node + 1) for node in range(-300, 300)]
    star_links = [(1000, 1001 + leaf) for leaf in range(500)]
    links = (
        chain_links
        + star_links
        + [tuple(rng.sample(range(2000, 2900), 2)) for _ in range(400)]
    )
    df = spark.createDataFrame(links, "node bigint, other bigint")
    labels = dict(connected_components(df, links_per_task=200).collect())
    expected = reference_connected_components(
        {node for link in links for node in link}, links
    )
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == len(set(expected.values()))
