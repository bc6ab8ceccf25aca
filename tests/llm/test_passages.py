import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm import chaining, flanks, hashing, passages
from strongroom.llm.batches import RaggedArray, lengths_to_offsets
from strongroom.session import checkpoint_folder, measured
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_preserved,
    documents,
    generate_text,
    split_words,
)


def reference_repeated_words(texts, length=50):
    """Map each document ID to the word positions in any ``length``-word n-gram shared with a lower ID."""
    first_doc_ids, repeated = {}, defaultdict(set)
    for doc_id, words in sorted(
        (doc_id, split_words(text)) for doc_id, text in texts.items()
    ):
        for start in range(len(words) - length + 1):
            if (
                first_doc_ids.setdefault(
                    " ".join(words[start : start + length]), doc_id
                )
                < doc_id
            ):
                repeated[doc_id].update(range(start, start + length))
    return repeated


def assert_complete_and_correct(matches, texts):
    covered = defaultdict(set)
    for row in matches:
        covered[row.doc_id].update(range(row.start, row.end))
        target = split_words(texts[row.doc_id])[row.start : row.end]
        source = split_words(texts[row.source_doc_id])[
            row.source_start : row.source_end
        ]
        assert (
            row.source_doc_id < row.doc_id and len(target) == row.end - row.start >= 50
        )
        assert row.edits <= 0.2 * max(len(target), len(source)) + 1e-9
        assert (
            target == source
            or len(target) > 500
            or chaining.edit_distance(target, source) <= row.edits
        )
    assert all(
        positions <= covered[doc_id]
        for doc_id, positions in reference_repeated_words(texts).items()
    )
    return covered


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(0, 30), st.integers(0, 30), min_size=1))
def test_first_chain_score_matches_exhaustive_search(positions):
    anchors = sorted(positions.items())
    reward = 60
    best_scores = {}
    for x, y in anchors:
        best_scores[x, y] = reward + max(
            [
                0,
                *(
                    score - (x - a) - (y - b)
                    for (a, b), score in best_scores.items()
                    if b < y
                ),
            ]
        )
    chains = list(chaining.chains(anchors, max_gap=30))
    assert reward * len(chains[0]) - sum(chains[0][-1]) + sum(chains[0][0]) == max(
        best_scores.values()
    )
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    assert all(
        a < x and b < y for chain in chains for (a, b), (x, y) in zip(chain, chain[1:])
    )


def test_chain_splits_when_max_gap_is_exceeded():
    assert sorted(chaining.chains([(0, 0), (5, 5), (50, 50), (55, 56)], 40)) == [
        [(0, 0), (5, 5)],
        [(50, 50), (55, 56)],
    ]


def test_edit_distance():
    assert [
        chaining.edit_distance(*pair)
        for pair in (("kitten", "sitting"), ("", "ab"), ("ab", "ba"))
    ] == [3, 2, 2]


def test_finds_exact_and_edited_passages_without_false_positives(spark, many_tasks):
    passage = generate_text("passage", 120).split()
    fragmented = generate_text("split", 50).split()
    short = generate_text("short", 49)
    edited = [
        f"edit{position}" if position % 17 == 8 else word
        for position, word in enumerate(passage)
    ]
    edited = [*edited[:50], "put", "in", *edited[50:85], *edited[86:]]
    bodies = {
        20: passage,
        21: edited,
        22: passage[60:] + [generate_text(1, 70)] + passage[:60],
        23: passage[10:60],
        24: passage[::-1],
        25: [short],
        26: [short],
        27: [generate_text("within", 60)] * 2,
        # Every seed of this passage first appears in a fragment below the minimum passage length.
        **{30: fragmented[:30], 31: fragmented[20:], 32: fragmented, 33: fragmented},
        **{
            40: ["ha"] * 300,
            41: ["ha"] * 5000,
            42: [generate_text("period", 17)] * 9,
            43: [generate_text("period", 17)] * 30,
        },
        **{50: [generate_text("long", 30_000)], 51: [generate_text("long", 30_000)]},
        **{doc_id: [generate_text("common", 55)] for doc_id in range(100, 250)},
    }
    texts = {
        doc_id: " ".join(
            [generate_text(-doc_id, 30), *body, generate_text(doc_id + 0.5, 30)]
        )
        for doc_id, body in bodies.items()
    }
    texts |= enumerate(EDGE_CASE_TEXTS)
    matches = passages.find_passages(documents(spark, list(texts.items()))).collect()

    covered = assert_complete_and_correct(matches, texts)
    assert covered == {**reference_repeated_words(texts), 21: set(range(30, 151))}
    assert [(row.source_doc_id, row.edits) for row in matches if row.doc_id == 21] == [
        (20, 10)
    ]
    assert sum(row.doc_id == 41 for row in matches) <= 100


def test_finds_all_passages_with_evenly_spaced_edits(spark):
    texts, expected = {}, {}
    for i, (length, step) in enumerate(product(range(50, 101), range(5, 11))):
        # The passages and their edits are synthetic.
        passage = generate_text(f"planted {i}", length).split()
        edit_positions = range(step - 1, length - 3, step)
        edited = [
            f"edit{i}" if position in edit_positions else word
            for position, word in enumerate(passage)
        ]
        for doc_id, body in ((2 * i, passage), (2 * i + 1, edited)):
            texts[doc_id] = " ".join(
                [
                    generate_text(f"before {doc_id}", 20),
                    *body,
                    generate_text(f"after {doc_id}", 20),
                ]
            )
        expected[2 * i + 1] = set(range(20, 20 + length))
    matches = passages.find_passages(documents(spark, list(texts.items()))).collect()
    assert assert_complete_and_correct(matches, texts) == expected


@pytest.mark.parametrize("copies", [1, 600])
def test_edited_copy_matches_source_despite_earlier_fragments(
    spark, many_tasks, copies
):
    # The passage and its edit are synthetic.
    passage = generate_text("whole", 60).split()
    edited = [*passage[:30], "changed", *passage[31:]]
    bodies = [*[passage[:45], passage[15:]] * copies, passage, edited]
    texts = {
        doc_id: " ".join(
            [generate_text(-doc_id, 30), *body, generate_text(doc_id + 0.5, 30)]
        )
        for doc_id, body in enumerate(bodies, 1)
    }
    matches = passages.find_passages(documents(spark, list(texts.items()))).collect()
    assert [row[:7] for row in matches] == [
        (len(texts), 30, 90, len(texts) - 1, 30, 90, 1)
    ]


def test_edited_copy_matches_later_occurrence_in_source(spark):
    # The passage and its edit are synthetic.
    passage = generate_text("whole", 60).split()
    source = [
        *passage[:45],
        generate_text(1, 100),
        *passage[15:],
        generate_text(2, 100),
        *passage,
    ]
    texts = {
        1: " ".join(source),
        2: " ".join([*passage[:30], "changed", *passage[31:]]),
    }
    texts[1] += " " + " ".join(
        [generate_text(3, 100), *passage[:45], generate_text(4, 100), *passage[15:]]
    )
    matches = passages.find_passages(documents(spark, list(texts.items()))).collect()
    assert [row[:7] for row in matches] == [(2, 0, 60, 1, 290, 350, 1)]


def test_finds_all_exact_repeats_with_small_vocabulary(spark):
    rng = random.Random(0)
    base_words = rng.choices("abcd", k=2500)
    starts = iter(rng.choices(range(2500), k=400))
    texts = {
        doc_id: " ".join(
            word
            for _ in range(5)
            for word in base_words[next(starts) :][: rng.randint(10, 75)]
        )
        for doc_id in range(80)
    }
    matches = passages.find_passages(documents(spark, list(texts.items()))).collect()
    assert len(assert_complete_and_correct(matches, texts)) > 20


def test_keeps_duplicate_passage_only_in_first_document(spark):
    shared = generate_text("shared", 60)
    same_id_passage = generate_text("own", 60)
    unchanged = [
        (1, f"first {shared}"),
        (7, None),
        (8, ""),
        (9, f"{same_id_passage} x"),
        (9, f"{same_id_passage} y"),
        (2, "same id"),
    ]
    changed = {
        (2, f"é before\n{shared}  after é"): "é before\nafter é",
        (3, f"{shared} tail"): "tail",
        (4, f"head\n{shared}\n"): "head",
        (
            5,
            f"a {shared} {generate_text(5, 50)} {shared} b",
        ): f"a {generate_text(5, 50)} b",
        (None, f"nameless {shared}"): "nameless",
    }
    df = documents(spark, [*unchanged, *changed, *changed, (6, f" {shared} ")])
    deduplicated = assert_input_preserved(passages.remove_passages(df), df)
    shortened = [
        (doc_id, expected_text) for (doc_id, _), expected_text in changed.items()
    ]
    assert Counter(row[:2] for row in deduplicated) == Counter(
        unchanged + shortened * 2
    )


def test_prunes_spurious_pairs_and_cleans_up_intermediate_checkpoints(
    spark, monkeypatch
):
    # Synthetic texts: any two of the first forty share exactly one phrase.
    texts = {
        doc_id: " ".join(
            generate_text(str(sorted((doc_id, other_id))), 4) for other_id in range(40)
        )
        for doc_id in range(40)
    }
    passage = generate_text("whole", 60).split()
    bodies = (
        passage[:45],
        passage[15:],
        passage,
        [*passage[:30], "changed", *passage[31:]],
    )
    texts |= enumerate(map(" ".join, bodies), 100)
    original_realigned = passages._realigned
    pair_counts = []

    def spy_realigned(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_realigned(pairs_df, *args)

    monkeypatch.setattr(passages, "_realigned", spy_realigned)
    monkeypatch.setattr(passages, "_MIN_TURN_BYTES", 1, raising=False)
    checkpoint_dir = Path(checkpoint_folder(spark).removeprefix("file:"))
    existing_dirs = set(checkpoint_dir.iterdir())
    matches = passages.find_passages(documents(spark, list(texts.items()))).collect()
    assert [row[:7] for row in matches] == [(103, 0, 60, 102, 0, 60, 1)]
    assert sum(pair_counts) < 10
    assert len(set(checkpoint_dir.iterdir()) - existing_dirs) == 1


@pytest.fixture
def paired(monkeypatch):
    """Record the number of candidate span pairs a search generates before filtering."""
    original_promising = passages._promising
    pair_counts = []

    def spy_promising(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_promising(pairs_df, *args)

    monkeypatch.setattr(passages, "_promising", spy_promising)
    return pair_counts


def test_near_duplicates_with_earlier_fragments_avoid_all_pairs_comparison(
    spark, paired
):
    # The passage and its edits are synthetic.
    passage = generate_text("whole", 60).split()
    copy_ids = range(10, 410)
    texts = {
        doc_id: " ".join([*passage[:30], f"edit{doc_id}", *passage[31:]])
        for doc_id in copy_ids
    }
    texts |= {1: " ".join(passage[:45]), 2: " ".join(passage[15:])}
    matches = passages.find_passages(documents(spark, list(texts.items()))).collect()
    assert assert_complete_and_correct(matches, texts) == {
        doc_id: set(range(60)) for doc_id in copy_ids[1:]
    }
    assert sum(paired) < 40 * len(copy_ids)


def test_boilerplate_and_repeated_words_produce_few_candidates(
    spark, paired, monkeypatch
):
    # Synthetic texts: each has eight boilerplate phrases and no two share more than one. Two more have runs of one word.
    def build_segment(doc_id, index):
        unique_words = (f"own-{doc_id}-{index}-{position}" for position in range(8))
        return " ".join(
            [
                generate_text(
                    f"stock {index} {(doc_id + index * (doc_id // 17)) % 17}", 4
                ),
                *unique_words,
            ]
        )

    texts = {
        doc_id: " ".join(build_segment(doc_id, index) for index in range(8))
        for doc_id in range(17 * 17)
    }
    texts |= {
        doc_id: " ".join(
            "ha " * 30 + generate_text(f"pause {doc_id} {i}", 45) for i in range(40)
        )
        for doc_id in (300, 301)
    }
    original_aligned = passages._aligned
    chain_counts = []

    def spy_aligned(chains_df, *args):
        chain_counts.append(chains_df.filter("source < doc").count())
        return original_aligned(chains_df, *args)

    monkeypatch.setattr(passages, "_aligned", spy_aligned)
    assert passages.find_passages(documents(spark, list(texts.items()))).isEmpty()
    assert sum(chain_counts) < 500
    assert sum(paired) == 0


@pytest.mark.parametrize(
    "head, tail, source_end, edits",
    # A run of one repeated word matches at every shift, so the chain ends two words off the optimal alignment.
    [
        (generate_text(1, 13), generate_text(2, 9), 51, 8),
        ("ha " * 22, "ha " * 22, 71, 10),
    ],
    ids=["lines", "stutters"],
)
def test_texts_with_shared_boilerplate_match_only_their_source(
    spark, paired, head, tail, source_end, edits
):
    # Synthetic texts. The last is an edited copy whose only shared seeds are in the boilerplate lines.
    bodies = {
        doc_id: [f"own-{doc_id}-{position}" for position in range(29)]
        for doc_id in range(200)
    }
    bodies[200] = [
        word if position % 4 else f"edit{position}"
        for position, word in enumerate(bodies[150])
    ]
    texts = {doc_id: " ".join([head, *body, tail]) for doc_id, body in bodies.items()}
    matches = passages.find_passages(documents(spark, list(texts.items()))).collect()
    length = len(texts[200].split())
    assert [row[:7] for row in matches] == [(200, 0, length, 150, 0, source_end, edits)]
    assert sum(paired) < 10


def test_batched_and_per_row_seeds_produce_same_chains(spark, monkeypatch):
    rng = random.Random(4)
    base_words = generate_text("stock", 400).split()
    texts = [
        (doc_id, " ".join(base_words[rng.randrange(300) :][: rng.randint(5, 90)]))
        for doc_id in range(-20, 20)
    ]
    hashed_corpus = passages._HashedCorpus(
        measured(passages._hash_words(documents(spark, texts))), 1
    )

    def collect_chains():
        return Counter(
            map(
                str,
                passages._build_initial_chains(
                    hashed_corpus, passages.SearchConfig(), measured
                ).collect(),
            )
        )

    batched_chains = collect_chains()
    monkeypatch.setattr(passages, "_SWELLS_IN_ALL", 1)
    assert len(batched_chains) > len(texts) and collect_chains() == batched_chains


def test_spans_sharing_long_chain_share_join_key():
    rng = np.random.default_rng(2)
    config = passages.SearchConfig()
    for _ in range(500):
        steps = rng.integers(1, rng.choice([8, 20, 38]), 40)
        steps = steps[
            : max(7, np.searchsorted(steps[1:].cumsum(), config.min_span) + 2)
        ]
        shared_hashes = rng.integers(1 << 62, size=len(steps))
        rarest_index = rng.integers(len(steps))
        join_keys = []
        for max_insertions in rng.permutation([0, 3]):
            positions = (
                50
                + (steps + rng.integers(max_insertions + 1, size=len(steps))).cumsum()
            )
            hashes = rng.integers(1 << 62, size=positions[-1] + 50)
            hashes[positions] = shared_hashes
            seeds = np.union1d(
                positions,
                np.flatnonzero(rng.random(len(hashes)) < rng.choice([0, 0.05, 1])),
            )
            join_keys.append(
                passages._build_join_keys(
                    hashes, positions[[rarest_index]], seeds, 5, config
                )
            )
        (_, probe_keys), (index_keys, _) = join_keys
        assert len(np.intersect1d(probe_keys, index_keys))


def test_flank_filter_keeps_every_extendable_side(spark):
    rng, rows = random.Random(3), []
    for vocab_size in [2, 4, 8, 5000] * 1000:
        text, source = (rng.choices(range(vocab_size), k=24) for _ in range(2))
        source[10:14] = text[10:14]
        runs = chaining._find_exact_runs(text, source, [(10, 10)])
        extendable_sides = (runs[0].start < 10) * flanks.BEFORE + (
            runs[-1].end > 14
        ) * flanks.AFTER
        fingerprints = (
            flanks.compute_fingerprints(
                np.array(words, np.uint32), np.array([10]), 4
            ).item()
            for words in (text, source)
        )
        rows.append((vocab_size, extendable_sides, *fingerprints))
    df = spark.createDataFrame(rows, "kinds int, grows int, own bigint, source bigint")
    actual = df.withColumn("sides", flanks.matching_sides("own", "source")).collect()
    assert all(row.sides & row.grows == row.grows for row in actual)
    assert sum(row.sides > 0 for row in actual if row.kinds == 5000) < 200


def test_prefilters_keep_every_alignable_pair():
    rng = random.Random(1)
    config = passages.SearchConfig()
    match_count = 0
    for _ in range(600):
        source = rng.choices(range(rng.choice([3, 20, 5000])), k=rng.randint(48, 70))
        edits = ([[word], [], [9999], [word, 9999]] for word in source)
        text = [
            word for choices in edits for word in rng.choices(choices, [85, 5, 5, 5])[0]
        ]
        positions = product(range(len(text) - 3), reversed(range(len(source) - 3)))
        anchors = [(i, j) for i, j in positions if text[i : i + 4] == source[j : j + 4]]
        if any(
            list(chaining.align(text, source, chain, 50, 0.8))
            for chain in chaining.chains(anchors, 40)
        ):
            text_array, source_array = (
                RaggedArray(
                    np.array(words, np.uint32), lengths_to_offsets([len(words)])
                )
                for words in (text, source)
            )
            assert passages._can_match(text_array.values, source_array.values, config)
            assert passages._has_enough_overlap(
                source_array, text_array, np.zeros(1, np.int64), config
            ).all()
            match_count += 1
    assert match_count > 200


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    offsets = lengths_to_offsets([0, 1, 5, 0, 300, 50_000])
    rng = np.random.default_rng(0)
    members, non_members = (
        RaggedArray(rng.integers(0, 1 << 32, offsets[-1], np.uint32), offsets)
        for _ in range(2)
    )
    bloom_filters = hashing.build_bloom_filters(members)
    assert hashing.probe_bloom_filters(members, bloom_filters).all()
    assert hashing.probe_bloom_filters(non_members, bloom_filters).mean() < 0.02


def test_empty_input_returns_empty_output(spark):
    assert passages.remove_passages(documents(spark, [])).isEmpty()


def test_rejects_seeds_too_sparse_for_min_words():
    with pytest.raises(ValueError):
        passages.SearchConfig(min_words=20)
