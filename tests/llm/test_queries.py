"""Tests for the report queries on a sample corpus and the pipeline on a synthetic corpus."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from strongroom.llm import queries
from strongroom.llm.tokenizer import TOKEN_ID_DTYPE
from tests.llm.support import (
    reference_connected_components,
    library_encoder,
    rank_encoder,
)
from tests.llm.test_line_frequency import reference_counts
from tests.llm.test_packing import check_contiguous_and_get_fills
from tests.llm.test_passages import assert_complete_and_correct
from tests.llm.test_pii import REFERENCE_RULES, reference_spans
from tests.llm.test_sharding import check_slots_and_get_loads
from tests.llm.test_simhash import find_close_pairs, fingerprint_by_hand
from tests.support.rows import assert_rows_equal


@pytest.fixture(scope="module")
def texts(sample_folder):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    }


def ids_to_bytes(ids):
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def test_bpe_round_trip(spark, sample_folder, texts):
    ids = {doc_id: rank_encoder()(text) for doc_id, text in texts.items()}
    digests = {
        doc_id: (
            sha256(ids_to_bytes(ids[doc_id])).hexdigest(),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id in ids
    }
    assert_rows_equal(
        queries.bpe_round_trip(spark, sample_folder),
        [(doc_id, len(ids[doc_id]), *digests[doc_id]) for doc_id in ids],
    )


def test_quality_verdicts(spark, sample_folder, texts):
    results = queries.quality_verdicts(spark, sample_folder).collect()
    assert {row.doc_id: row[1:7] for row in results} == {
        doc_id: reference_counts(text) for doc_id, text in texts.items()
    }
    assert all(
        row.kept is not row.base_failed for row in results if not row.n_removed_lines
    )


def test_simhash_groups(spark, sample_folder, texts):
    fingerprints = {doc_id: fingerprint_by_hand(text) for doc_id, text in texts.items()}
    component_ids = reference_connected_components(
        fingerprints, find_close_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in texts
    ]
    assert_rows_equal(queries.simhash_groups(spark, sample_folder), expected)


def test_balanced_shards(spark, sample_folder, texts):
    assignments = queries.balanced_shards(spark, sample_folder).collect()
    expected = {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    }
    assert {row[:4] for row in assignments} == expected
    loads = np.array(
        [check_slots_and_get_loads(assignments)[shard] for shard in range(16)]
    )
    assert np.abs(loads - loads.mean()).max() <= max(row.size for row in assignments)
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )


def test_repeated_passages(spark, sample_folder, texts):
    assert assert_complete_and_correct(
        queries.repeated_passages(spark, sample_folder).collect(), texts
    )


def test_personal_data(spark, sample_folder, texts):
    def summarize_spans(spans):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, _, _ in spans)
        return (
            *(counts[kind] for kind in REFERENCE_RULES),
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    expected = [
        (doc_id, *summarize_spans(reference_spans(text)))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(queries.personal_data(spark, sample_folder), expected)


def test_stored_token_ids(spark, sample_folder, texts):
    expected, start = [], 0
    for doc_id in sorted(texts):
        ids = [*library_encoder("word_bpe_49k.json")(texts[doc_id]), 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(ids_to_bytes(ids))))
        start += len(ids)
    assert_rows_equal(queries.stored_token_ids(spark, sample_folder), expected)


def test_packed_pieces_achieve_high_utilization(spark, sample_folder):
    pieces_df = queries.packed_pieces(spark, sample_folder)
    fills = check_contiguous_and_get_fills(
        pieces_df.select("sequence_id", "offset", "length").collect()
    )
    assert max(fills) == 1024
    assert sum(fills) > 0.99 * 1024 * len(fills)
