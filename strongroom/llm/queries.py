"""Report queries over a corpus directory containing ``documents.parquet`` and ``embeddings.parquet``.

Each query applies one operator with its default parameters to a whole table. Token ids and texts are
reported as digests, so results are easy to compare across runs or tools.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    xxhash64,
)

from strongroom.llm import (
    bpe,
    corpus,
    embeddings,
    line_frequency,
    packing,
    passages,
    pii,
    sharding,
    simhash,
    token_store,
)
from strongroom.llm.batches import configure
from strongroom.llm.identifiers import KINDS
from strongroom.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    build_document_encoder,
    resolve_vocabulary_file,
)
from strongroom.session import measured, new_scratch_path


def read_table(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return configure(spark).read.parquet(f"{corpus_dir}/{table_name}.parquet")


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    ranks_file = resolve_vocabulary_file("byte_bpe_50k.tiktoken")
    return bpe.encode(
        read_table(spark, corpus_dir), ranks_file, round_trip=True
    ).select(
        "doc_id",
        _token_count(),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's counts, its keep/drop decision, and how much of it is repeated within its source."""
    decisions = line_frequency.judge(read_table(spark, corpus_dir))
    return decisions.withColumn("n_removed_lines", size("removed_lines")).drop(
        "removed_lines", "row_key"
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return simhash.near_duplicates(read_table(spark, corpus_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, co-locating exact duplicates where the balance allows."""
    text_bytes = corpus.text().cast("binary")
    stat_columns = (length(text_bytes) + lit(1).cast("bigint")).alias("size"), crc32(
        text_bytes
    ).alias("text_crc32")
    stats = measured(
        read_table(spark, corpus_dir).select(
            corpus.doc_id(), *stat_columns, xxhash64(text_bytes).alias("digest")
        )
    )
    assignments = sharding.assign_shards(
        stats.drop("digest"), sharding.link_duplicates(stats, "digest")
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return passages.find_passages(read_table(spark, corpus_dir)).drop("version")


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those matched by the built-in patterns."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_personal_data(read_table(spark, corpus_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def stored_token_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus to a scratch token store and read back each document's offset, token count and checksum."""
    store_path = new_scratch_path(spark, "token-store")
    encode = build_document_encoder(
        spark, resolve_vocabulary_file("word_bpe_49k.json"), end_id=1
    )
    token_store.write(read_table(spark, corpus_dir), encode, store_path)
    stored = token_store.read(spark, store_path)
    return stored.select(
        "doc_id", "start", _token_count(), crc32("ids").alias("ids_crc32")
    )


def embedding_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95 and the minimum id in its near-duplicate cluster."""
    return embeddings.find_near_duplicates(read_table(spark, corpus_dir, "embeddings"))


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the sequence and offset of each document piece."""
    encode = build_document_encoder(
        spark, resolve_vocabulary_file("byte_bpe_50k.json"), end_id=2
    )
    pieces = packing.split_into_pieces(read_table(spark, corpus_dir), encode)
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _token_count() -> Column:
    return (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens")
