"""Synthetic corpora and reference implementations of tokenization and connected components."""

import random
import re
from base64 import b64decode
from collections import defaultdict
from functools import cache

import tiktoken
from tokenizers import Tokenizer

from strongroom.llm.bpe import SPLIT_PATTERN
from strongroom.llm.tokenizer import resolve_vocabulary_file

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "it's  they're we'll 'r 'l'll ''s \n\n  x",
    "ÉÀ İstanbul ΟΔΟΣ straße é ́x 日本語のテキスト、 句読点。 👩‍👩‍👧 🇫🇷",
    "no break   em  　 line sep\u0085next \x1c\x00nul",
    "<|endoftext|> <|startoftext|> 1234567890 3.14 ½",
]

# Names that collide with the operators' internal columns.
COLLIDING_COLUMN_NAMES = [
    "row_key",
    "document",
    "ids",
    "spans",
    "rest",
    "new",
    "kept",
    "component",
    "size",
    "row",
    "rank",
    "a.b",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    """Generate random words from a vocabulary large enough that texts do not share a phrase by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéñ", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a three-partition DataFrame with extra columns that test for name collisions."""
    df = spark.createDataFrame(rows, schema).repartition(3)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
    )


def assert_input_preserved(result_df, input_df):
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMN_NAMES)
    return rows


@cache
def rank_encoder(name="byte_bpe_50k.tiktoken"):
    lines = map(bytes.split, resolve_vocabulary_file(name).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@cache
def library_encoder(name):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_file(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_connected_components(nodes, edges):
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
