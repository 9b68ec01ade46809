"""Synthetic documents and reference implementations shared across tests."""

import random
import re
import string
from collections import Counter
from functools import cache

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from plumbline.sources.tables import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words, vocabulary=400, prefix="w"):
    """Generate text with Zipf-distributed word frequencies, as in natural language."""
    weights = [1 / rank for rank in range(1, vocabulary + 1)]
    return " ".join(
        f"{prefix}{n}"
        for n in random.Random(seed).choices(range(vocabulary), weights, k=num_words)
    )


EDGE_CASE_ROWS = [
    (1, "One two  three\tfour\nFIVE six", "en", "a"),
    (2, " one two three four five six ", "en", "a"),
    (3, None, None, None),
    (4, "", "en", "b"),
    (5, " \t\r\n\x0b\x0c", "de", "b"),
    (6, "one two", None, "b"),
    (6, "one two", None, "b"),
    (6, "another text under the same id", "en", "c"),
    (None, "a text without an id", "en", None),
    (None, None, "de", "c"),
    (
        -(2**63),
        "ÉCOLE école İ ß ẞ \U0001f600 日本語　x \x00 é \x85 <|endoftext|>",
        "de",
        "é",
    ),
    (2**63 - 1, generate_text(0, 30_000), "en", "a"),
    (7, "x" * 5000, "en", "a"),
    (8, "12 34 ... !!!", "en", "c"),
    (9, "again " * 500, "en", "c"),
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    score predicted lang_pred fingerprint kept threshold perplexity n_tokens copies target
    source_size variant key node document own original place content prompt label weight count start
    ids _salt
"""


def make_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    return create_local_df(
        spark, [(*row, "en", "a")[:4] for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS.split(), "odd.name"]}
    )


def words_of(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def to_multiset(df, *columns):
    """Count the occurrences of each row, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def encode_text(tokenizer_file, text):
    return _tokenizer(tokenizer_file).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def find_connected_components(ids, adjacency):
    """Return (id, degree, minimum reachable id, is root) for each node of an adjacency matrix."""
    adjacency = np.array(adjacency, bool).reshape(len(ids), len(ids)) & ~np.eye(
        len(ids), dtype=bool
    )
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    for _ in range(len(ids).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable.astype(np.float32) > 0
    components = [
        [ids[j] for j in np.flatnonzero(row) if ids[j] is not None] for row in reachable
    ]
    roots = [min(members, default=None) for members in components]
    return [
        (node, int(degree), root, node == root)
        for node, degree, root in zip(ids, adjacency.sum(1), roots)
    ]


@cache
def _tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer
