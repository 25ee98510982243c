"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "block place row marked size length offset sequence_id score kept node digest key draw copies "
    "features quality best fingerprint rule verdict host _metadata"
).split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate ``num_words`` random words that are unlikely to overlap with another seed's output."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, ties and duplicates."""
    return [
        (9001, None, None, None),
        (9002, "", "", ""),
        (9003, " \t\n", None, "a"),
        (None, generate_text(9004, 30), None, "a"),
        (None, generate_text(9005, 30), None, None),
        (9005, generate_text(9005, 30), None, "b"),
        (9006, "Twice  the same", None, "b"),
        (9006, "Twice  the same", None, "b"),
        (9006, "the same id, another text", None, "b"),
        (-9007, "É\u00a0é 支🧾 \x00 <|endoftext|>\u2028\x85\x1c", None, "é"),
        (2**62, generate_text(9008, 40_000), None, "a"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with the operators' own."""
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the :data:`CONFLICTING_COLUMNS` to ``df``."""
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    """Return the five-word shingles, or the whole text as one shingle if it is shorter."""
    words = split_words((text or "").translate(_LOWER))
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def get_min_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null ID, which is the one deduplication keeps."""
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path to the tokenizer file ``name``."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def get_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Return reference token IDs from the ``tokenizers`` library."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))
