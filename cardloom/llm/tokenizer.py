"""Encode text using a ``tokenizers`` file and split long documents into pieces."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
# The byte-level pre-tokenizer's split pattern. The atomic group is only a performance optimization.
BYTE_LEVEL_SPLIT_PATTERN = r"""(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Encoder:
    """A tokenizer wrapper for use in Spark tasks."""

    encode: Callable[[bytes], np.ndarray]
    vocabulary_size: int


def load_encoder(spark: SparkSession, path: str | None = None) -> Encoder:
    """The tokenizer in the file ``path``, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Its ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated or
    padded. The vocabulary is broadcast, so executors need no copy of the file. A plain byte-level
    BPE is run by ``tiktoken``, which gives the same ids several times faster.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    tokenizer, encoding = _parse_tokenizer(tokenizer_path.read_text(encoding="utf-8"))
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    tiktoken_bc = spark.sparkContext.broadcast(encoding)

    def encode(text_bytes: bytes) -> np.ndarray:
        text = text_bytes.decode(errors="replace")
        if tiktoken_bc.value is not None:
            # tiktoken's regex engine fails on about a million consecutive whitespace characters.
            with suppress(ValueError):
                return tiktoken_bc.value.encode_to_numpy(text, allowed_special="all")
        return np.array(
            tokenizer_bc.value.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids,
            np.uint32,
        )

    return Encoder(encode, max(tokenizer.get_vocab().values()) + 1)


def tokenize_into_pieces(
    batch: pa.RecordBatch, encoder: Encoder, eos_id: int, capacity: int, id_dtype: str
) -> Iterator[tuple[int | None, int, int, np.ndarray]]:
    """Yield the ``doc_id``, index, start offset and token ids of each piece of the documents in ``batch``.

    ``eos_id`` is appended to each document. Documents longer than ``capacity`` are split so that
    only the first piece can be shorter than ``capacity``.
    """
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
        encoded = encoder.encode(text.as_py())
        ids = np.empty(len(encoded) + 1, id_dtype)
        ids[:-1], ids[-1] = encoded, eos_id
        for piece_index, end in enumerate(
            range(len(encoded) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, ids[start:end]


@lru_cache(maxsize=2)
def _parse_tokenizer(definition: str) -> tuple[Tokenizer, tiktoken.Encoding | None]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, _to_tiktoken_encoding(tokenizer)


def _to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Convert to a ``tiktoken`` encoding, which merges in token id order, or return None if results could differ."""
    spec = json.loads(tokenizer.to_str())
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and len(added_tokens) == 1
        and not (
            added_tokens[0]["single_word"]
            or added_tokens[0]["lstrip"]
            or added_tokens[0]["rstrip"]
        )
    )
    if not is_plain_bpe:
        return None
    vocab = model["vocab"]
    char_to_byte = _byte_alphabet()
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    in_id_order = all(
        vocab[earlier] < vocab[later]
        for earlier, later in zip(merged_tokens, merged_tokens[1:])
    )
    all_reachable = all(
        len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens
    )
    if not (in_id_order and all_reachable and char_to_byte.keys() <= vocab.keys()):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
    special_tokens = {added_tokens[0]["content"]: added_tokens[0]["id"]}
    return tiktoken.Encoding(
        "byte_level",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Printable non-space bytes map directly; others use U+0100 on."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + n): byte for n, byte in enumerate(remapped)
    }
