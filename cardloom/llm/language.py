"""Compression-based language identification.

Each language is modelled as a zstandard raw-content dictionary of its most frequent words. A text is
assigned the language whose dictionary gives the smallest compressed size.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardloom.llm.text import select_id_and_text, map_texts
from cardloom.operators.ranking import top_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 512
_MAX_ENTRY_BYTES = 64
# Compress chunks independently so that a long text does not act as its own dictionary.
_CHUNK_BYTES = 2048
# Pad each chunk because the compressor does not search for matches in the last bytes of its input.
_TAIL_PADDING = b" " * 32
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def learn_dictionaries(
    labelled_docs: DataFrame,
    texts_per_language: int = 2000,
    dictionary_bytes: int = 64 * 1024,
) -> dict[str, bytes]:
    """Train a dictionary for each ``lang`` in ``labelled_docs``, ordered by descending row count.

    Each dictionary is trained on a hash-based sample of at most ``texts_per_language`` distinct texts.
    Rows with a null ``lang`` or no letters are ignored; if no rows remain, the result is empty.
    Raises ``ValueError`` if there are more than :data:`MAX_LANGUAGES` languages.
    """
    valid_docs = labelled_docs.select("lang", "text").filter(
        col("lang").isNotNull() & _has_letter()
    )
    language_counts = valid_docs.groupBy("lang").agg(
        count("*").alias("rows"), approx_count_distinct("text").alias("texts")
    )
    languages = language_counts.orderBy(desc("rows"), "lang").take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    if not languages:
        return {}

    sample_rates = create_map(
        *(
            lit(x)
            for row in languages
            for x in (row.lang, 1.25 * texts_per_language / row.texts)
        )
    )
    sample_hash = pmod(xxhash64("text", "lang"), lit(1 << 52)) / (1 << 52)
    candidates = valid_docs.filter(sample_hash < sample_rates[col("lang")]).distinct()
    sample = top_per_group(
        candidates, "lang", [sample_hash], texts_per_language, "rank"
    ).select("lang", "text")
    entries = map_texts(sample, lambda text: (_entries(text),), "words array<binary>")
    word_counts = (
        entries.select("lang", explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        desc("count"), length("word"), "word"
    )
    cumulative_sizes = word_counts.withColumn(
        "filled", F.sum(length("word") + 1).over(frequency_window)
    )
    # Put the most frequent words last, where match offsets are shortest.
    sorted_words = sort_array(collect_list(struct("filled", "word")), asc=False)["word"]
    words_by_lang = dict(
        cumulative_sizes.filter(col("filled") <= dictionary_bytes)
        .groupBy("lang")
        .agg(sorted_words)
        .collect()
    )
    return {
        row.lang: b" " + b" ".join(words_by_lang.get(row.lang, [])) + b" " * 8
        for row in languages
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Identify the language of each document from its full text.

    Returns one row per input row, including null and duplicate IDs:
        doc_id: The document ID.
        best: The language with the smallest compressed size; ties go to the first in ``dictionaries``.
        margin: The fraction of bytes saved relative to the runner-up; 1 if there is no runner-up.
        score: The softmax weight of ``best``, from 0 to 1, over the negated compressed sizes in bytes.
        lang: ``best``, or ``und`` if ``margin`` is below ``min_margin``.

    Texts that are null or have no letters are labelled ``und`` with margin and score 0, as are all
    texts if ``dictionaries`` is empty. Empty input returns no rows.
    """
    texts = select_id_and_text(docs).withColumn(
        "text", when(_has_letter(), col("text"))
    )
    predictions = map_texts(
        texts, _Classifier(dictionaries), "best string, margin double, score double"
    )
    return predictions.withColumn(
        "lang", when(col("margin") >= min_margin, col("best")).otherwise(UNDETERMINED)
    )


class _Classifier:
    """Classifies a text by its compressed size under each dictionary.

    Compressors cannot be pickled, so each task initializes its own lazily.
    """

    def __init__(self, dictionaries: Mapping[str, bytes]) -> None:
        self.languages = list(dictionaries)
        self.dictionaries = list(dictionaries.values())
        self.compressors: list[zstandard.ZstdCompressor] = []

    def __call__(self, text: bytes) -> tuple[str, float, float]:
        if not text or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        self.compressors = self.compressors or [
            _build_compressor(content) for content in self.dictionaries
        ]
        words = b" " + b" ".join(_extract_vocabulary(text))
        chunks = [
            words[start : start + _CHUNK_BYTES] + _TAIL_PADDING
            for start in range(0, len(words), _CHUNK_BYTES)
        ]
        sizes = np.array(
            [
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in self.compressors
            ]
        )
        best, *others = np.argsort(sizes, kind="stable")
        margin = 1 - sizes[best] / sizes[others[0]] if others else 1.0
        return self.languages[best], margin, 1 / np.exp(sizes[best] - sizes).sum()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that uses ``content`` as a raw-content dictionary.

    Level 6 is the lowest that searches for long matches, without which short texts are often misclassified.
    """
    params = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=_CHUNK_BYTES, dict_size=len(content), min_match=5
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _extract_vocabulary(text: bytes) -> list[bytes]:
    """Return the distinct lowercased words in order of first occurrence.

    Duplicates, ASCII digits and ASCII punctuation are dropped because they do not indicate a language.
    """
    return list(
        dict.fromkeys(
            text.decode(errors="replace")
            .lower()
            .encode()
            .translate(_LETTERS_ONLY_TABLE)
            .split()
        )
    )


def _entries(text: bytes) -> list[bytes]:
    """Split the vocabulary into bounded-length entries, since scripts without spaces produce very long words."""
    step = _MAX_ENTRY_BYTES
    return [
        word[start : start + step]
        for word in _extract_vocabulary(text)
        for start in range(0, len(word), step)
    ]


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
