"""Tests for tokenization, chunking and both packing methods against tokenizer and best-fit references."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from cardloom.llm.best_fit import pack_best_fit, pack_documents
from cardloom.llm.token_matrices import (
    best_fit_decreasing,
    pack_token_ids,
    read_matrices,
    write_token_matrices,
)
from cardloom.llm.tokenizer import load_encoder
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_token_ids,
    get_tokenizer_path,
)
from tests.support import to_multiset, make_df, list_part_files, to_records

# Including the EOS token: one token short of a sequence, exactly one sequence, one token over, and exactly two.
BOUNDARY_ROWS = [(length, " a" * length) for length in (2046, 2047, 2048, 4095)]
ROWS = [
    *((doc_id, generate_text(doc_id, 7 * doc_id)) for doc_id in range(60)),
    *BOUNDARY_ROWS,
    *make_edge_case_rows(),
]


def compute_reference_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in loads if load + length <= capacity]
        if feasible_loads:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + length)
    return sorted(loads)


def validate_and_count_sequences(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk["sequence_id"]].append((chunk["offset"], chunk["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    encoder = load_encoder(spark, get_tokenizer_path(name))
    fragments = (
        st.sampled_from(
            [" ", "  ", "\n", "\r\n", "'s", "'LL", "the", "12", "<|endoftext|>"]
        )
        | st.text()
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(fragments).map("".join))
    def assert_matches_reference(text):
        assert encoder.encode(text.encode()).tolist() == get_token_ids(text, name)

    assert_matches_reference()


def test_packs_each_token_once_into_contiguous_sequences(spark):
    packed_df = pack_documents(make_documents_df(spark, ROWS))
    expected = Counter()
    for doc_id, text, *_ in ROWS:
        ids = np.array([*get_token_ids(text), 0], "<u4")
        boundaries = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected[
                doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end])
            ] += 1
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == expected
    reference_count = len(
        compute_reference_best_fit([chunk[3] for chunk in expected.elements()], 2048)
    )
    assert (
        validate_and_count_sequences(to_records(packed_df), 2048) <= reference_count + 1
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.randint(1, 256),
        lambda rng: rng.choice([1, 1, 90, 128]),
        lambda rng: 1,
    ],
    ids=["any length", "hot lengths", "tiny"],
)
def test_distributed_packing_matches_single_node_efficiency(spark, as_if_large, draw):
    rng = random.Random(1)
    items = [(item_id, draw(rng)) for item_id in range(2000)]
    packed = to_records(
        pack_best_fit(make_df(spark, "size bigint, length int", items), 256)
    )
    assert sorted((item["size"], item["length"]) for item in packed) == items
    assert validate_and_count_sequences(packed, 256) <= 1.005 * len(
        compute_reference_best_fit([length for _, length in items], 256)
    )


def test_competing_chunks_fill_tightest_available_bins(spark):
    packed_df = pack_best_fit(
        make_df(spark, "length int", [(60,), (70,), (80,), (90,), (20,), (19,)]), 100
    )
    offsets = {item["length"]: item["offset"] for item in to_records(packed_df)}
    assert (offsets[20], offsets[19]) == (80, 70)


@settings(deadline=None, database=None)
@given(
    st.integers(1, 70).flatmap(
        lambda capacity: st.tuples(
            st.lists(st.integers(1, capacity), max_size=60), st.just(capacity)
        )
    )
)
def test_segment_tree_matches_linear_search(case):
    lengths, capacity = case
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(item for members in bins for item in members) == list(
        range(len(lengths))
    )
    assert sorted(
        sum(lengths[item] for item in members) for members in bins
    ) == compute_reference_best_fit(lengths, capacity)


@pytest.mark.parametrize("end_id", [50256, 70000], ids=["two bytes", "four bytes"])
def test_token_matrices_round_trip_all_documents(spark, tmp_path, end_id):
    sequences_df = pack_token_ids(
        make_documents_df(spark, ROWS), end_id, block_tokens=20_000
    )
    written_df = write_token_matrices(sequences_df, str(tmp_path / "ids"))
    assert set(to_multiset(written_df.select("sequence_id")).values()) == {1}
    loaded_sequences = Counter()
    for batch in (
        batch
        for file in list_part_files(tmp_path)
        for batch in read_matrices(str(file))
    ):
        assert (
            batch["input_ids"].shape
            == batch["position_ids"].shape
            == (len(batch["cu_seqlens"]), 2048)
        )
        loaded_sequences.update(row.tobytes() for row in batch["input_ids"])
    assert loaded_sequences == Counter(
        row["input_ids"] for row in to_records(written_df)
    )

    packed_tokens = Counter()
    for row in to_records(written_df):
        ids, positions = (
            np.frombuffer(row[name], f"<u{row['id_bytes']}")
            for name in ("input_ids", "position_ids")
        )
        cu_seqlens = row["cu_seqlens"]
        assert set(ids[cu_seqlens[-1] :]) <= {end_id}
        for doc_id, doc_offset, start, end in zip(
            row["doc_ids"], row["starts"], cu_seqlens[:-1], cu_seqlens[1:], strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            packed_tokens.update(
                (doc_id, *pair)
                for pair in enumerate(ids[start:end].tolist(), doc_offset)
            )
    assert packed_tokens == Counter(
        (row[0], *pair)
        for row in ROWS
        for pair in enumerate([*get_token_ids(row[1]), end_id])
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_matrices(sequences_df, str(tmp_path / "ids"))


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert pack_documents(make_documents_df(spark, [])).collect() == []
    assert (
        write_token_matrices(
            pack_token_ids(make_documents_df(spark, []), 0), str(tmp_path / "ids")
        ).collect()
        == []
    )
