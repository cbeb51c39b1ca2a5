"""Tests that sequence packing keeps each token exactly once and is as dense as best-fit decreasing."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapwise.llm import jobs
from lapwise.llm.packing import assemble_sequences, pack_pieces, plan_slots
from lapwise.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_as_pandas,
    generate_text,
    read_sample_table,
    table,
    with_conflicting_columns,
)
from tests.support import configured, collect_sorted_rows

PIECE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "piece": pa.int32(), "length": pa.int64()}
)


def _best_fit_decreasing(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + length)
    return sorted(bin_loads)


def _get_validated_sequence_lengths(packed):
    """Assert that each sequence's pieces are contiguous and return the sorted sequence lengths."""
    packed = packed.sort_values(["sequence_id", "offset"]).astype({"length": int})
    assert (
        packed.groupby("sequence_id").length.cumsum() - packed.length == packed.offset
    ).all()
    return sorted(packed.groupby("sequence_id").length.sum())


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(name, texts):
    tokenizer = Tokenizer.from_file(_path(name))
    tokenizer.encode_special_tokens = True
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 15)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    bin_loads, ranks = Counter(), Counter()
    for run in plan_slots(histogram, 20):
        assert run.first_rank == ranks[run.length]
        ranks[run.length] = run.end_rank
        for piece_index in range(run.end_rank - run.first_rank):
            sequence_index, slot_index = divmod(piece_index, run.per_sequence)
            assert (
                bin_loads[run.first_sequence + sequence_index]
                == run.offset + slot_index * run.length
            )
            bin_loads[run.first_sequence + sequence_index] += run.length
    assert ranks == histogram
    assert sorted(bin_loads.values()) == _best_fit_decreasing(
        Counter(histogram).elements(), 20
    )


def test_plan_size_is_bounded_for_trillions_of_pieces():
    counts = np.random.default_rng(0).integers(1, 10**9, 4096).tolist()
    assert len(plan_slots(dict(enumerate(counts, 1)), 4096)) < 10 * 4096


def test_sample_layout_contains_all_document_pieces(spark, tiny_dir):
    docs = read_sample_table(tiny_dir, "documents")
    expected = [
        (
            doc_id,
            pos // 4096,
            pos,
            len(ids[pos : pos + 4096]),
            zlib.crc32(ids[pos : pos + 4096]),
        )
        for doc_id, ids in zip(docs.doc_id, _ids("word_bpe_49k.json", docs.text))
        for pos in range(0, len(ids), 4096)
    ]
    layout = jobs.packing_layout(spark, tiny_dir).toArrow()
    assert len(expected) > len(docs)
    assert collect_sorted_rows(
        layout, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert _get_validated_sequence_lengths(layout.to_pandas()) == _best_fit_decreasing(
        layout["length"].to_pylist(), 4096
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    edge_case_text = "It's ΟΔΟΣ İ é ́x <|endoftext|> 's 1,5"
    rows = [
        (1, edge_case_text),
        (2, generate_text(2, 20_000)),
        (3, "a " * 63),
        (4, "ab" * 5000),
        *EDGE_CASE_ROWS[:-1],
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "length", "offset", "rank", "draw", "row"
    )
    packed = pack_pieces(
        tokenize_into_pieces(docs, _path(name), end_id=1, max_length=64), 64
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed), "sequence_id", "ids")
    )
    pieces = collect_as_pandas(packed).sort_values("piece")
    restored = {doc_id: b"" for doc_id, _ in rows}
    for row in pieces.itertuples():
        assert len(restored[row.doc_id]) == 4 * row.start == 4 * 64 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    assert list(restored.values()) == [
        ids.tobytes() for ids in _ids(name, dict(rows).values())
    ]
    assert_columns_preserved(pieces, "rank", "draw", "row")


def test_word_cache_does_not_change_token_ids(spark):
    rng = random.Random(0)
    symbols = [
        *"JIsteÀßÿ×µİΣ'.,!_1 \n\x1c\x85\xa0\u030c\u0307",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(12))) for _ in range(20_000)]
    pieces = jobs.tokenize_for_packing(table(spark, list(enumerate(texts))))
    expected = [ids.tobytes() for ids in _ids("word_bpe_49k.json", texts)]
    assert collect_sorted_rows(pieces, "doc_id", "ids") == list(enumerate(expected))


def test_packing_skewed_lengths_and_edge_cases_is_independent_of_partitioning(spark):
    rows = [(n, 0, 7 if n % 3 else 1 + n % 20) for n in range(900)] + [
        (None, None, 5),
        (1, 0, 7),
    ]
    pieces = table(
        spark, [*rows, (901, 0, None), (902, 0, 0), (903, 0, 21)], PIECE_SCHEMA
    )
    packed = pack_pieces(pieces, 20).toArrow()
    assigned = packed.to_pandas().dropna(subset="sequence_id")
    assert (len(packed), len(assigned)) == (len(rows) + 3, len(rows))
    assert _get_validated_sequence_lengths(assigned) == _best_fit_decreasing(
        [row[2] for row in rows], 20
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert collect_sorted_rows(
            pack_pieces(pieces.repartition(3), 20)
        ) == collect_sorted_rows(packed)


def test_empty_input_returns_no_sequences(spark):
    assert pack_pieces(jobs.tokenize_for_packing(table(spark, [])), 4096).isEmpty()
