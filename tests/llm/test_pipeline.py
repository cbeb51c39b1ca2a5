"""Tests that each corpus pipeline stage handles injected cases and leaves clean documents unchanged."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lapwise.distributed.workspace import materialize, get_shared_dir
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_as_pandas,
    generate_toxic_text,
    generate_text,
    with_conflicting_columns,
)

SHARED_PASSAGE = generate_text(1000, 60)
CLEAN_ROWS = [(n, generate_text(n, 120)) for n in range(200)]
TOXIC_ROWS = [(n, generate_toxic_text(n, 120)) for n in range(200, 240)]
LONG_ROW = (300, generate_text(300, 30_000))
DUPLICATE_ROWS = [(301, LONG_ROW[1]), (302, f"{LONG_ROW[1]} more")]
SHARED_PASSAGE_ROWS = [
    (n, f"{generate_text(n, 100)} {SHARED_PASSAGE}") for n in (400, 401)
] + [(402, SHARED_PASSAGE)]
ROWS = [
    *CLEAN_ROWS,
    *TOXIC_ROWS,
    LONG_ROW,
    *DUPLICATE_ROWS,
    *SHARED_PASSAGE_ROWS,
    *EDGE_CASE_ROWS,
]
SOURCES = ["large", "small", "large", "large", "large"]


def _write_corpus(data_dir, rows):
    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    documents = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array([SOURCES[n % 5] if n else None for n in ids], pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    labelled_ids = range(0, 240, 2) if rows else []
    labels = {
        "doc_id": pa.array(labelled_ids, pa.int64()),
        "toxic": pa.array([int(n >= 200) for n in labelled_ids], pa.int32()),
    }
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Return each stage's output, keyed by stage name, for documents with conflicting extra columns."""
    data_dir = _write_corpus(tmp_path_factory.mktemp("corpus"), ROWS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = with_conflicting_columns(docs, "toxicity", "n_words", "epoch", "row")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = collect_as_pandas(docs)
    return results


def test_intermediate_stages_preserve_input_columns(after):
    for result in list(after.values())[:-1]:
        assert list(result.columns[:5]) == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ]
        assert len(result.columns) == 10
        assert_columns_preserved(result, "toxicity", "n_words", "epoch", "row")


def test_removes_labelled_and_unlabelled_toxic_documents(after):
    assert set(dict(ROWS)) - set(after["toxicity"].doc_id) == set(dict(TOXIC_ROWS))


def test_near_dedup_keeps_one_document_per_duplicate_group(after):
    deduped_ids = after["simhash_near_dedup"].doc_id
    assert deduped_ids.is_unique
    assert set(after["toxicity"].doc_id) - set(deduped_ids) == {301, 302, 9002, 9003}


def test_substring_dedup_keeps_only_first_occurrence(after):
    deduped = after["substring_dedup"]
    assert set(after["simhash_near_dedup"].doc_id) - set(deduped.doc_id) == {402}
    assert set(zip(deduped.doc_id, deduped.text)) - set(ROWS) == {
        (401, f"{generate_text(401, 100)} ")
    }
    assert list(deduped.n_chars.dropna()) == list(deduped.text.dropna().map(len))


def test_mixing_upsamples_small_source_and_downsamples_large_source(after):
    input_sources, mixed_sources = (
        after[name].source for name in ("substring_dedup", "source_mixing")
    )
    assert (mixed_sources == "small").sum() > (input_sources == "small").sum()
    assert (mixed_sources == "large").sum() < (input_sources == "large").sum()


def test_packs_every_sampled_document(after):
    pieces = after["best_fit_packing"]
    sampled_ids = after["source_mixing"].doc_id
    assert sorted(pieces[pieces.piece == 0].doc_id, key=str) == sorted(
        sampled_ids, key=str
    )
    assert (pieces.ids.map(len) == 4 * pieces.length).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 4096
    assert pieces.sequence_id.nunique() <= pieces.length.sum() / 4096 + 2


def test_runs_end_to_end_on_sample_and_cleans_up_intermediate_data(spark, tiny_dir):
    shared_dir = Path(get_shared_dir(spark))
    existing_dirs = set(shared_dir.glob("scratch-*"))
    pieces = collect_as_pandas(corpus_pipeline.run(spark, tiny_dir))
    assert 120 < pieces.doc_id.nunique() < 189
    assert len(set(shared_dir.glob("scratch-*")) - existing_dirs) == 1


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write_corpus(tmp_path, [])).isEmpty()
