"""Tests that repeated passage removal is exact regardless of count-min sketch error."""

import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from lapwise.llm import jobs, jobs_sql
from lapwise.llm.count_min import ShardedCountMin
from lapwise.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_as_pandas,
    generate_long_rows,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_tables_equal, get_executed_plan, collect_sorted_rows


def _reference_substring_dedup(rows, length):
    def get_ngrams(words):
        return [
            (i, tuple(words[i : i + length])) for i in range(len(words) - length + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in get_ngrams(words_of(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        duplicate_starts = [
            i
            for i, ngram in get_ngrams(words)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        yield doc_id, len(words), len(removed_indices), tuple(
            w for i, w in enumerate(words) if i not in removed_indices
        )


def test_repeated_passage_report_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create("documents")
        expected = conn.sql(jobs_sql.REPEATED_PASSAGE_REPORT).to_arrow_table()
    assert pc.sum(expected["n_removed"]).as_py() > 0
    assert_tables_equal(jobs.repeated_passage_report(spark, sample_dir), expected)


@pytest.mark.parametrize(("length", "counters_per_byte"), [(13, 1.0), (5, 1e-5)])
def test_edge_case_long_and_repetitive_texts_match_brute_force(
    spark, length, counters_per_byte
):
    rng = random.Random(1)
    passage = generate_text(0, 60)
    rows = [(-n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(80)]
    rows += [
        (n, f"{generate_text(n, n % 20)}\n{passage} {generate_text(-n, 3)}")
        for n in range(1, 60)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *generate_long_rows(),
        (None, passage),
        (9200, generate_long_rows()[0][1][-900:]),
        rows[-1],
    ]
    result_df = remove_repeated_passages(table(spark, rows), length, counters_per_byte)
    actual = collect_sorted_rows(result_df, "doc_id", "n_words", "n_removed", "text")
    actual = [(*fields, tuple(words_of(text))) for *fields, text in actual]
    assert Counter(actual) == Counter(_reference_substring_dedup(rows, length))


def test_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, " a b c\n"),
        (2, " x\ty\na  b\nc z\n a b c"),
        (3, None),
        (4, "q r s q r s"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "block", "row", "shard", "N_WORDS"
    )
    result = collect_as_pandas(remove_repeated_passages(docs_df, 3)).sort_values(
        "doc_id"
    )
    assert list(result.text) == [" a b c\n", " x\ty\nz\n ", None, "q r s q r s"]
    spans = list(result.removed_spans.iloc[1])
    assert spans == [{"start": 2, "length": 3}, {"start": 6, "length": 3}]
    assert list(result.n_words) == [3, 9, 0, 6]
    assert_columns_preserved(result, "block", "row", "shard")


def test_text_shuffle_is_reused_across_all_three_passes(spark, tiny_dir):
    docs_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    final_plan = get_executed_plan(remove_repeated_passages(docs_df)).partition(
        "== Initial Plan =="
    )[0]
    assert final_plan.count("FileScan") == 1


def test_merged_sketch_has_no_false_negatives_and_few_false_positives(spark):
    items = np.random.default_rng(0).integers(0, 2**64, (3, 2000, 2), np.uint64)
    items[1, :50], items[2, :25] = items[0, :50], items[2, 25:50]
    sketch = ShardedCountMin.of_width(6 * 6000, min_shards=7)
    partial_sketches = pa.concat_tables(
        sketch.block_parts(block, hashes) for block, hashes in enumerate(items)
    )
    merged = sketch.merge(spark.createDataFrame(partial_sketches)).toArrow()
    for block, hashes in enumerate(items):
        is_candidate = sketch.may_repeat(
            hashes, merged.filter(pc.field("block") == block)
        )
        assert is_candidate[:50].all()
        assert is_candidate[50:].mean() < 0.05


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).isEmpty()
