"""Tests that temperature weights meet their targets and that sampled documents match the weights."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapwise.llm import jobs
from lapwise.llm.mixing import MixtureConfig, mix_sources, temperature_weights
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_as_pandas,
    generate_long_rows,
    read_sample_table,
    table,
    with_conflicting_columns,
    words_of,
)

SOURCED_DOCUMENT_SCHEMA = DOCUMENT_SCHEMA.append(pa.field("source", pa.string()))
TOKEN_COUNTS = np.array([900, 90, 10])
SORT_COLUMNS = ["block_rank", "place_in_block"]


def _normalized_entropy(weights):
    return -(weights @ np.log(weights)) / np.log(len(weights))


def test_exponent_meets_target_entropy():
    exponent, weights = temperature_weights(
        TOKEN_COUNTS, MixtureConfig(target_entropy=0.8, max_epochs=100)
    )
    assert _normalized_entropy(weights) == pytest.approx(0.8)
    assert weights == pytest.approx(
        TOKEN_COUNTS**exponent / (TOKEN_COUNTS**exponent).sum()
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent, weights = temperature_weights(
        np.array([900, 100]), MixtureConfig(1.0, max_epochs=2.5)
    )
    assert (exponent, *weights) == pytest.approx((0.5, 0.75, 0.25))


@pytest.mark.parametrize(
    "mixture", [MixtureConfig(0.1, 100), MixtureConfig(1.0, max_epochs=2, budget=3)]
)
def test_weights_stay_proportional_when_target_entropy_or_max_epochs_is_reached(
    mixture,
):
    exponent, weights = temperature_weights(TOKEN_COUNTS, mixture)
    assert (exponent, *weights) == pytest.approx((1, 0.9, 0.09, 0.01))


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="target_entropy"):
        MixtureConfig(target_entropy=1.5)
    with pytest.raises(ValueError, match="positive"):
        MixtureConfig(budget=0)


def test_fills_token_budgets_by_epoch_in_deterministic_interleaved_order(spark):
    sources = ["hot"] * 7 + ["warm", "warm", None]
    docs = table(
        spark,
        [(n, "w " * (n % 37), sources[n % 10]) for n in range(3000)],
        SOURCED_DOCUMENT_SCHEMA,
    )
    mixture = MixtureConfig(target_entropy=0.97, max_epochs=4, block_tokens=300)
    mix = (
        collect_as_pandas(mix_sources(docs, mixture))
        .fillna({"source": "none"})
        .sort_values(SORT_COLUMNS)
    )
    total_tokens = sum(n % 37 + 1 for n in range(3000))
    assert _normalized_entropy(
        mix.groupby("source").source_weight.first().to_numpy()
    ) == pytest.approx(0.97)
    assert not mix.duplicated(SORT_COLUMNS).any()
    assert not mix.duplicated(["doc_id", "epoch"]).any()
    first_half_tokens = (
        mix[mix.n_tokens.cumsum() <= total_tokens / 2].groupby("source").n_tokens.sum()
    )
    for source, group in mix.groupby("source"):
        assert group.n_tokens.sum() == pytest.approx(
            group.source_weight.iloc[0] * total_tokens, abs=19
        )
        assert group.epoch.is_monotonic_increasing
        assert first_half_tokens[source] == pytest.approx(
            group.n_tokens.sum() / 2, rel=0.06
        )
    assert set(mix[mix.source == "none"].doc_id.value_counts()) == {2, 3}
    assert set(mix[mix.source == "hot"].epoch) == {0}

    repartitioned_mix = collect_as_pandas(
        mix_sources(docs.repartition(3), mixture)
    ).sort_values(SORT_COLUMNS)
    assert list(repartitioned_mix.doc_id) == list(mix.doc_id)
    assert set(
        collect_as_pandas(mix_sources(docs, replace(mixture, seed=1))).doc_id
    ) != set(mix.doc_id)


def test_two_epoch_proportional_mix_contains_each_edge_case_row_twice(spark):
    rows = [
        (*row, row[0] and str(row[0] % 2))
        for row in [*EDGE_CASE_ROWS, *generate_long_rows()]
    ]
    conflicting_cols = ["block", "budget", "identity", "row", "size"]
    docs = with_conflicting_columns(
        table(spark, rows, SOURCED_DOCUMENT_SCHEMA), "epoch", *conflicting_cols
    )
    mixture = MixtureConfig(target_entropy=0, max_epochs=2, budget=5)
    mix = collect_as_pandas(mix_sources(docs, mixture, tokens=F.length("text")))
    assert sorted(zip(mix.doc_id, mix.text, mix.source), key=str) == sorted(
        rows * 2, key=str
    )
    assert list(mix.n_tokens) == [max(len(text or ""), 1) for text in mix.text]
    assert_columns_preserved(mix, *conflicting_cols)


def test_sample_mix_balances_sources_and_preserves_token_count(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    tokens_before = (
        docs.text.map(lambda text: len(words_of(text)) + 1).groupby(docs.source).sum()
    )
    tokens_after = (
        collect_as_pandas(jobs.temperature_mix(spark, sample_dir))
        .groupby("source")
        .n_tokens.sum()
    )
    assert tokens_after.sum() == pytest.approx(tokens_before.sum(), rel=0.02)
    assert tokens_after.std() < 0.7 * tokens_before.std()


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(table(spark, [], SOURCED_DOCUMENT_SCHEMA)).isEmpty()
