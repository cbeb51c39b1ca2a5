"""Tests for the language, toxicity and quality models, evaluated on held-out documents."""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lapwise.llm import jobs, language, quality, toxicity
from lapwise.llm.kneser_ney import KneserNey, continuation_shares
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_as_pandas,
    generate_toxic_text,
    generate_long_rows,
    generate_text,
    read_sample_table,
    table,
    with_conflicting_columns,
    insert_words,
)

# Three synthetic languages, each with a mix of unique and shared syllables.
LANGUAGE_SYLLABLES = {
    "aa": ["ka", "ta", "maa", "en", "o"],
    "bb": ["sch", "ber", "ü", "en", "o"],
    "cc": ["жи", "ло", "да", "en", "o"],
}
LANGUAGE_LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.string()})
FAST_TRAINING_CONFIG = quality.TrainingConfig(
    n_buckets=2**14, rounds=2, steps_per_round=800
)


def _join_holdout_labels(result, data_dir, label_table, fold, of):
    result = collect_as_pandas(result)
    assert sorted(result.doc_id) == sorted(
        read_sample_table(data_dir, "documents").doc_id
    )
    assert result.score.between(0, 1).all()
    in_fold = [
        zlib.crc32(str(doc_id).encode()) % of == fold for doc_id in result.doc_id
    ]
    assert list(result.held_out) == in_fold
    return result[result.held_out].merge(
        read_sample_table(data_dir, label_table), on="doc_id"
    )


def _score_texts(spark, score_fn, texts, score_col):
    """Score the texts along with the edge-case and long rows. The given texts are returned first."""
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *generate_long_rows()]
    docs = with_conflicting_columns(
        table(spark, rows), "label", "row", "added", score_col
    )
    result = collect_as_pandas(score_fn(docs)).sort_values("doc_id")
    assert len(result) == len(rows)
    assert result[score_col].between(0, 1).all()
    assert_columns_preserved(result, "label", "row", "added")
    return result.set_index("doc_id")


def test_language_accuracy_on_holdout(spark, sample_dir):
    holdout = _join_holdout_labels(
        jobs.identify_languages(spark, sample_dir), sample_dir, "documents", 2, of=4
    )
    assert (holdout.lang_pred == holdout.lang).mean() > 0.98
    assert holdout.ambiguous.mean() < 0.05


def test_toxicity_recall_and_false_positive_rate_on_holdout(spark, large_dir):
    holdout = _join_holdout_labels(
        jobs.score_toxicity(spark, large_dir), large_dir, "labels", 1, of=3
    )
    assert (holdout.predicted == (holdout.score >= 0.7)).all()
    # About 5% of toxic labels are on junk texts with no toxic terms left, which limits recall.
    assert holdout[holdout.toxic == 1].predicted.mean() > 0.93
    assert holdout[holdout.toxic == 0].predicted.mean() < 0.01


def test_quality_recall_and_false_positive_rate_on_holdout(spark, sample_dir):
    holdout = _join_holdout_labels(
        jobs.score_quality(spark, sample_dir), sample_dir, "labels", 0, of=5
    )
    assert (holdout.predicted == (holdout.score >= 0.3)).all()
    assert holdout[holdout.quality == 1].predicted.mean() > 0.97
    assert holdout[holdout.quality == 0].predicted.mean() < 0.1


def test_flags_mixed_language_and_non_alphabetic_texts(spark):
    langs = list(LANGUAGE_SYLLABLES)
    docs = table(
        spark,
        [(n, generate_text(n, 80, LANGUAGE_SYLLABLES[langs[n % 3]])) for n in range(60)]
        + EDGE_CASE_ROWS,
    )
    labels = [(n, langs[n % 3]) for n in range(60)] + [(9001, "aa"), (9004, None)]
    model = language.fit_language_model(
        docs, table(spark, labels, LANGUAGE_LABEL_SCHEMA)
    )
    monolingual = [
        generate_text(99, 200, syllables) for syllables in LANGUAGE_SYLLABLES.values()
    ]
    result = _score_texts(
        spark,
        model.identify,
        [*monolingual, f"{monolingual[0]} {monolingual[2]}"],
        "lang_score",
    )
    assert list(result.lang_pred.iloc[:3]) == langs
    assert list(result.lang_ambiguous.iloc[:4]) == [False, False, False, True]
    assert {result.lang_pred[3], result.lang_runner_up[3]} == {"aa", "cc"}
    assert list(result.index[result.lang_pred == "und"]) == [9001, 9002, 9003, 9006]


@pytest.mark.parametrize("n_languages", [2, 4, 7, 40])
def test_decoding_corrects_bit_errors(n_languages):
    codebook = language.codewords(n_languages)
    min_distance = min(
        (left != right).sum() for left, right in combinations(codebook, 2)
    )
    assert 2 * min_distance >= codebook.shape[1]
    corrupted = codebook.astype(float)
    corrupted[:, : (min_distance - 1) // 2] *= -1
    model = language.LanguageModel(
        (), codebook, None, None, None, np.ones(codebook.shape)
    )
    assert list(model.distances(corrupted).argmin(axis=1)) == list(range(n_languages))


def test_decoding_weights_bits_by_reliability():
    codebook = np.array([[1, 1, 1], [-1, -1, -1]])
    outputs = np.array([[1.0, -1.0, -1.0]])
    for reliability, expected_class in (([1 / 3] * 3, 1), ([0.8, 0.1, 0.1], 0)):
        model = language.LanguageModel(
            (), codebook, None, None, None, np.array([reliability] * 2)
        )
        assert model.distances(outputs).argmin() == expected_class


def test_kneser_ney_matches_worked_example():
    # Bigrams (0, 0), (0, 1) and (1, 1) occur 3, 1 and 2 times, so 0 has one predecessor and 1 has two.
    model = KneserNey(np.array([0, 1, 3]), np.array([3, 1, 2]), 2, np.array([0.5, 0.5]))
    p_zero = 0.25 / 3 + 0.5 * 0.5
    p_one = 1.25 / 3 + 0.5 * 0.5
    expected = [
        2.25 / 4 + 0.375 * p_zero,
        0.25 / 4 + 0.375 * p_one,
        0.375 * p_zero,
        0.625 + 0.375 * p_one,
    ]
    assert model.probabilities(np.arange(4)) == pytest.approx(expected)


@pytest.mark.parametrize("n_seen", [0, 40])
def test_kneser_ney_probabilities_sum_to_one_for_every_context(n_seen):
    rng = np.random.default_rng(0)
    ngrams = rng.choice(6**3, n_seen, replace=False)
    model = KneserNey(
        ngrams, rng.integers(1, 9, n_seen), 3, continuation_shares(ngrams, 6)
    )
    probabilities = model.probabilities(np.arange(6**3)).reshape(-1, 6)
    assert (probabilities > 0).all()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)


def test_toxicity_generalises_to_new_forms_and_phrases_at_any_length(spark):
    # "go away" is the synthetic toxic phrase; its individual words are also common in clean texts.
    clean = [
        insert_words(generate_text(n, 100), ["go", "away"] * 2, n) for n in range(300)
    ]
    toxic = [generate_toxic_text(n, 100) for n in range(300, 330)]
    toxic += [
        insert_words(generate_text(n, 100), ["go away"] * 4, n) for n in range(330, 350)
    ]
    docs = table(spark, [*enumerate(clean + toxic), *EDGE_CASE_ROWS])
    labels = [(n, int(n >= 300)) for n in range(350)] + [
        (9001, 0),
        (9004, None),
        (9006, 7),
    ]
    model = toxicity.fit_toxicity_model(docs, table(spark, labels, LABEL_SCHEMA))
    texts = [
        insert_words(generate_text(500, 80), ["“ZORKBRAIN”,", "zorkish!", "Zorky"]),
        insert_words(generate_text(501, 60), ["Go away!"] * 4),
        generate_text(502, 20_000) + " " + " ba la ".join(["grubwit"] * 900),
        insert_words(generate_text(503, 80), ["away", "go"]),
        insert_words(generate_text(504, 20_000), ["grubwit"]),
    ]
    result = _score_texts(spark, model.score, texts, "toxicity")
    assert list(result.index[result.toxicity >= 0.7]) == [0, 1, 2]


def test_quality_training_is_independent_of_partitioning(spark):
    # Low-quality texts are either all caps with exclamation marks or a single repeated word.
    def make_text(doc_id):
        clean = generate_text(doc_id, 60)
        return [clean, clean, clean.upper().replace(" ", "!! "), f"x{doc_id} " * 60][
            doc_id % 4
        ]

    docs = table(spark, [(n, make_text(n)) for n in range(200)] + EDGE_CASE_ROWS)
    labels = table(
        spark, [(n, int(n % 4 < 2)) for n in range(200)] + [(9001, 0)], LABEL_SCHEMA
    )
    model = quality.fit_quality_model(docs, labels, FAST_TRAINING_CONFIG)
    result = _score_texts(
        spark, model.score, map(make_text, range(400, 408)), "quality_score"
    )
    assert list(result.quality_score.iloc[:8] > 0.5) == [True, True, False, False] * 2
    refit_model = quality.fit_quality_model(
        docs.repartition(3), labels.repartition(2), FAST_TRAINING_CONFIG
    )
    assert (refit_model.embeddings == model.embeddings).all()


def test_feature_averaging_matches_between_training_and_scoring():
    features = quality._Features(
        pa.array(["", generate_text(1, 50), "a a a", " ", "é"]), 1000
    )
    values = np.random.default_rng(0).normal(size=1000)
    expected = [
        weights @ values[buckets] for buckets, weights in features.sparse_rows()
    ]
    np.testing.assert_allclose(features.average(values), expected, atol=1e-6)
    np.testing.assert_allclose(features.average(np.ones(1000)), [0, 1, 1, 0, 1])


def test_empty_training_set_gives_neutral_predictions(spark):
    docs = table(spark, [(1, "ba de")])
    empty_df = table(spark, [])
    labels = table(spark, [], LABEL_SCHEMA)
    assert (
        language.fit_language_model(empty_df, labels).identify(docs).first().lang_pred
        == "und"
    )
    assert (
        toxicity.fit_toxicity_model(empty_df, labels).score(docs).first().toxicity
        == 0.5
    )
    model = quality.fit_quality_model(empty_df, labels, FAST_TRAINING_CONFIG)
    assert model.score(docs).first().quality_score == 0.5
    assert model.score(empty_df).isEmpty()


def test_models_trained_on_single_class_predict_that_class(spark):
    docs = table(spark, [(n, generate_text(n, 20)) for n in range(20)])
    labels = table(spark, [(n, 0) for n in range(20)], LABEL_SCHEMA)
    assert (
        language.fit_language_model(docs, labels).identify(docs).first().lang_pred
        == "0"
    )
    assert toxicity.fit_toxicity_model(docs, labels).score(docs).first().toxicity < 0.1
    assert (
        quality.fit_quality_model(docs, labels, FAST_TRAINING_CONFIG)
        .score(docs)
        .first()
        .quality_score
        < 0.1
    )
