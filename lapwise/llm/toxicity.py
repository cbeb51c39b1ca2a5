"""Toxicity scores from two class-conditional Kneser-Ney language models.

One trigram model is fitted to toxic documents and one to non-toxic documents. A text's margin is
the difference between its per-word log-likelihoods, which Platt scaling converts to a score.

Toxic terms make up only a few percent of words and the toxic class is small, so sampling noise
from the other words would dominate the signal. To reduce it, the models share parameters:

- The vocabulary contains only terms (words, stems and bigrams) whose frequency differs
  significantly between the classes. All other words map to one shared out-of-vocabulary symbol.
  A word's probability given that symbol is the same in both models, so it cancels and is omitted.
- Each word maps to its highest-ranked form, so rare variants of a stem share the stem's counts.
- Both models back off to continuation counts pooled across the classes, so a term unseen in one
  class still gets a reasonable probability there.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.workspace import scratch_scope
from lapwise.llm.batches import map_labelled_texts, with_text_columns
from lapwise.llm.kneser_ney import KneserNey, continuation_shares
from lapwise.llm.text import (
    Words,
    to_code_points,
    combine_hashes,
    hash_words_128,
    lookup_indices,
    rolling_hashes,
    split_words,
)
from lapwise.llm.training import sample_labelled_documents

MAX_EXAMPLES = 50_000
NGRAM_ORDER = 3
STEM_LENGTHS = range(3, 9)
# Limit the model size and the data collected to the driver. The top-ranked entries are kept.
MAX_CANDIDATES = 200_000
MAX_VOCABULARY = 20_000
MAX_NGRAMS = 500_000
# Vocabulary selection thresholds: document frequency in the toxic class, toxic to non-toxic
# frequency ratio, and G statistic (24 corresponds to a p-value of about 1e-6).
MIN_DOCUMENTS = 3
MIN_RATIO = 20
MIN_G_STATISTIC = 24
MAX_USES_PER_DOCUMENT = 3
# Margins saturate at about this multiple of an out-of-vocabulary word's margin, so that extreme
# texts do not dominate the decision boundary.
_SATURATION = 3
_HISTOGRAM_STEP = 0.001
_SHARED_SYMBOL = 0
_ASCII_FOLDING = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: ranked term hashes, two language models and Platt scaling parameters."""

    vocabulary: np.ndarray
    toxic: KneserNey
    ordinary: KneserNey
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxicity``, from 0 to 1, and ``toxicity_margin``, in nats per word.

        Text that is null or has no words scores the same as a single out-of-vocabulary word.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            margins = self.margins(texts)
            return [
                _logistic(self.slope * self.saturated(margins) + self.intercept),
                margins,
            ]

        return with_text_columns(
            docs, score_batch, "toxicity double, toxicity_margin double"
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return toxic minus non-toxic log-likelihood per word, counting end-of-text as a word."""
        words, ngrams = _extract_symbol_ngrams(texts, self.vocabulary)
        ngrams = np.append(ngrams, np.full(len(texts), _SHARED_SYMBOL))
        rows = np.append(words.rows, np.arange(len(texts)))
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        toxic_log_prob, non_toxic_log_prob = (
            np.bincount(rows, np.log(model.probabilities(distinct))[indices])
            / np.bincount(rows)
            for model in (self.toxic, self.ordinary)
        )
        return toxic_log_prob - non_toxic_log_prob

    def saturated(self, margins: np.ndarray) -> np.ndarray:
        """Scale margins to [-1, 1] with tanh, preserving their order."""
        (baseline_margin,) = self.margins(pa.array([""]))
        return np.tanh(margins / (_SATURATION * abs(baseline_margin) or 1))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic, 0 for non-toxic; other values are
    ignored). With only one class, every text scores near that class. With no examples, every
    text scores 0.5.
    """
    labels = labels.select("doc_id", F.col("label").cast("int")).where(
        F.col("label").isin(0, 1)
    )
    with scratch_scope():
        examples = sample_labelled_documents(docs, labels, max_examples)
        vocabulary = _select_distinctive_terms(examples)
        ngram_counts = (
            map_labelled_texts(
                examples, partial(_count_ngrams, vocabulary), "ngram long, n long"
            )
            .groupBy("label", "ngram")
            .agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "label", "ngram")
            .limit(MAX_NGRAMS)
            .toArrow()
        )
        label, ngrams, counts = (column.to_numpy() for column in ngram_counts.columns)
        backoff = continuation_shares(ngrams, len(vocabulary) + 1)
        toxic_lm, non_toxic_lm = (
            KneserNey(
                ngrams[label == class_id],
                counts[label == class_id],
                NGRAM_ORDER,
                backoff,
            )
            for class_id in (1, 0)
        )
        return _calibrate(ToxicityModel(vocabulary, toxic_lm, non_toxic_lm), examples)


def _hash_terms(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, each distinct word's form hashes, and the bigram hash ending at each word.

    A word's forms are its stems (prefixes), shortest first, followed by the full word. Zero marks
    a missing stem or bigram. Case and punctuation are ignored.
    """
    folded = [
        text.translate(_ASCII_FOLDING) for text in texts.cast(pa.binary()).to_pylist()
    ]
    words = split_words(pa.array(folded, pa.binary()).view(pa.string()))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[\pP\p{Cf}]", ""
    )
    code_points, word_lengths = to_code_points(normalized)
    starts = np.cumsum(word_lengths) - word_lengths
    forms = []
    stem = np.zeros(len(normalized), np.uint64)
    for length in range(1, STEM_LENGTHS.stop):
        stem = combine_hashes(
            stem,
            np.append(code_points, np.uint32(0)).take(starts + length - 1, mode="clip"),
        )
        if length in STEM_LENGTHS:
            forms.append(stem * (word_lengths >= length))
    forms.append(hash_words_128(normalized)[:, 0])
    bigram_starts, hashes = rolling_hashes(forms[-1][words.codes], words.rows, 2)
    bigrams = np.zeros(len(words.codes), np.uint64)
    bigrams[bigram_starts + 1] = hashes
    return words, np.array(forms).view(np.int64), bigrams.view(np.int64)


def _extract_symbol_ngrams(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[Words, np.ndarray]:
    """Return the words and the integer-encoded symbol n-gram ending at each word."""
    words, forms, bigrams = _hash_terms(texts)
    form_indices = np.ma.masked_less(
        lookup_indices(vocabulary, forms.ravel()).reshape(forms.shape), 0
    )
    symbol_by_code = (
        (form_indices.min(axis=0) + 1).filled(_SHARED_SYMBOL).astype(np.int64)
    )
    bigram_indices = lookup_indices(vocabulary, bigrams)
    unigrams = symbol_by_code[words.codes]
    # Use a bigram only if both words are out of vocabulary, to avoid double-counting a term.
    use_bigram = (
        (bigram_indices >= 0)
        & (unigrams == _SHARED_SYMBOL)
        & (np.roll(unigrams, 1) == _SHARED_SYMBOL)
    )
    symbols = np.where(use_bigram, bigram_indices + 1, unigrams)
    ngrams = symbols.copy()
    for lag in range(1, NGRAM_ORDER):
        same_text = words.rows[lag:] == words.rows[:-lag]
        ngrams[lag:] += symbols[:-lag] * same_text * (len(vocabulary) + 1) ** lag
    return words, ngrams


def _count_ngrams(vocabulary: np.ndarray, label: int, texts: pa.Array) -> dict:
    ngrams, counts = np.unique(
        _extract_symbol_ngrams(texts, vocabulary)[1], return_counts=True
    )
    return {"ngram": ngrams, "n": counts}


def _count_term_frequencies(
    wanted: np.ndarray | None, label: int, texts: pa.Array
) -> dict:
    """Count documents and capped occurrences per term, restricted to ``wanted`` if given."""
    words, forms, bigrams = _hash_terms(texts)
    hashes = np.append(forms, bigrams)
    terms = np.unique(hashes[hashes != 0]) if wanted is None else wanted
    form_indices, bigram_indices = np.split(lookup_indices(terms, hashes), [forms.size])
    doc_freq, term_freq = np.zeros((2, len(terms)), np.int64)
    for indices in [
        *form_indices.reshape(forms.shape).take(words.codes, axis=1),
        bigram_indices,
    ]:
        is_match = indices >= 0
        term_doc_keys = (
            indices[is_match].astype(np.int64) * len(texts) + words.rows[is_match]
        )
        term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
        np.add.at(doc_freq, term_doc_keys // len(texts), 1)
        np.add.at(
            term_freq,
            term_doc_keys // len(texts),
            np.minimum(counts, MAX_USES_PER_DOCUMENT),
        )
    is_present = doc_freq > 0
    return {
        "expression": terms[is_present],
        "documents": doc_freq[is_present],
        "uses": term_freq[is_present],
    }


def _select_distinctive_terms(examples: DataFrame) -> np.ndarray:
    """Select terms that are overrepresented in the toxic class, ranked by G statistic.

    The small toxic class is counted first, so that only its candidate terms need to be counted
    in the large non-toxic class.
    """

    def count_terms(label: int, wanted: np.ndarray | None) -> DataFrame:
        counts = map_labelled_texts(
            examples.where(F.col("label") == label),
            partial(_count_term_frequencies, wanted),
            "expression long, documents long, uses long",
        )
        totals = [F.sum(name).alias(name) for name in ("uses", "documents")]
        return counts.groupBy("expression").agg(*totals)

    def sum_text_bytes(label: int) -> Column:
        return F.sum(F.when(F.col("label") == label, F.octet_length("text")))

    toxic_bytes, non_toxic_bytes = examples.agg(
        sum_text_bytes(1), sum_text_bytes(0)
    ).first()
    if not toxic_bytes or not non_toxic_bytes:
        return np.empty(0, np.int64)
    toxic_stats = (
        count_terms(1, None)
        .where(F.col("documents") >= MIN_DOCUMENTS)
        .orderBy(F.desc("uses"), "expression")
        .limit(MAX_CANDIDATES)
        .toArrow()
    )
    candidates = toxic_stats["expression"].to_numpy()
    toxic_freq = toxic_stats["uses"].to_numpy()
    non_toxic_stats = count_terms(0, candidates).toArrow()
    non_toxic_freq = np.zeros(len(candidates))
    non_toxic_freq[lookup_indices(candidates, non_toxic_stats["expression"])] = (
        non_toxic_stats["uses"].to_numpy()
    )

    pooled_rate = (toxic_freq + non_toxic_freq) / (toxic_bytes + non_toxic_bytes)
    g_statistic = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / (pooled_rate * class_bytes))
        for observed, class_bytes in (
            (toxic_freq, toxic_bytes),
            (non_toxic_freq, non_toxic_bytes),
        )
    )
    g_statistic[
        toxic_freq / toxic_bytes < MIN_RATIO * non_toxic_freq / non_toxic_bytes
    ] = 0
    top_indices = np.argsort(-g_statistic, kind="stable")[:MAX_VOCABULARY]
    return candidates[top_indices[g_statistic[top_indices] >= MIN_G_STATISTIC]]


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit Platt scaling parameters to a histogram of the examples' margins (Platt, 1999)."""

    def bin_margins(label: int, texts: pa.Array) -> dict:
        return {
            "step": np.rint(model.saturated(model.margins(texts)) / _HISTOGRAM_STEP)
        }

    histogram = (
        map_labelled_texts(examples, bin_margins, "step double")
        .groupBy("label", "step")
        .count()
        .toArrow()
        .sort_by([("label", "ascending"), ("step", "ascending")])
    )
    label, bins, counts = (column.to_numpy() for column in histogram.columns)
    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    smoothing = 1 / (np.bincount(label, counts, 2) + 2)
    targets = np.where(label == 1, 1 - smoothing[1], smoothing[0])
    inputs = np.column_stack([bins * _HISTOGRAM_STEP, np.ones(len(bins))])

    def log_loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return counts @ (np.logaddexp(0, logits) - targets * logits)

    weights = np.zeros(2)
    for _ in range(50):
        scores = _logistic(inputs @ weights)
        hessian = (inputs.T * counts * scores * (1 - scores)) @ inputs + 1e-9 * np.eye(
            2
        )
        newton_step = np.linalg.solve(hessian, inputs.T @ (counts * (scores - targets)))
        weights = min(
            (weights - newton_step / 2**halving for halving in range(12)), key=log_loss
        )
    return replace(model, slope=float(weights[0]), intercept=float(weights[1]))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
