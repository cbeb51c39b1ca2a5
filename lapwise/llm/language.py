"""Language identification with error-correcting output codes.

Each language has a codeword. Each bit splits the languages into two classes and has a binary naive
Bayes classifier over hashed character n-grams. A text is assigned the codeword nearest to the
classifier outputs, where each bit's loss is weighted by its training accuracy for that
language (Escalera, Pujol and Radeva, "On the decoding process in ternary error-correcting output
codes", 2010). Codewords differ in half of their bits, so decoding tolerates several bit errors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.workspace import scratch_scope
from lapwise.llm.batches import map_labelled_texts, with_text_columns
from lapwise.llm.text import Words, hash_character_ngrams, segment_sums, split_words
from lapwise.llm.training import sample_labelled_documents

UNDETERMINED = "und"
MAX_EXAMPLES = 20_000
MAX_LANGUAGES = 256
NGRAM_LENGTHS = (1, 2, 3, 4)
N_BUCKETS = 2**16
# A text is ambiguous if the ratio of second-nearest to nearest codeword distance is below this.
AMBIGUITY_RATIO = 3.0
# Probability mass per language that is spread uniformly over all buckets, for unseen n-grams.
_SMOOTHING = 0.01
# Outputs shrink towards zero for texts with about this many letters or fewer.
_MIN_LETTERS = 10
_LOSS_STEEPNESS = 3.0
_BITS_PER_STEP = 8


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with +1/-1 language codewords, per-bit n-gram weights and decoding parameters.

    ``centres`` and ``scales`` normalise each bit's typical outputs to 1 and -1. Each language's
    row of ``reliability`` sums to 1.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    centres: np.ndarray
    scales: np.ndarray
    reliability: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``lang_score`` (0 to 1), ``lang_runner_up`` and ``lang_ambiguous``.

        Texts that are null or have no letters are labelled ``und``, flagged as ambiguous and
        scored 0, as are all texts if the model has no languages. Ties go to the language that
        sorts first.
        """
        schema = "lang_pred string, lang_score double, lang_runner_up string"
        return with_text_columns(
            docs, self._columns, f"{schema}, lang_ambiguous boolean"
        )

    def distances(self, outputs: np.ndarray) -> np.ndarray:
        """Compute the weighted exponential loss of each text's outputs against each codeword."""
        logits = _LOSS_STEEPNESS * np.clip(outputs, -1.5, 1.5)
        pos_weights = self.reliability * (self.codewords > 0)
        return (
            np.exp(-logits) @ pos_weights.T
            + np.exp(logits) @ (self.reliability - pos_weights).T
        )

    def _columns(self, texts: pa.Array) -> list:
        margins, n_letters = _compute_margins(texts, self.weights)
        shrinkage = n_letters / (n_letters + _MIN_LETTERS)
        distances = self.distances(
            (margins - self.centres) / self.scales * shrinkage[:, None]
        )
        # Pad with two sentinel distances in case the model has fewer than two languages.
        distances = np.pad(distances, ((0, 0), (0, 2)), constant_values=1e100)
        top_two = np.argsort(distances, axis=1, kind="stable")[:, :2]
        nearest, second_nearest = np.take_along_axis(distances, top_two, axis=1).T
        is_identifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            False
        ) & bool(self.languages)
        best, runner_up = np.where(is_identifiable, top_two.T, len(self.languages))
        labels = pa.array([*self.languages, None, None], pa.string())
        return [
            labels.take(best).fill_null(UNDETERMINED),
            is_identifiable / (nearest[:, None] / distances).sum(axis=1),
            labels.take(runner_up),
            ~is_identifiable | (second_nearest < AMBIGUITY_RATIO * nearest),
        ]


def codewords(n_languages: int) -> np.ndarray:
    """Build codewords from Hadamard matrix rows, dropping constant and duplicate columns.

    The rows are chosen so that, for up to six languages, every possible binary split has a bit.
    """
    if n_languages < 2:
        return np.ones((n_languages, 1), np.int64)
    size = max(32, 1 << (n_languages - 1).bit_length())
    rows = np.array(sorted(range(size), key=int.bit_count)[:n_languages])
    bits = np.unique(np.bitwise_count(rows[:, None] & np.arange(size)) % 2, axis=1)
    return 1 - 2 * bits[:, bits.any(axis=0)].astype(np.int64)


def fit_language_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LanguageModel:
    """Fit the classifiers on at most ``max_examples`` documents, balanced across languages.

    ``labels`` has ``doc_id`` and the language as ``label``; null labels are ignored. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labels = labels.select("doc_id", F.col("label").cast("string"))
    with scratch_scope():
        examples = sample_labelled_documents(docs, labels, max_examples, balanced=True)
        distinct_labels = (
            examples.select("label").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(distinct_labels) > MAX_LANGUAGES:
            raise ValueError(f"Cannot tell more than {MAX_LANGUAGES} languages apart")
        languages = tuple(sorted(label for (label,) in distinct_labels))
        codebook = codewords(len(languages))
        counts = _sum_by_language(examples, languages, _count_ngrams, N_BUCKETS)
        weights = _compute_bit_weights(counts, codebook)

        def evaluate_classifiers(language: str, texts: pa.Array) -> np.ndarray:
            margins = _compute_margins(texts, weights)[0]
            is_correct = margins * codebook[languages.index(language)] > 0
            return (
                np.stack([np.ones_like(margins), margins, is_correct])
                .sum(axis=1)
                .ravel()
            )

        totals = _sum_by_language(
            examples, languages, evaluate_classifiers, 3 * codebook.shape[1]
        )
    n_texts, margin_sums, n_correct = np.split(totals, 3, axis=1)
    pos_mean, neg_mean = (
        (_language_shares_for_sign(codebook, sign) * margin_sums / n_texts).sum(axis=0)
        for sign in (1, -1)
    )
    accuracy = (n_correct + 1) / (n_texts + 2)
    return LanguageModel(
        languages,
        codebook,
        weights,
        centres=(pos_mean + neg_mean) / 2,
        scales=np.maximum((pos_mean - neg_mean) / 2, 1e-6),
        reliability=accuracy / accuracy.sum(axis=1, keepdims=True),
    )


def _sum_by_language(
    examples: DataFrame, languages: tuple, stats_fn, size: int
) -> np.ndarray:
    """Sum the vectors returned by ``stats_fn(language, texts)`` into one row per language."""

    def compute_sparse_stats(language: str, texts: pa.Array) -> dict:
        values = stats_fn(language, texts)
        return {"place": np.flatnonzero(values), "value": values[values != 0]}

    aggregated = (
        map_labelled_texts(examples, compute_sparse_stats, "place long, value double")
        .groupBy("label", "place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    rows = pc.index_in(
        aggregated["label"], pa.array(languages, aggregated["label"].type)
    ).to_numpy()
    totals = np.zeros((len(languages), size))
    totals[rows, aggregated["place"].to_numpy()] = aggregated["value"].to_numpy()
    return totals


def _extract_letters(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the words, plus the lowercase letters and letter count of each distinct word."""
    words = split_words(pc.utf8_lower(texts))
    letters = pc.replace_substring_regex(words.vocabulary, r"[^\pL\pM]+", "")
    return words, letters, pc.utf8_length(letters).to_numpy()


def _count_ngrams(language: str, texts: pa.Array) -> np.ndarray:
    words, letters, n_letters = _extract_letters(texts)
    word_counts = np.bincount(words.codes) * (n_letters > 0)
    counts = np.zeros(N_BUCKETS)
    for sizes, buckets in hash_character_ngrams(letters, NGRAM_LENGTHS, N_BUCKETS):
        counts += np.bincount(buckets, np.repeat(word_counts, sizes), N_BUCKETS)
    return counts


def _language_shares_for_sign(codebook: np.ndarray, sign: int) -> np.ndarray:
    """Return per-bit uniform weights over the languages whose bit equals ``sign``."""
    return (codebook == sign) / np.maximum((codebook == sign).sum(axis=0), 1)


def _compute_bit_weights(counts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Compute the positive-to-negative log-likelihood ratio for each n-gram bucket and bit."""
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    pos_probs, neg_probs = (
        freqs.T @ _language_shares_for_sign(codebook, sign) + _SMOOTHING / N_BUCKETS
        for sign in (1, -1)
    )
    return np.log(pos_probs / neg_probs).astype(np.float32)


def _compute_margins(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log odds per letter from every classifier, and its letter count."""
    words, letters, n_letters = _extract_letters(texts)
    ngrams = list(hash_character_ngrams(letters, NGRAM_LENGTHS, N_BUCKETS))
    n_words, totals = words.counts(), []
    for start in range(0, weights.shape[1], _BITS_PER_STEP):
        weight_chunk = np.ascontiguousarray(weights[:, start : start + _BITS_PER_STEP])
        word_scores = sum(
            segment_sums(weight_chunk.take(buckets, axis=0), sizes)
            for sizes, buckets in ngrams
        )
        word_scores = word_scores.astype(np.float64) * (n_letters > 0)[:, None]
        totals.append(segment_sums(word_scores.take(words.codes, axis=0), n_words))
    letters_per_text = np.bincount(words.rows, n_letters[words.codes], len(texts))
    return (
        np.hstack(totals) / np.maximum(letters_per_text, 1)[:, None],
        letters_per_text,
    )
