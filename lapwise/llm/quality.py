"""Document quality classifier based on supervised subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. A document is
represented by the mean of its embeddings, which a softmax layer maps to class probabilities (Joulin
et al., "Bag of tricks for efficient text classification", 2017). Case and punctuation are
preserved because they are strong quality signals.

Training runs stochastic gradient descent (SGD) on several shards of the sample in parallel and
averages their parameters after each round. Shards are assigned by document id, so the model does
not depend on cluster size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.workspace import scratch_scope
from lapwise.llm.batches import chunk_texts, with_text_columns
from lapwise.llm.text import (
    to_list_array,
    hash_character_ngrams,
    hash_words_128,
    segment_sums,
    split_words,
)
from lapwise.llm.training import sample_labelled_documents

NGRAM_LENGTHS = (2, 3, 4)
N_CLASSES = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limit, model size and SGD schedule."""

    max_examples: int = 8_000
    n_buckets: int = 2**17
    dimensions: int = 8
    shards: int = 4
    rounds: int = 3
    steps_per_round: int = 3_000
    learning_rate: float = 2.0
    seed: int = 0


class _Features:
    """Hashed features for a chunk of texts.

    Each word contributes three equally weighted terms to its document's average: its unigram, the
    bigram ending at it, and the mean of its character n-grams.
    """

    def __init__(self, texts: pa.Array, n_buckets: int):
        self._n_buckets = n_buckets
        self._words = words = split_words(texts)
        hashes = hash_words_128(words.vocabulary)[:, 0][words.codes]
        previous = np.roll(hashes, 1) * (np.diff(words.rows, prepend=-1) == 0)
        # Keying a bigram by the difference of its hashes maps all doubled words to one bucket, so
        # consecutive repetition is detected regardless of the word.
        self._whole = [
            (key % n_buckets).view(np.int64) for key in (hashes, hashes - previous)
        ]
        self._ngrams = list(
            hash_character_ngrams(words.vocabulary, NGRAM_LENGTHS, n_buckets)
        )
        self._n_ngrams = sum(sizes for sizes, _ in self._ngrams)
        self._part = 1 / (3 * np.maximum(words.counts(), 1))

    def average(self, values: np.ndarray) -> np.ndarray:
        """Return each text's weighted average of per-bucket values, or zero if it has no words."""
        words = self._words
        ngram_sums = sum(
            segment_sums(values[buckets], sizes) for sizes, buckets in self._ngrams
        )
        word_sums = (ngram_sums / self._n_ngrams)[words.codes] + sum(
            values[ids] for ids in self._whole
        )
        return np.bincount(words.rows, word_sums, words.n_texts) * self._part

    def sparse_rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return a sparse vector per text: distinct buckets and their weights in ``average``."""
        words = self._words
        ngram_lists = [to_list_array(buckets, sizes) for sizes, buckets in self._ngrams]
        ends, rows = np.cumsum(words.counts()), []
        for start, stop, scale in zip(np.append(0, ends), ends, self._part):
            codes, counts = np.unique(words.codes[start:stop], return_counts=True)
            buckets = [ids[start:stop] for ids in self._whole]
            buckets += [lists.take(codes).flatten().to_numpy() for lists in ngram_lists]
            raw_weights = [np.ones(len(self._whole) * (stop - start))]
            raw_weights += [
                np.repeat(counts / self._n_ngrams[codes], n[codes])
                for n, _ in self._ngrams
            ]
            encoded = pa.array(
                np.concatenate(buckets).astype(np.int32)
            ).dictionary_encode()
            weights = scale * np.bincount(
                encoded.indices.to_numpy(), np.concatenate(raw_weights)
            )
            rows.append((encoded.dictionary.to_numpy(), weights.astype(np.float32)))
        return rows


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket embeddings and softmax weights, with the biases in the last row of ``output``."""

    embeddings: np.ndarray
    output: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``quality_score``, the probability of label 1.

        Null or blank text maps to the zero vector, so its score depends only on the biases.
        """
        # Averaging and the output layer are both linear, so one scalar per bucket is enough.
        weight_diff = (self.output[:, 1] - self.output[:, 0]).astype(np.float64)
        log_odds = self.embeddings @ weight_diff[:-1]
        bias = weight_diff[-1]

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            logits = _Features(texts, len(log_odds)).average(log_odds) + bias
            return [np.exp(-np.logaddexp(0, -logits))]

        return with_text_columns(docs, score_batch, "quality_score double")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the model on at most ``training.max_examples`` labelled documents.

    ``labels`` must have ``doc_id`` and ``label`` (1 for high quality, 0 for low); other values are
    ignored. With only one class, every text scores near that class. With no examples, every text
    scores 0.5.
    """
    labels = labels.select("doc_id", F.col("label").cast("int")).where(
        F.col("label").isin(0, 1)
    )
    # Initialize embeddings to zero so that features unseen in training contribute nothing.
    output = np.random.default_rng(training.seed).normal(
        size=(training.dimensions, N_CLASSES)
    )
    model = QualityModel(
        np.zeros((training.n_buckets, training.dimensions), np.float32),
        np.pad(output, ((0, 1), (0, 0))).astype(np.float32),
    )
    shard = F.pmod(F.hash("doc_id"), F.lit(training.shards))
    with scratch_scope():
        train_df = sample_labelled_documents(
            docs, labels, training.max_examples
        ).withColumn("shard", shard)
        shards = train_df.repartitionById(training.shards, "shard").groupBy("shard")
        for round_index in range(training.rounds):
            train_shard = partial(_run_sgd_round, model, training, round_index)
            shard_params = shards.applyInArrow(
                lambda table: train_shard(table),
                "shard int, embeddings binary, output binary",
            ).collect()
            if shard_params:
                _, embeddings, output = zip(*sorted(shard_params))
                model = QualityModel(
                    _average_matrices(embeddings, training.dimensions),
                    _average_matrices(output, N_CLASSES),
                )
    return model


def _average_matrices(matrices: tuple[bytes, ...], n_columns: int) -> np.ndarray:
    total = sum(np.frombuffer(matrix, np.float32) for matrix in matrices)
    return (total / len(matrices)).reshape(-1, n_columns)


def _run_sgd_round(
    model: QualityModel, training: TrainingConfig, turn: int, shard: pa.Table
) -> pa.Table:
    """Run SGD round ``turn`` on a shard, one document per step.

    The learning rate decays linearly to zero across all rounds.
    """
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    examples = [
        row
        for texts in chunk_texts(shard["text"].combine_chunks())
        for row in _Features(texts, training.n_buckets).sparse_rows()
    ]
    targets = np.eye(N_CLASSES, dtype=np.float32)[shard["label"].to_numpy()]
    order = np.random.default_rng([training.seed, turn]).permutation(len(examples))
    embeddings = model.embeddings.copy()
    output = model.output.copy()
    weights, biases = output[:-1], output[-1]
    for step in range(training.steps_per_round):
        progress = (turn + step / training.steps_per_round) / training.rounds
        example_index = order[step % len(order)]
        buckets, feature_weights = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = feature_weights @ vectors
        logits = hidden @ weights + biases
        error = np.exp(logits - np.logaddexp.reduce(logits)) - targets[example_index]
        error *= training.learning_rate * (1 - progress)
        embeddings[buckets] = vectors - np.outer(feature_weights, weights @ error)
        # The output layer is updated on every step, so it uses a lower learning rate.
        weights -= 0.05 * np.outer(hidden, error)
        biases -= 0.05 * error
    params = {"embeddings": [embeddings.tobytes()], "output": [output.tobytes()]}
    return pa.table({"shard": shard["shard"][:1], **params})
