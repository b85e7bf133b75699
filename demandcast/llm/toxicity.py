"""Toxicity scoring with a small recurrent network over word and character features.

Each text is split into overlapping windows of words. A word is represented by its own embedding, if it is in the
vocabulary, concatenated with the mean embedding of its character trigrams, which also covers unseen spellings. A
bidirectional GRU with attention pooling scores every window. It is trained on document-level labels, using each
text's highest-scoring window. A final logistic regression combines the maximum window score with the number of
toxic windows, to distinguish an ambiguous word in a clean text from abuse.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.lineage import materialize, scratch_scope
from demandcast.llm import gru
from demandcast.llm.labels import sample_labelled_docs, wilson_lower_bound
from demandcast.llm.rows import text_or_empty
from demandcast.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    slice_by_bytes,
    sliding_uint64_view,
    expand_counts,
    slice_by_budget,
)
from demandcast.sources.folder import Folder

_TRIGRAM_BITS = 14
_WINDOWS_PER_BATCH = 512
_BYTES_PER_BATCH = 2**20
_LOGISTIC_STEPS = 500

# In standard errors. With tens of thousands of words tested, a lower threshold would be reached by chance.
_CONFIDENCE_Z_SCORE = 4.0


@dataclass(frozen=True)
class ToxicityOptions:
    """Hyperparameters for the network, windowing and training.

    Windows have ``window_words`` words and start every ``stride_words``. The network is trained on the full texts
    of at most ``max_examples`` labelled documents, for ``steps`` steps of ``batch_texts`` texts. The vocabulary is
    the ``max_vocabulary`` most frequent words with a document frequency of at least ``min_word_texts``. The loss
    assumes that a fraction ``label_noise`` of the labels is wrong.

    Training holds the examples in memory, so their total size is also capped at ``max_example_bytes``.
    """

    window_words: int = 64
    stride_words: int = 48
    embedding_size: int = 8
    hidden_size: int = 8
    max_vocabulary: int = 50_000
    min_word_texts: int = 2
    max_examples: int = 4_000
    max_example_bytes: int = 64 * 2**20
    steps: int = 250
    batch_texts: int = 32
    rate: float = 0.02
    embedding_rate: float = 0.3
    label_noise: float = 0.02
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError("Windows must advance, and leave no word out.")
        if not 0 <= self.label_noise < 0.5:
            raise ValueError("label_noise must be at least 0 and below one half.")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network. Row ``i + 1`` of the word embeddings belongs to the word with hash ``vocabulary[i]``."""

    options: ToxicityOptions
    vocabulary: np.ndarray
    weights: gru.Weights

    def save(self, folder: Folder) -> None:
        """Save the model to ``folder`` as JSON."""
        weights = {name: values.tolist() for name, values in self.weights.items()}
        payload = {
            "options": asdict(self.options),
            "vocabulary": self.vocabulary.tolist(),
            "weights": weights,
        }
        folder.write_json("toxicity.json", payload)

    @classmethod
    def load(cls, folder: Folder) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        payload = folder.read_json("toxicity.json")
        weights = {
            name: np.array(values) for name, values in payload["weights"].items()
        }
        return cls(
            ToxicityOptions(**payload["options"]),
            np.array(payload["vocabulary"], np.uint64),
            weights,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    options: ToxicityOptions = ToxicityOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the network on documents sampled by :func:`sample_labelled_docs`; label 1 means toxic.

    Training is skipped unless both classes are present. Every text then gets the same score, which reaches 0.5
    only if there are toxic examples. If the sample exceeds ``max_example_bytes``, its longest texts are dropped;
    texts are never truncated.
    """
    sample = sample_labelled_docs(
        docs, labels, options.max_examples, options.seed, id_col, text_col, label_col
    )
    examples = _collect_sample(sample, options.max_example_bytes)
    return _train(
        examples["text"].to_pylist(), examples["label"].to_numpy() == 1, options
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` column with a score from 0 to 1, aggregated over all windows of the text.

    The score depends only on the text, so equal texts get equal scores. A null or wordless text is scored as one
    window of padding. Only the model, whose size is bounded by its options, is broadcast, and there is no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.weights)
    )
    options = model.options

    @F.arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        vocabulary, weights = broadcast_model.value
        features = _summarize_window_scores(
            texts, pd.Index(vocabulary), weights, options
        )
        return pa.array(gru.sigmoid((features * weights["text"]).sum(axis=1)))

    return docs.withColumn(
        "toxicity", toxicity_udf(text_or_empty(text_col).cast("binary"))
    )


def _collect_sample(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the shortest examples that together fit in ``max_bytes``, sorted by ``draw``."""
    with scratch_scope():
        examples = materialize(
            sample.select("draw", "label", F.col("text").cast("binary"))
        )
        sizes = sorted(examples.select(F.length("text"), "draw").collect())
        cumulative_sizes = accumulate(size for size, _ in sizes)
        excluded_draws = [
            draw
            for (_, draw), total in zip(sizes, cumulative_sizes)
            if total > max_bytes
        ]
        return (
            examples.where(~F.col("draw").isin(excluded_draws))
            .toArrow()
            .sort_by("draw")
        )


class _WindowedTexts:
    """A batch of texts encoded as windows of word ids. The id after the last distinct word is the padding id."""

    def __init__(
        self, texts: Sequence[bytes], vocabulary: pd.Index, options: ToxicityOptions
    ) -> None:
        words = TokenizedTexts(texts)
        codes, hashes = pd.factorize(words.hashes())
        self.word_rows = vocabulary.get_indexer(hashes) + 1

        representatives = np.empty(len(hashes), np.int64)
        representatives[codes] = np.arange(len(codes))
        self.lengths = (words.ends - words.starts)[representatives]
        self.trigram_words, positions = expand_counts(self.lengths)
        trigram_centers = words.starts[representatives][self.trigram_words] + positions
        trigrams = sliding_uint64_view(words.data)[trigram_centers - 1] & np.uint64(
            0xFFFFFF
        )
        self.trigram_rows = (
            trigrams * HASH_MULTIPLIER >> np.uint64(64 - _TRIGRAM_BITS)
        ).view(np.int64)

        overflow_words = np.maximum(np.diff(words.firsts) - options.window_words, 0)
        self.window_counts = (
            1 + (overflow_words + options.stride_words - 1) // options.stride_words
        )
        self.window_texts, window_indices = expand_counts(self.window_counts)
        starts = words.firsts[self.window_texts] + window_indices * options.stride_words
        positions = np.add.outer(np.arange(options.window_words), starts)
        positions[positions >= words.firsts[self.window_texts + 1]] = len(codes)
        self.windows = np.append(codes, len(hashes))[positions]

    def embed(self, weights: gru.Weights) -> np.ndarray:
        """Return the input embedding of each distinct word, plus a zero row for padding."""
        trigram_vectors = weights["trigrams"].take(self.trigram_rows, 0)
        subword_vectors = np.add.reduceat(
            trigram_vectors, np.cumsum(self.lengths) - self.lengths
        )
        subword_vectors /= self.lengths[:, None]
        return np.pad(
            np.hstack([weights["words"].take(self.word_rows, 0), subword_vectors]),
            ((0, 1), (0, 0)),
        )

    def window_logits(self, weights: gru.Weights, embeddings: np.ndarray) -> np.ndarray:
        """Run the forward pass in batches and return the logit of every window."""
        batches = np.array_split(
            self.windows, -(-self.windows.shape[1] // _WINDOWS_PER_BATCH), axis=1
        )
        return np.concatenate(
            [gru.forward(weights, embeddings.take(batch, 0).mT) for batch in batches]
        )

    def worst_windows(self, logits: np.ndarray) -> np.ndarray:
        """Return the highest-scoring window of each text."""
        return self.windows[
            :,
            np.lexsort((logits, self.window_texts))[np.cumsum(self.window_counts) - 1],
        ]

    def move_embeddings(
        self, weights: gru.Weights, windows: np.ndarray, input_updates: np.ndarray
    ) -> None:
        """Apply the ``input_updates`` for ``windows`` to the underlying word and trigram embeddings, in place."""
        updates = np.zeros(
            (len(self.lengths) + 1, input_updates.shape[1]), input_updates.dtype
        )
        np.add.at(updates, windows, input_updates.mT)
        word_mask = updates[:-1].any(axis=1)
        word_updates, subword_updates = np.hsplit(updates[:-1], 2)
        np.add.at(weights["words"], self.word_rows[word_mask], word_updates[word_mask])
        trigram_mask = word_mask[self.trigram_words]
        word_ids = self.trigram_words[trigram_mask]
        np.add.at(
            weights["trigrams"],
            self.trigram_rows[trigram_mask],
            subword_updates[word_ids],
        )


def _train(
    texts: Sequence[bytes], is_toxic: np.ndarray, options: ToxicityOptions
) -> ToxicityModel:
    """Train with multiple-instance learning: score every window and compute the loss on each text's top window.

    Weights are float64. In float32, rounding errors accumulate over the steps until they change predictions.
    """
    rng = np.random.default_rng(options.seed)
    vocabulary, log_odds_ratios = _build_vocabulary(texts, is_toxic, options)
    weights = gru.init_weights(2 * options.embedding_size, options.hidden_size, rng)
    weights["trigrams"] = np.zeros((2**_TRIGRAM_BITS, options.embedding_size))
    weights["words"] = np.zeros((len(vocabulary) + 1, options.embedding_size))
    weights["words"][1:, 0] = log_odds_ratios
    weights["output_bias"] += np.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 2))

    optimizer = gru.Adam(options.rate)
    vocab_index = pd.Index(vocabulary)
    has_both_labels = 0 < is_toxic.sum() < len(texts)
    for step in range(options.steps if has_both_labels else 0):
        # Decay the learning rate linearly over the second half, so a late batch cannot undo earlier progress.
        lr_scale = min(2 - 2 * step / options.steps, 1)
        batch, sample_weights = _sample_balanced_batch(
            is_toxic, options.batch_texts, rng
        )
        windowed = _WindowedTexts([texts[row] for row in batch], vocab_index, options)
        embeddings = windowed.embed(weights)
        cache = gru.ForwardCache()
        windows = windowed.worst_windows(windowed.window_logits(weights, embeddings))
        logit_grads = _loss_gradients(
            gru.forward(weights, embeddings[windows].mT, cache),
            is_toxic[batch],
            options.label_noise,
        )
        weight_grads, input_grads = gru.backward(
            weights, cache, logit_grads * sample_weights
        )
        optimizer.step(weights, weight_grads, lr_scale)
        # Plain SGD keeps each embedding's update proportional to its gradient; Adam would overfit rare words.
        windowed.move_embeddings(
            weights, windows, -lr_scale * options.embedding_rate * input_grads
        )
    weights["text"] = np.array([0.0, 1.0, 0.0])
    if has_both_labels:
        features = _summarize_window_scores(
            pa.array(texts, pa.large_binary()), vocab_index, weights, options
        )
        weights["text"] = _fit_logistic(
            features, is_toxic, weights["text"], options.label_noise
        )
    return ToxicityModel(options, vocabulary, weights)


def _loss_gradients(
    logits: np.ndarray, is_toxic: np.ndarray, label_noise: float
) -> np.ndarray:
    """Return the log loss gradient for each logit, corrected for label noise (Patrini et al., CVPR 2017).

    The gradient is the predicted probability of toxicity minus the posterior given the observed label. A label that
    the network confidently contradicts thus contributes little, which avoids overfitting to the text's benign words.
    """
    label_log_odds = np.log((1 - label_noise) / label_noise) if label_noise else np.inf
    return gru.sigmoid(logits) - gru.sigmoid(
        logits + np.where(is_toxic, label_log_odds, -label_log_odds)
    )


def _summarize_window_scores(
    texts: pa.Array,
    vocabulary: pd.Index,
    weights: gru.Weights,
    options: ToxicityOptions,
) -> np.ndarray:
    """Return features per text: an intercept, the maximum window logit, and log1p of a soft count of toxic windows."""
    features = np.ones((len(texts), 3))
    for chunk in slice_by_bytes(texts, _BYTES_PER_BATCH):
        windowed = _WindowedTexts(texts[chunk].to_pylist(), vocabulary, options)
        # Matrix products round differently by position. Cast to float32 so scores do not depend on the batch.
        logits = windowed.window_logits(weights, windowed.embed(weights)).astype(
            np.float32
        )
        window_offsets = np.cumsum(windowed.window_counts) - windowed.window_counts
        features[chunk, 1] = np.maximum.reduceat(logits, window_offsets)
        features[chunk, 2] = np.log1p(
            np.add.reduceat(gru.sigmoid(logits) ** 2, window_offsets)
        )
    return features


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, prior: np.ndarray, label_noise: float
) -> np.ndarray:
    """Fit a logistic regression with a unit L2 penalty towards ``prior``. A Hessian bound prevents overshooting.

    Uses the network's noise-corrected loss; otherwise, clean texts mislabelled as toxic would inflate every score.
    """
    hessian_bound = features.T @ features / 4 + np.eye(len(prior))
    coefficients = prior.copy()
    for _ in range(_LOGISTIC_STEPS):
        logit_grads = _loss_gradients(features @ coefficients, is_toxic, label_noise)
        coefficients -= np.linalg.solve(
            hessian_bound, features.T @ logit_grads + coefficients - prior
        )
    return coefficients


def _sample_balanced_batch(
    is_toxic: np.ndarray, batch_size: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a class-balanced batch of indices, with sample weights that restore the true class proportions."""
    per_class = max(batch_size // 2, 1)
    class_indices = np.flatnonzero(is_toxic), np.flatnonzero(~is_toxic)
    sample_weights = np.repeat(
        [len(rows) / len(is_toxic) / per_class for rows in class_indices], per_class
    )
    return (
        np.concatenate([rng.choice(rows, per_class) for rows in class_indices]),
        sample_weights,
    )


def _build_vocabulary(
    texts: Sequence[bytes], is_toxic: np.ndarray, options: ToxicityOptions
) -> tuple[np.ndarray, ...]:
    """Return the vocabulary's word hashes and an initial embedding value for each word.

    The value is the log odds ratio between the Wilson lower bound on the toxic rate of texts containing the word and
    the base rate, clipped at zero. This lets the network find predictive words from a few dozen toxic texts.
    """
    word_hashes = [np.zeros(0, np.uint64)]
    toxic_flags = [np.zeros(0, bool)]
    for chunk in slice_by_budget(
        np.array([len(text) for text in texts], np.int64), _BYTES_PER_BATCH
    ):
        words = TokenizedTexts(texts[chunk])
        pairs = pd.DataFrame(
            {"word": words.hashes(), "text": expand_counts(np.diff(words.firsts))[0]}
        ).drop_duplicates()
        word_hashes.append(pairs["word"].to_numpy())
        toxic_flags.append(is_toxic[chunk][pairs["text"]])
    codes, hashes = pd.factorize(np.concatenate(word_hashes))
    doc_counts = np.bincount(codes)
    most_frequent = np.argsort(-doc_counts, kind="stable")[: options.max_vocabulary]
    selected = most_frequent[doc_counts[most_frequent] >= options.min_word_texts]
    if not 0 < is_toxic.sum() < len(texts):
        return hashes[selected], np.zeros(len(selected))
    base_rate = is_toxic.mean()
    toxic_counts = np.bincount(codes, np.concatenate(toxic_flags))
    lower_bounds = np.maximum(
        wilson_lower_bound(
            toxic_counts[selected], doc_counts[selected], _CONFIDENCE_Z_SCORE
        ),
        base_rate,
    )
    return hashes[selected], np.log(lower_bounds / (1 - lower_bounds)) - np.log(
        base_rate / (1 - base_rate)
    )
