"""A convolutional text classifier in NumPy.

Based on Kim, "Convolutional Neural Networks for Sentence Classification" (2014): filters of several
widths are convolved with word vectors, and their max-pooled activations feed a logistic output.

Each word is hashed to three slots: two for the full word and one for its stem. Its vector is the
sum of their learned embeddings, concatenated with a static channel holding each slot's log-odds in
the training set. That channel lets the model learn rare words from a few hundred examples. Training
uses leave-one-out log-odds, since words unique to one text would otherwise leak its label.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from emberline.llm.arrays import SpanHasher, sizes_to_offsets, concat_ranges
from emberline.llm.text import Words

SLOT_BITS = 20
SLOTS_PER_WORD = 3
STEM_LETTERS = 5
EMBEDDING_SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

BATCH_SIZE = 32
EPOCHS = 2
MIN_STEPS = 200
LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.3
# Smoothing pseudo-count per slot, split between the labels by the overall positive rate.
PRIOR_TEXTS = 8.0

_CHANNELS = EMBEDDING_SIZE + SLOTS_PER_WORD
_MAX_WIDTH = max(WIDTHS)


def hash_to_slots(words: Words) -> np.ndarray:
    """Return the hash slots of each word."""
    hasher = SpanHasher(words.points)
    mask = (1 << SLOT_BITS) - 1
    word_hashes = hasher(words.starts, words.ends)
    stem_hashes = hasher(
        words.starts, np.minimum(words.ends, words.starts + STEM_LETTERS)
    )
    hashes = [word_hashes, word_hashes >> SLOT_BITS, stem_hashes >> 2 * SLOT_BITS]
    return np.stack([(bits & mask).astype(np.int32) for bits in hashes], axis=1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class ConvNet:
    """Model parameters. `filters` are zero-padded to the maximum width; `output[-1]` is a bias."""

    embeddings: np.ndarray
    log_odds: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray

    def logits(self, words: Words) -> np.ndarray:
        """Return each text's positive-class logit. A text without words is scored as padding."""
        slots = hash_to_slots(words)
        return _Pass(self, slots, self.log_odds[slots], words.sizes).logits


class Examples:
    """Labelled texts encoded as hash slots, with each slot's document frequency per label."""

    def __init__(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> None:
        self.texts, self.labels = texts, labels
        self._holders = np.zeros((2, 1 << SLOT_BITS), np.float32)
        for slots, label in zip(texts, labels, strict=True):
            self._holders[label, slots.ravel()] += 1
        totals = self._holders.sum(axis=1) + 1
        self._prior = PRIOR_TEXTS * totals / totals.sum()

    def log_odds(self) -> np.ndarray:
        """Return each slot's smoothed log-odds ratio for the positive label, over all texts."""
        return self._log_odds(*self._holders)

    def run(self, net: ConvNet, indices: np.ndarray) -> "_Pass":
        """Run a forward pass over the texts at `indices`, using leave-one-out log-odds."""
        sizes = np.array([len(self.texts[i]) for i in indices])
        slots = np.concatenate([self.texts[i] for i in indices])
        targets = np.repeat(self.labels[indices], sizes).astype(np.float32)[:, None]
        loo_counts = (
            self._holders[0][slots] - (1 - targets),
            self._holders[1][slots] - targets,
        )
        return _Pass(net, slots, self._log_odds(*loo_counts), sizes)

    def _log_odds(self, negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
        return np.log(
            (1 + positives / self._prior[1]) / (1 + negatives / self._prior[0])
        )


def train(examples: Examples, indices: np.ndarray, seed: int = 0) -> ConvNet:
    """Minimise logistic loss on the examples at `indices` with Adam (sparse SGD for embeddings)."""
    rng = np.random.default_rng(seed)
    widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
    filter_mask = np.arange(_MAX_WIDTH * _CHANNELS) < widths[:, None] * _CHANNELS
    net = ConvNet(
        embeddings=np.zeros((1 << SLOT_BITS, EMBEDDING_SIZE), np.float32),
        log_odds=examples.log_odds(),
        filters=rng.standard_normal(filter_mask.shape, np.float32) * filter_mask / 5,
        biases=np.zeros(len(widths), np.float32),
        output=np.zeros(len(widths) + 1, np.float32),
    )
    # Initialise every other filter to detect words with high log-odds.
    net.filters[::2] /= 4
    net.filters[::2, EMBEDDING_SIZE:_CHANNELS] += 1 / SLOTS_PER_WORD
    net.biases[::2], net.output[:-1:2], net.output[-1] = -1, 0.2, -2

    dense_params = (net.filters, net.biases, net.output)
    moments = [np.zeros((2, *param.shape), np.float32) for param in dense_params]
    steps = max(MIN_STEPS, EPOCHS * len(indices) // BATCH_SIZE) if len(indices) else 0
    for step in range(1, steps + 1):
        batch = rng.choice(indices, min(BATCH_SIZE, len(indices)), replace=False)
        forward = examples.run(net, batch)
        logit_grads = (
            (sigmoid(forward.logits) - examples.labels[batch]) / len(batch)
        ).astype("f4")
        grads, slots, slot_grads = forward.backward(logit_grads)
        grads[0] *= filter_mask
        decay = min(1, 2 - 2 * step / (steps + 1))
        # Scale embedding updates to the equivalent of EPOCHS epochs so small samples don't overfit.
        scale = EPOCHS * len(indices) / (steps * BATCH_SIZE)
        np.subtract.at(
            net.embeddings, slots, decay * scale * EMBEDDING_LEARNING_RATE * slot_grads
        )
        for param, grad, (mean, mean_sq) in zip(
            dense_params, grads, moments, strict=True
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            denom = np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-6
            param -= decay * LEARNING_RATE * mean / (1 - 0.9**step) / denom
    return net


class _Pass:
    """A forward pass over a batch of texts, caching the values needed for backpropagation.

    Texts are concatenated with zero padding on both sides, so no filter window spans two texts.
    """

    def __init__(
        self, net: ConvNet, slots: np.ndarray, log_odds: np.ndarray, sizes: np.ndarray
    ) -> None:
        self._net, self._slots = net, slots
        self._bounds = sizes_to_offsets(sizes + 2 * _MAX_WIDTH)
        self._places = concat_ranges(self._bounds[:-1] + _MAX_WIDTH, sizes)
        self._vectors = np.zeros(
            (self._bounds[-1] + _MAX_WIDTH, _CHANNELS), net.embeddings.dtype
        )
        word_embeddings = sum(net.embeddings.take(column, axis=0) for column in slots.T)
        self._vectors[self._places] = np.hstack([word_embeddings, log_odds])
        self._responses = sum(
            weights @ self._vectors[shift : shift - _MAX_WIDTH].T
            for shift, weights in enumerate(np.hsplit(net.filters, _MAX_WIDTH))
        )
        max_responses = np.maximum.reduceat(
            self._responses, self._bounds[:-1], axis=1
        ).T
        self._pooled = np.maximum(max_responses + net.biases, 0)
        self.logits = (self._pooled @ net.output[:-1] + net.output[-1]).astype(
            np.float64
        )

    def backward(
        self, logit_grads: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return dense gradients (filters, biases, output), slots and their embedding gradients."""
        net = self._net
        response_grads = logit_grads[:, None] * net.output[:-1] * (self._pooled > 0)
        argmaxes = [
            self._responses[:, a:b].argmax(axis=1) + a
            for a, b in pairwise(self._bounds)
        ]
        positions = np.array(argmaxes)[:, :, None] + np.arange(_MAX_WIDTH)
        windows = self._vectors[positions].reshape(*response_grads.shape, -1)
        dense_grads = [
            np.einsum("tf,tfc->fc", response_grads, windows),
            response_grads.sum(axis=0),
            np.append(logit_grads @ self._pooled, logit_grads.sum()),
        ]
        vec_grads = (response_grads[:, :, None] * net.filters).reshape(
            *positions.shape, _CHANNELS
        )
        word_indices = np.full(len(self._vectors), -1)
        word_indices[self._places] = np.arange(len(self._places))
        is_word = word_indices[positions] >= 0
        slots = self._slots[word_indices[positions][is_word]]
        return dense_grads, slots, vec_grads[is_word][:, None, :EMBEDDING_SIZE]
