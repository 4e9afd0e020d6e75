"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation.

The embeddings of the context words are projected linearly to a predicted vector, and each candidate
next word is scored by its dot product with that vector. The softmax is factored into a word class and
a word within the class (Baltescu and Blunsom, 2015), so exact normalization takes two small matrix
products. Scores are offsets from the unigram distribution, which is also the noise distribution. An
untrained model is therefore equivalent to the unigram model.
"""

import math
from itertools import pairwise

import numpy as np

from aftercare.llm import arrays

_GROUP_TOKENS = 32
_GROUPS_PER_STEP = 128
_SCORING_BATCH_SIZE = 1024


class WordClasses:
    """Bins words, indexed by descending count, into classes with roughly equal sums of square-root counts."""

    def __init__(self, counts: np.ndarray):
        sqrt_counts = np.sqrt(counts)
        bins = np.floor(
            (np.cumsum(sqrt_counts) - sqrt_counts)
            / sqrt_counts.sum()
            * math.sqrt(len(counts))
        )
        self.offsets = np.append(
            np.flatnonzero(arrays.run_start_mask(bins)), len(counts)
        )
        self.of_word = arrays.segment_ids(self.offsets).astype(np.uint16)
        self.words, self.count = len(counts), len(self.offsets) - 1
        class_counts = arrays.segment_sums(counts, self.offsets)
        priors = np.concatenate(
            [counts / class_counts[self.of_word], class_counts / counts.sum()]
        )
        self.log_shares = np.log(priors).astype(np.float32)
        self._cumulative = np.append(0, np.cumsum(counts))

    def draw(
        self, starts: np.ndarray, ends: np.ndarray, size: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample ``size`` word ids from each ``[start, end)`` range, weighted by count."""
        points = rng.uniform(
            self._cumulative[starts, None],
            self._cumulative[ends, None],
            (len(starts), size),
        )
        return (
            np.minimum(
                np.searchsorted(self._cumulative, points, "right"), ends[:, None]
            )
            - 1
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _log_softmax_at(
    outputs: np.ndarray, predicted: np.ndarray, targets: np.ndarray | int
) -> np.ndarray:
    logits = outputs @ predicted.T
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(predicted))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


class _Adagrad:
    """Row-wise Adagrad for gradient ascent. Each row's step size decays as its squared gradients accumulate."""

    def __init__(self, table: np.ndarray, rate: float):
        self._table = table
        self._rate = rate
        self._squares = np.ones(len(table), np.float32)

    def ascend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        sort_idx = np.argsort(
            rows.astype(np.min_scalar_type(len(self._table))), kind="stable"
        )
        run_starts = np.flatnonzero(arrays.run_start_mask(rows[sort_idx]))
        grad_sums = np.add.reduceat(gradients.take(sort_idx, axis=0), run_starts)
        rows = rows[sort_idx[run_starts]]
        self._squares[rows] += np.einsum("ij,ij->i", grad_sums, grad_sums)
        self._table[rows] += (
            grad_sums * (self._rate / np.sqrt(self._squares[rows]))[:, None]
        )


class LogBilinearModel:
    """A log-bilinear model whose weight matrices are views of one flat ``parameters`` array.

    ``inputs`` holds an embedding per word, plus a final one for start-of-text padding. ``outputs`` holds
    an embedding and a bias per word, then per class. ``mixing`` projects a context to a predicted vector.
    """

    def __init__(
        self,
        classes: WordClasses,
        history: int,
        dimensions: int,
        parameters: np.ndarray | None = None,
    ):
        self.classes = classes
        self.history = history
        self.dimensions = dimensions
        shapes = [
            (classes.words + 1, dimensions),
            (history * dimensions, dimensions),
            (classes.words + classes.count, dimensions + 1),
        ]
        offsets = arrays.lengths_to_offsets([math.prod(shape) for shape in shapes])
        if parameters is None:
            parameters = np.random.default_rng(0).normal(
                0, (history * dimensions) ** -0.5, offsets[-1]
            )
            parameters[offsets[-2] :] = 0
        self.parameters = parameters.astype(np.float32)
        self.inputs, self.mixing, self.outputs = map(
            np.reshape, np.split(self.parameters, offsets[1:-1]), shapes
        )

    def __reduce__(self):
        return type(self), (
            self.classes,
            self.history,
            self.dimensions,
            self.parameters,
        )

    def with_parameters(self, parameters: np.ndarray) -> "LogBilinearModel":
        """Return a model of the same shape with a copy of the given parameters."""
        return LogBilinearModel(self.classes, self.history, self.dimensions, parameters)

    def histories(self, word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the preceding word ids for each token, most recent first and padded at the start of each text."""
        context_ids = np.column_stack(
            [np.roll(word_ids, lag) for lag in range(1, self.history + 1)]
        )
        for lag in range(self.history):
            context_ids[offsets[:-1][np.diff(offsets) > lag] + lag, lag:] = (
                self.classes.words
            )
        return context_ids

    def predict(self, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings, and the predicted vectors with a trailing 1 for the bias."""
        context = self.inputs.take(histories, axis=0).reshape(len(histories), -1)
        predicted = np.ones((len(histories), self.dimensions + 1), np.float32)
        np.matmul(context, self.mixing, out=predicted[:, :-1])
        return context, predicted

    def log_probabilities(
        self, histories: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each word given its history, normalized over the vocabulary."""
        outputs = self.outputs.copy()
        outputs[:, -1] += self.classes.log_shares
        class_ids = self.classes.of_word[word_ids]
        sort_idx = np.argsort(class_ids, kind="stable")
        bounds = arrays.lengths_to_offsets(
            np.bincount(class_ids, minlength=self.classes.count)
        )
        log_probs = np.empty(len(word_ids), np.float32)
        for class_id, (start, end) in enumerate(pairwise(self.classes.offsets)):
            for batch_start in range(
                bounds[class_id], bounds[class_id + 1], _SCORING_BATCH_SIZE
            ):
                idx = sort_idx[
                    batch_start : min(
                        batch_start + _SCORING_BATCH_SIZE, bounds[class_id + 1]
                    )
                ]
                _, predicted = self.predict(histories.take(idx, axis=0))
                class_log_probs = _log_softmax_at(
                    outputs[self.classes.words :], predicted, class_id
                )
                log_probs[idx] = class_log_probs + _log_softmax_at(
                    outputs[start:end], predicted, word_ids[idx] - start
                )
        return log_probs


class Trainer:
    """Trains a model in place to distinguish the target word and its class from noise samples.

    Tokens are batched into same-class groups that share noise samples, so each step is a few matrix products.
    """

    def __init__(self, model: LogBilinearModel, noise_samples: int, rate: float):
        self._model = model
        self._noise_samples = noise_samples
        self._inputs = _Adagrad(model.inputs, rate)
        self._outputs = _Adagrad(model.outputs, rate)
        self._mixing = _Adagrad(model.mixing, rate / model.dimensions)

    def learn(
        self, histories: np.ndarray, word_ids: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one training pass over the tokens in random order."""
        shuffled_idx = rng.permutation(len(word_ids))
        class_ids = self._model.classes.of_word[word_ids[shuffled_idx]]
        class_sizes = np.bincount(class_ids)
        pad_idx = np.repeat(np.cumsum(class_sizes), -class_sizes % _GROUP_TOKENS)
        groups = np.insert(
            shuffled_idx[np.argsort(class_ids, kind="stable")], pad_idx, -1
        ).reshape(-1, _GROUP_TOKENS)
        groups = groups[rng.permutation(len(groups))]
        for start in range(0, len(groups), _GROUPS_PER_STEP):
            batch_idx = groups[start : start + _GROUPS_PER_STEP]
            self._step(
                histories.take(batch_idx.ravel(), axis=0),
                word_ids[batch_idx],
                batch_idx >= 0,
                rng,
            )

    def _step(
        self,
        histories: np.ndarray,
        word_ids: np.ndarray,
        is_valid: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        model, classes = self._model, self._model.classes
        context, predicted = model.predict(histories)
        predicted = predicted.reshape(*word_ids.shape, -1)
        group_class = classes.of_word[word_ids[:, 0]].astype(np.int64)
        starts = classes.offsets[group_class]
        ends = classes.offsets[group_class + 1]
        in_class_noise = classes.draw(starts, ends, self._noise_samples, rng)
        unigram_noise = classes.draw(
            np.zeros_like(starts),
            np.full_like(ends, classes.words),
            self._noise_samples,
            rng,
        )
        # Output rows shared by the whole group: the target class, then the noise classes and noise words.
        shared_rows = np.column_stack(
            [
                classes.words + group_class,
                classes.of_word[unigram_noise],
                in_class_noise,
            ]
        )
        shared_rows[:, 1 : 1 + self._noise_samples] += classes.words
        shared_emb = model.outputs.take(shared_rows, axis=0)
        target_emb = model.outputs.take(word_ids, axis=0)

        log_odds = np.float32(math.log(self._noise_samples))
        target_errors = (
            _sigmoid(log_odds - np.einsum("gtd,gtd->gt", predicted, target_emb))[
                ..., None
            ]
            * is_valid[..., None]
        )
        shared_errors = -_sigmoid(shared_emb @ predicted.swapaxes(1, 2) - log_odds)
        shared_errors[:, 0] += 1
        shared_errors *= is_valid[:, None]

        width = model.dimensions + 1
        grad_predicted = (
            target_errors * target_emb + shared_errors.swapaxes(1, 2) @ shared_emb
        ).reshape(-1, width)[:, :-1]
        grad_outputs = np.concatenate(
            [target_errors * predicted, shared_errors @ predicted], axis=1
        )
        self._outputs.ascend(
            np.hstack([word_ids, shared_rows]).ravel(), grad_outputs.reshape(-1, width)
        )
        self._inputs.ascend(
            histories.ravel(),
            (grad_predicted @ model.mixing.T).reshape(-1, model.dimensions),
        )
        self._mixing.ascend(np.arange(len(model.mixing)), context.T @ grad_predicted)
