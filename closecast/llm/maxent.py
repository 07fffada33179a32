"""NumPy kernels for a hashed maximum-entropy language model with a hierarchical softmax.

Each vocabulary token maps to its own *output*. The outputs are split recursively into ``width``
*classes* of roughly equal probability mass until each class holds a single output. The model makes
one *choice* per level (Goodman, 2001; Morin and Bengio, 2005), so the number of classes grows with
the vocabulary while the cost per token is logarithmic. Logits start from the log frequencies of the
training text and add one weight row per context feature. Rows are looked up by feature hashing, so
the number of weights is fixed (Mikolov et al., 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from numpy.typing import ArrayLike

from closecast.llm import batches

BATCH_CHOICES = 4096

# Number of softmaxes that fit in the CPU cache while their weight rows are summed.
_CACHED_CHOICES = 1024
_ALIGNMENT = 128

# Upper levels with at most this many classes are computed once and cached for all texts.
_KEPT_CLASSES = 1 << 15


@dataclass(frozen=True)
class ModelShape:
    """Feature templates and weight dimensions: ``2 ** row_bits`` rows of ``width`` weights.

    Each entry of ``features`` lists the backward offsets of its context tokens: ``(1, 2)`` is a
    trigram context, and ``(2,)`` skips one token. ``class_features`` use each token's coarse output
    class instead, so rare tokens share statistics with their neighbours.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    width: int = 32
    row_bits: int = 17
    class_features: tuple[tuple[int, ...], ...] = ((1,),)

    def __post_init__(self):
        if self.width % 2:
            raise ValueError("The width has to be even.")

    def zero_weights(self) -> np.ndarray:
        return np.zeros((1 << self.row_bits, self.width), np.float32)

    def histories(
        self, outputs: np.ndarray, classes: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return a context hash per feature and token. Contexts never cross text boundaries."""
        token_ids = outputs.astype(np.uint64) + 1
        class_ids = classes.astype(np.uint64) + 1
        features = [(token_ids, lags) for lags in self.features]
        features += [(class_ids, lags) for lags in self.class_features]
        histories = np.empty((len(features), len(outputs)), np.uint64)
        for feature_idx, (symbols, lags) in enumerate(features):
            history = np.full(len(outputs), feature_idx + 1, np.uint64)
            for lag in lags:
                lagged = np.roll(symbols, lag)
                lagged[
                    batches.concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), lag))
                ] = 0
                history *= batches.HASH_MULTIPLIER
                history += lagged
            histories[feature_idx] = batches.mix64(history)
        return histories


@dataclass(frozen=True)
class Lexicon:
    """Output vocabulary, stored as the ``bounds`` and ``masses`` of equal-frequency runs."""

    bounds: np.ndarray
    masses: np.ndarray
    _upper: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def masses_of(self, outputs: np.ndarray) -> np.ndarray:
        runs = np.searchsorted(self.bounds, outputs, "right") - 1
        return (self.masses / np.diff(self.bounds))[runs]

    def quantiles(self, outputs: np.ndarray, n_bins: int) -> np.ndarray:
        """Return which of ``n_bins`` equal-mass bins each output starts in."""
        cum_mass = np.append(0, np.cumsum(self.masses))
        return (
            np.interp(outputs, self.bounds, cum_mass) * (n_bins / cum_mass[-1])
        ).astype(np.int64)

    def choices(
        self, unique_outputs: np.ndarray, inverse: np.ndarray, width: int
    ) -> tuple:
        """Trace each token's path through the class hierarchy.

        Returns the token, class and selected child of each choice, plus each class's hash and log
        priors. Below the cached upper levels, only visited classes are computed. ``inverse`` maps
        each token to its index in ``unique_outputs``, which must be sorted.
        """
        pending = np.arange(len(unique_outputs))
        levels = [*self._upper_levels(width)]
        paths = []
        class_offset = 0
        while True:
            edges, hashes, _ = levels[len(paths)]
            children = np.searchsorted(edges, unique_outputs[pending], "right") - 1
            paths.append(np.full(len(unique_outputs), -1))
            paths[-1][pending] = (
                children - children // (width + 1) + width * class_offset
            )
            class_offset += len(hashes)

            is_class = edges[children + 1] - edges[children] > 1
            pending = pending[is_class]
            if not len(pending):
                break
            if len(paths) == len(levels):
                children = batches.distinct(children[is_class])
                levels.append(self._level(edges[children], edges[children + 1], width))
        _, hashes, priors = zip(*levels)
        cells = np.stack(paths, axis=1).take(inverse, axis=0).ravel()
        valid_idx = np.flatnonzero(cells >= 0)
        cells = cells.take(valid_idx)
        classes = cells // width
        children = cells - classes * width
        return (
            valid_idx // len(paths),
            classes,
            children,
            np.concatenate(hashes),
            np.concatenate(priors),
        )

    def _upper_levels(self, width: int) -> list[tuple]:
        if width not in self._upper:
            levels = []
            starts = self.bounds[:1]
            stops = self.bounds[-1:]
            while 0 < len(starts) <= _KEPT_CLASSES:
                levels.append(self._level(starts, stops, width))
                edges = levels[-1][0].reshape(-1, width + 1)
                is_class = np.diff(edges) > 1
                starts = edges[:, :-1][is_class]
                stops = edges[:, 1:][is_class]
            self._upper[width] = levels
        return self._upper[width]

    def _level(
        self, starts: np.ndarray, stops: np.ndarray, width: int
    ) -> tuple[np.ndarray, ...]:
        """Return the child boundaries, hash and log priors of each given class."""
        edges, probs = self._split(starts[:, None], stops[:, None], width)
        hashes = batches.mix64(
            starts.view(np.uint64) * batches.HASH_MULTIPLIER + stops.view(np.uint64)
        )
        with np.errstate(divide="ignore"):
            return edges.ravel(), hashes, np.log(probs, out=probs)

    def _split(
        self, starts: np.ndarray, stops: np.ndarray, width: int
    ) -> tuple[np.ndarray, ...]:
        """Return each class's child boundaries and each child's fraction of the class mass.
        Only classes with fewer than ``width`` outputs have empty children.
        """
        steps = np.arange(width + 1)
        cum_mass = np.append(0, np.cumsum(self.masses))
        edges = starts + steps
        is_wide = (stops - starts > width).ravel()
        np.minimum(edges, stops, out=edges)
        low, high = (
            np.interp(ends[is_wide], self.bounds, cum_mass) for ends in (starts, stops)
        )
        ideal_edges = np.interp(
            low + (high - low) * steps / width, cum_mass, self.bounds
        ).round()
        clipped = np.clip(ideal_edges - steps, starts[is_wide], stops[is_wide] - width)
        edges[is_wide] = np.maximum.accumulate(clipped, axis=1) + steps
        probs = np.empty((len(edges), width), np.float32)
        for offset in range(0, len(edges), _CACHED_CHOICES):
            chunk = slice(offset, offset + _CACHED_CHOICES)
            low, high = np.searchsorted(
                self.bounds, edges[chunk].flat[[0, -1]], "right"
            )
            runs = slice(low - 1, high + 1)
            probs[chunk] = np.diff(
                np.interp(edges[chunk], self.bounds[runs], cum_mass[runs])
            )
            probs[chunk] /= probs[chunk].sum(axis=1, keepdims=True)
        return edges, probs


@dataclass(frozen=True)
class Predictor:
    """Model whose weights adjust the ``lexicon`` priors over the children of each class."""

    shape: ModelShape
    lexicon: Lexicon
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, shape: ModelShape, masses: np.ndarray, sizes: ArrayLike = 1
    ) -> "Predictor":
        """Create a unigram model that predicts each output in proportion to its mass.
        ``masses`` and ``sizes`` give the total mass and length of each equal-frequency run.
        """
        lexicon = Lexicon(
            batches.lengths_to_offsets(np.broadcast_to(sizes, masses.shape)), masses
        )
        return cls(shape, lexicon, shape.zero_weights())

    def working_copy(self) -> "Predictor":
        """Return a copy that can be trained without modifying this model."""
        return Predictor(self.shape, self.lexicon, _cache_aligned_copy(self.weights))

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state, weights=_cache_aligned_copy(state["weights"]))

    def log_probabilities(self, outputs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each output given its context."""
        log_probs = np.zeros(len(outputs))
        for tokens, _, exp_logits, totals, targets in self._softmaxes(outputs, bounds):
            np.add.at(
                log_probs,
                tokens,
                np.log(exp_logits.ravel()[targets] / totals).astype(float),
            )
        return log_probs

    def learn(
        self, outputs: np.ndarray, bounds: np.ndarray, row_counts: np.ndarray, lr: float
    ) -> None:
        """Take one gradient step per batch, in place. ``row_counts`` tracks usage per weight row.

        A row's learning rate decays with usage, so frequent features converge while rare ones keep
        learning.
        """
        width = self.shape.width
        key_dtype = np.min_scalar_type(len(row_counts) * BATCH_CHOICES)
        pair_idx = np.arange(BATCH_CHOICES * width // 2).reshape(BATCH_CHOICES, -1)
        weight_rows = _row_view(self.weights)
        for _, rows, exp_logits, totals, targets in self._softmaxes(outputs, bounds):
            grads = np.divide(exp_logits, -totals[:, None], out=exp_logits)
            grads.ravel()[targets] += 1
            for row_ids, counts, row_grads in _sum_gradients_by_row(
                grads, rows.astype(key_dtype), pair_idx
            ):
                row_counts[row_ids] = new_counts = row_counts.take(
                    row_ids
                ) + counts.astype(row_counts.dtype)
                step_sizes = (lr / (1 + lr * new_counts / 8)).astype(
                    row_grads.dtype, copy=False
                )
                for offset in range(0, len(row_ids), _CACHED_CHOICES):
                    chunk = slice(offset, offset + _CACHED_CHOICES)
                    updated = row_grads[chunk]
                    updated *= step_sizes[chunk].repeat(width).reshape(-1, width)
                    updated += self.weights.take(row_ids[chunk], axis=0, mode="clip")
                    weight_rows.put(
                        row_ids[chunk], updated.view(weight_rows.dtype), mode="clip"
                    )

    def _softmaxes(self, outputs: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield the token indices, weight rows per feature, exponentiated logits, softmax
        denominators and flat target indices for each batch of choices.
        """
        width = self.shape.width
        unique_outputs, inverse = batches.factorize_sorted(outputs)
        coarse_classes = self.lexicon.quantiles(unique_outputs, width**2).take(inverse)
        histories = self.shape.histories(outputs, coarse_classes, bounds)
        tokens, classes, children, hashes, priors = self.lexicon.choices(
            unique_outputs, inverse, width
        )
        ones = np.ones(width, np.float32)
        row_offsets = np.arange(BATCH_CHOICES) * width
        for start in range(0, len(tokens), BATCH_CHOICES):
            batch = slice(start, start + BATCH_CHOICES)
            features = histories.take(tokens[batch], axis=1, mode="clip")
            features += hashes[classes[batch]]
            features >>= 64 - self.shape.row_bits
            rows = features.view(np.int64)
            size = features.shape[1]
            exp_logits = np.empty((size, width), np.float32)
            totals = np.empty(size, np.float32)
            for offset in range(0, size, _CACHED_CHOICES):
                chunk = slice(offset, offset + _CACHED_CHOICES)
                logits = priors.take(
                    classes[batch][chunk], axis=0, out=exp_logits[chunk], mode="clip"
                )
                for row_ids in rows[:, chunk]:
                    logits += self.weights.take(row_ids, axis=0, mode="clip")
                totals[chunk] = (
                    np.exp(logits.clip(-40, 40, out=logits), out=logits) @ ones
                )
            yield tokens[batch], rows, exp_logits, totals, row_offsets[
                :size
            ] + children[batch]


def _cache_aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a copy aligned to CPU cache lines, so each row spans fewer of them."""
    buffer = np.empty(weights.nbytes + _ALIGNMENT, np.uint8)
    copy = np.ndarray(
        weights.shape, weights.dtype, buffer, -buffer.ctypes.data % _ALIGNMENT
    )
    copy[:] = weights
    return copy


def _row_view(matrix: np.ndarray) -> np.ndarray:
    """View each row as a single value, which is much faster to write than separate elements."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}")[:, 0]


def _sum_gradients_by_row(
    grads: np.ndarray, rows: np.ndarray, pair_idx: np.ndarray
) -> Iterator[tuple]:
    """Yield each feature's distinct weight rows in memory order, with their usage counts and
    summed gradients.

    The dtype of ``rows`` must fit a row index times ``BATCH_CHOICES``. ``pair_idx`` indexes a
    batch's column pairs in row-major order.
    """
    keys = np.sort(rows * BATCH_CHOICES + np.arange(len(grads), dtype=rows.dtype))
    rows = keys // BATCH_CHOICES
    choices = (keys - rows * BATCH_CHOICES).astype(np.intp)
    is_last = np.ones(rows.shape, bool)
    np.not_equal(rows[:, :-1], rows[:, 1:], out=is_last[:, :-1])
    for row_ids, choice_ids, last_mask in zip(rows.astype(np.intp), choices, is_last):
        (last_idx,), (other_idx,) = last_mask.nonzero(), (~last_mask).nonzero()
        groups = other_idx - np.arange(len(other_idx))
        sums = grads.take(choice_ids[last_idx], axis=0)
        addends = grads.take(choice_ids[other_idx], axis=0)
        # View as complex numbers to add two columns per operation.
        pairs = sums.view(np.complex64)
        addends = addends.view(np.complex64)
        np.add.at(pairs.ravel(), pair_idx.take(groups, axis=0).ravel(), addends.ravel())
        yield row_ids[last_idx], np.bincount(groups, minlength=len(last_idx)) + 1, sums
