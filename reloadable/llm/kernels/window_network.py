"""A small neural network that predicts a token from its left and right context.

The context embeddings feed one hidden layer. The output is a two-level hierarchical softmax, first
over token classes and then within the class. Token ids are ordered by descending frequency and
class ``k`` starts at id k * k, so frequent tokens fall in small classes and are cheap to predict.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reloadable.llm.common.ragged import RaggedArray

# Windows per scoring batch. Bounds memory usage on very long texts.
_SCORING_BATCH_SIZE = 1024
# Classes per update, sized so that every pass over their weights stays in the CPU cache.
_UPDATE_CLASSES = 8
# Rows per block in matrix multiplications, also sized for cache locality.
_STRIP_SIZE = 256
_CACHE_LINE_BYTES = 64
# Up to this logit magnitude, sums of exponentials stay well within the float32 range.
_MAX_SAFE_LOGIT = 50

# Receives a slice of the flat parameter array and its gradients, which it may overwrite.
_GradientCallback = Callable[[slice, np.ndarray], None]


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. ``reach`` is the context size per side; id ``n_tokens`` is padding."""

    n_tokens: int
    reach: int
    embedding_size: int
    hidden_size: int

    @property
    def n_classes(self) -> int:
        return math.isqrt(self.n_tokens - 1) + 1

    @property
    def layers(self) -> list[tuple[int, int]]:
        """Shapes of the embeddings, hidden weights, hidden bias and output weights with bias."""
        return [
            (self.n_tokens + 1, self.embedding_size),
            (2 * self.reach * self.embedding_size, self.hidden_size),
            (1, self.hidden_size),
            (self.n_tokens + self.n_classes, self.hidden_size + 1),
        ]

    def windows(self, tokens: RaggedArray) -> np.ndarray:
        """Return one context window per token, centred on that token."""
        positions = np.arange(len(tokens.values)) + self.reach * tokens.owners
        length = len(tokens.values) + self.reach * (len(tokens) + 2) + 1
        padded = np.full(length, self.n_tokens, np.int32)
        padded[positions + self.reach] = tokens.values
        return sliding_window_view(padded, 2 * self.reach + 1)[positions]


class WindowNetwork:
    """A network whose layers are views into one flat ``parameters`` array (zeros by default)."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray | None = None):
        ends = np.cumsum([rows * columns for rows, columns in shape.layers])
        self.shape = shape
        self.parameters = (
            np.zeros(ends[-1], np.float32) if parameters is None else parameters
        )
        chunks = zip(np.split(self.parameters, ends[:-1]), shape.layers, strict=True)
        self.embeddings, self.hidden, self.hidden_bias, self.output = (
            chunk.reshape(layer_shape) for chunk, layer_shape in chunks
        )
        class_ends = [*np.arange(1, shape.n_classes) ** 2, shape.n_tokens]
        *self._within_class, self._of_classes = np.split(self.output, class_ends)
        self._transposed = [weights.T for weights in self._within_class]

    def __reduce__(self) -> tuple:
        return WindowNetwork, (self.shape, self.parameters)

    @classmethod
    def untrained(
        cls, shape: NetworkShape, counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Randomly initialize a network to approximate the unigram distribution of ``counts``."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.3, network.embeddings.shape)
        network.hidden[:] = rng.normal(
            0, len(network.hidden) ** -0.5, network.hidden.shape
        )
        network.output[:, :-1] = rng.normal(0, 0.02, network.output[:, :-1].shape)
        token_probs = (counts + 1) / (counts + 1).sum()
        class_probs = np.add.reduceat(token_probs, np.arange(shape.n_classes) ** 2)
        network.output[:, -1] = np.log(np.concatenate([token_probs, class_probs]))
        return network

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the log-probability of each window's centre token given its context."""
        result = np.zeros(len(windows))
        centres = windows[:, self.shape.reach].astype(
            np.min_scalar_type(self.shape.n_tokens)
        )
        order = centres.argsort(kind="stable")
        for start in range(0, len(order), _SCORING_BATCH_SIZE):
            batch = order[start : start + _SCORING_BATCH_SIZE]
            targets, _, _, states = self._encode(windows.take(batch, axis=0))
            classes = np.sqrt(targets).astype(np.int32)
            class_logits = self._class_logits(states)
            token_logits, _ = self._token_logits(states, classes)
            scores = class_logits[classes, np.arange(len(batch))]
            scores += token_logits.values[
                token_logits.bounds[:-1] + targets - classes**2
            ]
            scores -= np.log(np.exp(class_logits, out=class_logits).sum(axis=0))
            scores -= np.log(
                np.add.reduceat(np.exp(token_logits.values), token_logits.bounds[:-1])
            )
            result[batch] = scores
        return result

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood summed over ``windows``."""
        grads = WindowNetwork(self.shape, np.zeros_like(self.parameters))
        token_ids, embedding_grads = _BackwardPass(self).run(
            windows, grads.parameters.__setitem__
        )
        grads.embeddings[token_ids] = embedding_grads
        return grads.parameters

    def train(self, windows: np.ndarray, batch_size: int, learning_rate: float) -> None:
        """Run one epoch of AdaGrad over ``windows`` in the given order."""
        model = WindowNetwork(self.shape, _aligned_copy(self.parameters))
        accumulators = WindowNetwork(
            self.shape, _aligned_copy(np.ones_like(self.parameters))
        )
        backward = _BackwardPass(model)
        scratch = _aligned_copy(self.parameters)
        tables = model.embeddings, accumulators.embeddings
        # Viewing each row as a single scalar makes the write-back several times faster.
        row_dtype = np.dtype((np.void, self.embeddings[0].nbytes))

        def apply_gradients(span: slice, grads: np.ndarray) -> None:
            values = model.parameters[span]
            sum_squares = accumulators.parameters[span]
            _adagrad_step(values, grads, sum_squares, scratch, learning_rate)

        for start in range(0, len(windows), batch_size):
            token_ids, grads = backward.run(
                windows[start : start + batch_size], apply_gradients
            )
            # Sparse update: the embeddings of all other tokens have zero gradient.
            values, sum_squares = (
                table.take(token_ids, axis=0).ravel() for table in tables
            )
            _adagrad_step(values, grads.ravel(), sum_squares, scratch, learning_rate)
            for table, updated in zip(tables, (values, sum_squares), strict=True):
                table.view(row_dtype).put(token_ids, updated.view(row_dtype))
        self.parameters[:] = model.parameters

    def _encode(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the target tokens, context tokens, context embeddings and hidden states.

        Each state has a trailing 1, so its dot product with an output row includes the bias.
        """
        radius = self.shape.reach
        context = windows.take(
            [*range(radius), *range(radius + 1, 2 * radius + 1)], axis=1
        )
        inputs = self.embeddings.take(context, axis=0).reshape(len(windows), -1)
        preactivations = _blocked_matmul(inputs, self.hidden)
        preactivations += self.hidden_bias
        states = np.empty(
            (len(windows), self.shape.hidden_size + 1), preactivations.dtype
        )
        states[:, :-1], states[:, -1] = np.tanh(preactivations, out=preactivations), 1
        return windows[:, radius], context, inputs, states

    def _class_logits(self, states: np.ndarray) -> np.ndarray:
        """Return class logits that are safe to exponentiate, one column per window."""
        logits = self._of_classes @ states.T
        if _has_extreme_logits(logits):
            logits -= logits.max(axis=0)
        return logits

    def _token_logits(
        self, states: np.ndarray, classes: np.ndarray
    ) -> tuple[RaggedArray, dict]:
        """Return within-class logits that are safe to exponentiate. Input must be sorted by class.

        There are many small softmaxes, so they are packed as rows of one ragged array. Also returns
        a mapping from each class present to its slice of windows and its block of that array.
        """
        sizes = np.minimum(2 * classes + 1, self.shape.n_tokens - classes**2)
        logits = np.empty(sizes.sum(), states.dtype)
        ragged_logits = RaggedArray.of_lengths(logits, sizes)
        ends = np.append(np.flatnonzero(classes[1:] != classes[:-1]) + 1, len(classes))
        runs = (
            classes[ends - 1].tolist(),
            ends.tolist(),
            ragged_logits.bounds[ends].tolist(),
        )
        blocks, start, offset = {}, 0, 0
        for k, end, next_offset in zip(*runs, strict=True):
            rows = slice(start, end)
            block = logits[offset:next_offset].reshape(end - start, -1)
            states[rows].dot(self._transposed[k], block)
            blocks[k], start, offset = (rows, block), end, next_offset
        if _has_extreme_logits(logits):
            logits -= ragged_logits.spread(
                np.maximum.reduceat(logits, ragged_logits.bounds[:-1])
            )
        return ragged_logits, blocks


class _BackwardPass:
    """Computes a network's gradients one parameter slice at a time.

    All slices share one buffer. Each goes to the callback as soon as it is computed, while it and
    its parameters are still in the CPU cache. This avoids materializing the full gradient.
    """

    def __init__(self, network: WindowNetwork):
        self.network = network
        self._room, offset = _aligned_copy(network.parameters), network.embeddings.size

        def allocate_slice(
            *layers: np.ndarray,
        ) -> tuple[slice, np.ndarray, list[np.ndarray]]:
            """Return the slice of the next ``layers``, and flat and per-layer gradient views."""
            nonlocal offset
            ends = np.cumsum([layer.size for layer in layers]).tolist()
            chunks = zip(np.split(self._room, ends)[:-1], layers, strict=True)
            span, offset = slice(offset, offset + ends[-1]), offset + ends[-1]
            return (
                span,
                self._room[: ends[-1]],
                [buf.reshape(layer.shape) for buf, layer in chunks],
            )

        self._hidden = allocate_slice(network.hidden, network.hidden_bias)
        self._within_classes = {
            start: allocate_slice(
                *network._within_class[start : start + _UPDATE_CLASSES]
            )
            for start in range(0, network.shape.n_classes, _UPDATE_CLASSES)
        }
        self._of_classes = allocate_slice(network._of_classes)

    def run(
        self, windows: np.ndarray, emit: _GradientCallback
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pass layer gradients to ``emit``; return the distinct context tokens and their gradients.

        Parameters are not read after their gradients are emitted, so ``emit`` may update them.
        """
        network = self.network
        windows = windows.take(windows[:, network.shape.reach].argsort(), axis=0)
        targets, context, inputs, states = network._encode(windows)
        classes = np.sqrt(targets).astype(np.int32)
        state_grads = self._through_classes(states, classes, emit)
        state_grads += self._through_tokens(states, classes, targets, emit)
        state_grads *= np.subtract(1, np.square(states, out=states), out=states)
        preact_grads = state_grads[:, :-1]
        input_grads = _blocked_matmul(preact_grads, network.hidden.T)
        span, grads, (weight_grads, bias_grads) = self._hidden
        np.matmul(inputs.T, preact_grads, out=weight_grads)
        bias_grads[:] = np.ones(len(preact_grads), preact_grads.dtype) @ preact_grads
        emit(span, grads)
        return self._summed_by_token(context.ravel().astype(np.intp), input_grads)

    def _through_classes(
        self, states: np.ndarray, classes: np.ndarray, emit: _GradientCallback
    ) -> np.ndarray:
        """Emit the class softmax gradients and return the hidden state gradients.

        A window has fewer state values than logits, so softmax normalization is applied to those.
        """
        errors = self.network._class_logits(states)
        totals = np.exp(errors, out=errors).sum(axis=0)
        errors[classes, np.arange(len(classes))] -= totals
        scale = _reciprocals(totals, states.shape)
        span, grads, (class_grads,) = self._of_classes
        np.matmul(errors, states * scale, out=class_grads)
        scale *= _blocked_matmul(errors.T, self.network._of_classes)
        emit(span, grads)
        return scale

    def _through_tokens(
        self,
        states: np.ndarray,
        classes: np.ndarray,
        targets: np.ndarray,
        emit: _GradientCallback,
    ) -> np.ndarray:
        """Emit the within-class softmax gradients and return the hidden state gradients."""
        token_logits, blocks = self.network._token_logits(states, classes)
        errors = token_logits.values
        starts = token_logits.bounds[:-1]
        totals = np.add.reduceat(np.exp(errors, out=errors), starts)
        errors[starts + targets - classes**2] -= totals
        scale = _reciprocals(totals, states.shape)
        scaled_states = states * scale
        state_grads = np.zeros(states.shape, states.dtype)
        weights = self.network._within_class
        for first_class, (span, grads, grads_by_class) in reversed(
            self._within_classes.items()
        ):
            for k, weight_grads in enumerate(grads_by_class, first_class):
                # Token 0 is the only token in its class, so its gradient is always zero.
                if k and k in blocks:
                    rows, block = blocks[k]
                    block.T.dot(scaled_states[rows], weight_grads)
                    block.dot(weights[k], state_grads[rows])
                else:
                    weight_grads.fill(0)
            emit(span, grads)
        state_grads *= scale
        return state_grads

    def _summed_by_token(
        self, tokens: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ``tokens`` and the sum of ``vectors`` for each."""
        cell_dtype, cell_indices = self._embedding_cells
        is_present = np.zeros(len(cell_indices), bool)
        is_present[tokens] = True
        token_ids = np.flatnonzero(is_present)
        token_to_row = np.empty(len(cell_indices), np.intp)
        token_to_row[token_ids] = np.arange(len(token_ids))
        sums = np.zeros(
            (len(token_ids), self.network.shape.embedding_size), vectors.dtype
        )
        indices = cell_indices.take(token_to_row[tokens], axis=0).ravel()
        np.add.at(
            sums.ravel().view(cell_dtype), indices, vectors.ravel().view(cell_dtype)
        )
        return token_ids, sums

    @cached_property
    def _embedding_cells(self) -> tuple[np.dtype, np.ndarray]:
        """The dtype used to scatter-add embeddings, and each row's indices in the flat table.

        Even-sized embeddings are viewed as complex numbers to add two values at a time.
        """
        table = self.network.embeddings
        if self.network.shape.embedding_size % 2 == 0:
            table = table.view(np.result_type(table, np.complex64))
        return table.dtype, np.arange(table.size).reshape(table.shape)


def _adagrad_step(
    values: np.ndarray,
    grads: np.ndarray,
    sum_squares: np.ndarray,
    scratch: np.ndarray,
    lr: float,
) -> None:
    """Apply one AdaGrad step in place, overwriting ``grads`` and the start of ``scratch``."""
    scratch = np.square(grads, out=scratch[: len(grads)])
    sum_squares += scratch
    grads *= lr
    grads /= np.sqrt(sum_squares, out=scratch)
    values -= grads


def _aligned_copy(array: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that no SIMD access spans two cache lines."""
    buffer = np.empty(array.nbytes + _CACHE_LINE_BYTES, np.uint8)
    copy = np.ndarray(
        array.shape, array.dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    copy[:] = array
    return copy


def _blocked_matmul(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``rows @ weights``, in blocks if the row count is a multiple of the block size."""
    if len(rows) % _STRIP_SIZE:
        return rows @ weights
    blocks = rows.reshape(-1, _STRIP_SIZE, rows.shape[1])
    return (blocks @ np.ascontiguousarray(weights)).reshape(len(rows), -1)


def _has_extreme_logits(logits: np.ndarray) -> bool:
    return max(logits.max(), -logits.min()) > _MAX_SAFE_LOGIT


def _reciprocals(totals: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Repeat ``1 / total`` across each row. This is faster than broadcasting along short rows."""
    return (1 / totals).repeat(shape[1]).reshape(shape)
