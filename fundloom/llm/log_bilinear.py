"""A log-bilinear model of symbol sequences, trained by noise-contrastive estimation (NCE).

The model follows Mnih and Hinton (2007) and the training follows Mnih and Teh (2012): the context
embeddings are projected linearly to a predicted vector, and each candidate is scored by its dot
product with that vector. The softmax is hierarchical: it predicts a block of classes, then a class
within the block, then a symbol within the class. Training only discriminates targets from noise.
Scoring normalises all three levels exactly, at a cost that grows with the cube root of the
vocabulary size.
"""

import math

import numpy as np

from fundloom.llm.arrays import is_run_start, sigmoid

_MAX_BATCH_SIZE = 2048
_SCORES_PER_CHUNK = 50_000
_MAX_SAFE_EXPONENT = 80


class ParameterLayout:
    """The softmax hierarchy and the row offsets of the model's vectors in one parameter table.

    Symbols are ordered by ``families``, then by descending frequency (``shares``). A class never
    spans families, and classes of more frequent symbols are smaller. A context embedding is the sum
    of the symbol and family vectors, so rare symbols benefit from the rest of their family.

    The table starts with the output vectors: symbols, classes and blocks. For each, ``parents``
    holds its parent row (-1 for a block), ``rivals`` the size of the sibling group it is normalised
    over, and ``first_rival`` the first row of that group.
    """

    def __init__(
        self, families: np.ndarray, shares: np.ndarray, context: int, dimensions: int
    ):
        sqrt_shares = np.sqrt(shares)
        fan_out = math.ceil(len(shares) ** (1 / 3) / 2)
        frequency_bins = np.floor(
            (sqrt_shares.cumsum() - sqrt_shares) / sqrt_shares.sum() * fan_out**2
        )
        classes = np.cumsum(is_run_start(families) | is_run_start(frequency_bins)) - 1
        blocks = np.arange(classes[-1] + 1) // math.isqrt(classes[-1] + 1)
        class_shares = np.bincount(classes, shares)
        block_shares = np.bincount(blocks, class_shares)
        sizes = (
            len(shares),
            len(class_shares),
            len(block_shares),
            len(shares),
            families[-1] + 1,
        )
        class_offset, self.as_block, self.as_context, self.as_family, self.positions = (
            np.cumsum(sizes)
        )
        self.shape = self.positions + context * dimensions, dimensions
        self.families, self.context = families, context

        self.shares = np.concatenate((shares, class_shares, block_shares))
        self.parents = np.r_[
            class_offset + classes, self.as_block + blocks, [-1] * len(block_shares)
        ]
        group_starts = np.flatnonzero(is_run_start(self.parents))
        group_sizes = np.diff(group_starts, append=len(self.parents))
        self.first_rival = group_starts.repeat(group_sizes)
        self.rivals = group_sizes.repeat(group_sizes)

    def initial(self, seed: int) -> np.ndarray:
        """Initialise a table to the unigram distribution. Output vectors end with their bias."""
        table = 0.1 * np.random.default_rng(seed).standard_normal(
            self.shape, np.float32
        )
        table[: len(self.families)] = table[self.as_context : self.as_family] = 0
        table[: self.as_context, -1] = np.log(
            self.shares / np.append(self.shares, 1)[self.parents]
        )
        table[self.positions :] = (
            np.tile(np.eye(self.shape[1]), (self.context, 1)) / self.context
        )
        return table

    def uses(self) -> np.ndarray:
        """Return the fraction of examples that use each row of the table."""
        symbol_shares = self.shares[: len(self.families)]
        projection_shares = np.ones(self.shape[0] - self.positions)
        sections = (
            self.shares,
            symbol_shares,
            np.bincount(self.families, symbol_shares),
            projection_shares,
        )
        return np.concatenate(sections, dtype=np.float32)

    def context_rows(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and family row indices whose vectors sum to each context embedding."""
        return self.as_context + contexts, self.as_family + self.families[contexts]

    def predict(
        self, table: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated embeddings and the predicted vector for each context."""
        symbol_vectors, family_vectors = (
            table.take(rows, axis=0) for rows in self.context_rows(contexts)
        )
        inputs = (symbol_vectors + family_vectors).reshape(len(contexts), -1)
        predicted = inputs @ table[self.positions :]
        predicted[:, -1] = 1
        return inputs, predicted

    def log_probabilities(
        self, table: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context."""
        order = np.sort(targets << 32 | np.arange(len(targets))).astype(np.int32)
        _, predicted = self.predict(table, contexts.take(order, axis=0))
        rows = targets[order]
        log_probs = np.zeros(len(targets))
        while rows[0] >= 0:
            log_probs += np.einsum("ij,ij->i", predicted, table.take(rows, axis=0))
            starts = np.flatnonzero(is_run_start(parents := self.parents[rows]))
            sibling_ranges = self.first_rival[rows[starts]], self.rivals[rows[starts]]
            log_probs = log_probs - _log_normalisers(
                predicted, starts, table, *sibling_ranges
            )
            rows = parents
        result = np.empty_like(log_probs)
        result[order] = log_probs
        return result


class AdagradTrainer:
    """Trains a copy of a table with row-wise Adagrad. ``squares`` accumulates squared gradients."""

    def __init__(
        self,
        layout: ParameterLayout,
        table: np.ndarray,
        accumulator: np.ndarray,
        learning_rate: float,
        seed: list[int],
    ):
        # Reset the dtype with a view: ``np.add.at`` is many times slower on an unpickled dtype.
        self.table = table.copy().view(np.float32)
        self.squares = accumulator.copy().view(np.float32)
        self._layout = layout
        self._rate = np.float32(learning_rate)
        self._random = np.random.default_rng(seed)
        self._batch_size = 128

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Run one shuffled pass over the examples, growing the batches as the step size decays."""
        order = self._random.permutation(len(targets))
        while len(order):
            batch = order[: self._batch_size]
            order = order[self._batch_size :]
            self._step(contexts.take(batch, axis=0), targets[batch])
            self._batch_size = min(self._batch_size + 32, _MAX_BATCH_SIZE)

    def _step(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Take an NCE step with uniform noise over siblings: one symbol, one class, all blocks."""
        layout, table = self._layout, self.table
        positives = np.stack((targets, layout.parents[targets]))
        n_siblings = layout.rivals[positives]
        negatives = layout.first_rival[positives] + (
            self._random.random(positives.shape) * n_siblings
        ).astype(int)
        rows = np.stack((positives, negatives))
        inputs, predicted = layout.predict(table, contexts)
        vectors = table.take(rows, axis=0)
        block_vectors = table[layout.as_block : layout.as_context]
        scores = np.einsum("abij,ij->abi", vectors, predicted)
        errors = sigmoid(scores + np.log(n_siblings, dtype=np.float32))
        errors[0] -= 1
        block_errors = sigmoid(predicted @ block_vectors.T)
        # The target block counts twice: as a negative like every other block, and as the positive.
        target_blocks = (
            np.arange(len(targets)),
            layout.parents[positives[1]] - layout.as_block,
        )
        block_errors[target_blocks] = 2 * block_errors[target_blocks] - 1

        grad_predicted = block_errors @ block_vectors + np.einsum(
            "abi,abij->ij", errors, vectors
        )
        grad_predicted[:, -1] = 0
        grad_inputs = (grad_predicted @ table[layout.positions :].T).reshape(
            -1, table.shape[1]
        )
        dense_rows = np.r_[
            layout.as_block : layout.as_context, layout.positions : len(table)
        ]
        self._descend(
            dense_rows,
            np.vstack((block_errors.T @ predicted, inputs.T @ grad_predicted)),
        )
        self._descend(np.stack(layout.context_rows(contexts)), grad_inputs)
        self._descend(rows, predicted, errors)

    def _descend(
        self, rows: np.ndarray, gradients: np.ndarray, scales: np.ndarray | None = None
    ) -> None:
        """Apply an Adagrad update to several sets of rows that share gradients, scaled per row."""
        rows = rows.reshape(-1, len(gradients))
        half_dim = gradients.shape[1] // 2
        scales = (np.ones_like(rows, "f4") if scales is None else scales).reshape(
            rows.shape
        )
        squared_grads = (
            scales**2 * np.einsum("ij,ij->i", gradients, gradients) / (2 * half_dim)
        )
        np.add.at(self.squares, rows.ravel(), squared_grads.ravel())
        step_sizes = -self._rate * scales / np.sqrt(self.squares.take(rows))
        # Viewing the floats as complex numbers adds two components at a time, which is much faster.
        updates = (
            step_sizes.astype(np.complex64)[:, None]
            * gradients.view(np.complex64).T.copy()
        )
        flat_indices = (rows * half_dim)[:, None] + np.arange(half_dim)[:, None]
        np.add.at(
            self.table.view(np.complex64).ravel(), flat_indices.ravel(), updates.ravel()
        )


def _log_normalisers(
    predicted: np.ndarray,
    starts: np.ndarray,
    table: np.ndarray,
    first_rows: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Compute the log-sum-exp of scores for each run of predicted vectors over its sibling rows.

    Training keeps scores close to log probabilities, so the exponentials rarely overflow or
    underflow float32. Those that do are recomputed in log space.
    """
    sums = np.empty(len(predicted), np.float32)
    ones = np.ones(sizes.max(), np.float32)
    predicted_base2 = predicted / np.float32(math.log(2))
    ends = np.append(starts[1:], len(predicted))
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        for start, end, first_row, size in np.column_stack(
            (starts, ends, first_rows, sizes)
        ).tolist():
            siblings, chunk_size = table[first_row : first_row + size].T.copy(), max(
                1, _SCORES_PER_CHUNK // size
            )
            for chunk in (
                slice(low, min(low + chunk_size, end))
                for low in range(start, end, chunk_size)
            ):
                scores = predicted_base2[chunk] @ siblings
                sums[chunk] = np.exp2(scores, out=scores) @ ones[:size]
        log_sums = np.log(sums)
    for unstable_index in np.flatnonzero(~(np.abs(log_sums) < _MAX_SAFE_EXPONENT)):
        run = starts.searchsorted(unstable_index, "right") - 1
        siblings = table[first_rows[run] : first_rows[run] + sizes[run]]
        log_sums[unstable_index] = np.logaddexp.reduce(
            siblings @ predicted[unstable_index]
        )
    return log_sums
