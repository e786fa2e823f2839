"""A hidden Markov model over symbol sequences, with distributed Baum-Welch training.

Sequences are processed in batches, one time step at a time. Forward variables are rescaled at each
step (Rabiner, "A Tutorial on Hidden Markov Models", 1989) to prevent underflow at any length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playlake.llm.arrays import slice_by_size, lengths_to_offsets, ranges

# Maximum number of symbols per packed batch. A longer sequence gets its own trellis.
TRELLIS_SYMBOLS = 1 << 19

_N_REDUCE_TASKS = 64
_INITIAL_SELF_TRANSITION_PROB = 0.9
# Total pseudocount added to each state's emissions, spread by the overall symbol distribution.
_PRIOR_PSEUDOCOUNT = 500


@dataclass(frozen=True)
class _PackedSequences:
    """Complete sequences, sorted by descending length and packed in time-major order.

    The `symbols` for time step `t` start at `bounds[t]` and belong to a prefix of `rows`.
    """

    rows: np.ndarray
    symbols: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index into `rows` of the sequence that each symbol belongs to."""
        return ranges(np.zeros_like(self.bounds[1:]), np.diff(self.bounds))


@dataclass(frozen=True)
class MarkovModel:
    """HMM parameters: `start[state]`, `transition[from, to]` and `emission[symbol, state]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, sequences: pa.Array) -> pa.Array:
        """Return each sequence's log10 likelihood, marginalized over all state paths."""
        log_likelihoods = np.zeros(len(sequences))
        for packed in _pack_sequences(sequences):
            _, scales = self._forward(packed)
            log_likelihoods[packed.rows] = np.bincount(
                packed.owners(), np.log10(scales[:, 0])
            )
        return pa.array(log_likelihoods)

    def expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's expected start, transition and emission counts as a chunked matrix."""
        params = (self.start, self.transition, self.emission)
        float32_model = MarkovModel(*(param.astype(np.float32) for param in params))
        counts = None
        for batch in batches:
            for packed in _pack_sequences(batch["symbols"]):
                batch_counts = float32_model._forward_backward(packed)
                counts = batch_counts if counts is None else counts + batch_counts
        if counts is not None:
            parts = [part.tobytes() for part in np.array_split(counts, _N_REDUCE_TASKS)]
            yield pa.record_batch({"part": range(len(parts)), "counts": parts})

    def _forward(self, packed: _PackedSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state probabilities and the scaling factor for each symbol.

        The scaling factor is the symbol's probability given the preceding symbols.
        """
        trellis = self.emission.take(packed.symbols, axis=0)
        scales = np.empty_like(trellis[:, :1])
        ones = np.ones_like(self.start)[:, None]
        predicted = self.start[None, :]
        for start, stop in pairwise(packed.bounds.tolist()):
            alpha = trellis[start:stop]
            alpha *= predicted[: stop - start]
            alpha /= alpha.dot(ones, scales[start:stop])
            predicted = alpha.dot(self.transition)
        return trellis, scales

    def _forward_backward(self, packed: _PackedSequences) -> np.ndarray:
        trellis, scales = self._forward(packed)
        evidence = self.emission.take(packed.symbols, axis=0)
        evidence /= scales
        transition_sums = np.zeros(self.transition.shape)
        transition_t = self.transition.T.copy()
        for (next_stop, next_start), (_, start) in pairwise(
            pairwise(packed.bounds[::-1].tolist())
        ):
            next_evidence = evidence[next_start:next_stop]
            current = slice(start, start + next_stop - next_start)
            alpha = trellis[current]
            beta = next_evidence.dot(transition_t)
            transition_sums += alpha.T.dot(next_evidence)
            alpha *= beta
            evidence[current] *= beta
        emission_counts = [
            np.bincount(packed.symbols, gamma, len(self.emission))
            for gamma in trellis.T
        ]
        start_counts = trellis[: len(packed.rows)].sum(axis=0)
        return np.vstack(
            [
                start_counts,
                transition_sums * self.transition,
                np.transpose(emission_counts),
            ]
        )


def baum_welch(
    sequences: DataFrame,
    frequencies: np.ndarray,
    n_states: int,
    n_passes: int,
    seed: int = 0,
) -> MarkovModel:
    """Train an HMM on the complete sequences in `symbols`, a binary column of uint16 arrays.

    `frequencies` are the overall symbol weights and must be positive. Emissions are initialized as
    random perturbations of them, and states start with a high self-transition probability, so early
    passes can separate different kinds of text. In each pass, a task emits a single count matrix
    regardless of how much it has read, and the matrices are summed in chunks.
    """
    prior = (frequencies / frequencies.sum())[:, None]
    emission = prior * np.random.default_rng(seed).lognormal(
        size=(len(prior), n_states)
    )
    transition = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
    )
    model = _build_normalized_model(np.ones(n_states), transition, emission)
    schema = "part long, counts binary"
    for _ in range(n_passes):
        partial_counts = sequences.select("symbols").mapInArrow(
            model.expected_counts, schema
        )
        parts = sorted(
            partial_counts.groupBy("part")
            .applyInArrow(_sum_partial_counts, schema)
            .collect()
        )
        if not parts:
            break
        counts = np.frombuffer(b"".join(part.counts for part in parts)).reshape(
            -1, n_states
        )
        (start_counts,), transition_counts, emission_counts = np.split(
            counts, [1, 1 + n_states]
        )
        model = _build_normalized_model(
            start_counts + 1,
            transition_counts + 1,
            emission_counts + _PRIOR_PSEUDOCOUNT * prior,
        )
    return model


def _build_normalized_model(
    start: np.ndarray, transition: np.ndarray, emission: np.ndarray
) -> MarkovModel:
    return MarkovModel(
        start / start.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )


def _sum_partial_counts(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        np.frombuffer(part) for batch in batches for part in batch["counts"].to_pylist()
    )
    yield pa.record_batch({"part": [key[0].as_py()], "counts": [total.tobytes()]})


def _pack_sequences(sequences: pa.Array) -> Iterator[_PackedSequences]:
    """Pack non-empty sequences of similar length into batches that each fit one trellis."""
    symbols = np.frombuffer(b"".join(sequences.to_pylist()), np.uint16)
    lengths = pc.binary_length(sequences).to_numpy() // symbols.itemsize
    offsets = lengths_to_offsets(lengths)
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    for batch_slice in slice_by_size(lengths[order], TRELLIS_SYMBOLS):
        rows = order[batch_slice]
        time_steps = np.arange(lengths[rows[0]])
        n_active = np.searchsorted(-lengths[rows], -time_steps)
        sequence_indices = ranges(np.zeros_like(time_steps), n_active)
        symbol_indices = offsets[rows][sequence_indices] + np.repeat(
            time_steps, n_active
        )
        yield _PackedSequences(
            rows, symbols[symbol_indices].astype(np.intp), lengths_to_offsets(n_active)
        )
