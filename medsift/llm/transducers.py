"""Data-parallel execution of a deterministic transducer over the chunks of a long input.

A chunk's *state map* maps its entry state to its exit state. The maps are computed in parallel for
the reachable entry states, then composed with a parallel prefix scan to determine each chunk's
actual entry state.
"""

from collections.abc import Callable, Hashable

import numpy as np

CHUNK_SIZE = 128
START_STATE = 0

_LOOK_BACK = 16
_WINDOW = 1 << 20
_MAX_STATES = 250_000
_SLOT_BITS = 22

StepFunction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def transduce(
    step: StepFunction, symbols: np.ndarray, state: int = START_STATE
) -> tuple[np.ndarray, int]:
    """Return each symbol's output and the final state (valid only if the last chunk is full).

    ``step`` maps arrays of states and symbols to the next states and one output byte per symbol.
    """
    if not len(symbols):
        return np.zeros(0, np.uint8), state
    columns = (
        np.pad(symbols, (0, -len(symbols) % CHUNK_SIZE))
        .reshape(-1, CHUNK_SIZE)
        .T.copy()
    )
    chunks = columns.shape[1]
    # State mostly depends on recent input, so predict entry states from the previous chunk's tail.
    predicted_states, _ = _run(
        step, columns[-_LOOK_BACK:, :-1], np.full(chunks - 1, START_STATE)
    )

    # An entry packs a chunk index and state into one integer. Each exit is the next chunk's entry.
    pending = np.arange(chunks) << 32 | np.append(state, predicted_states)
    entries = np.zeros(0, np.int64)
    exits = []
    outputs = []
    while len(pending):
        states, emitted = _run(step, columns[:, pending >> 32], pending & 0xFFFFFFFF)
        entries = np.append(entries, pending)
        exits.append((pending >> 32) + 1 << 32 | states)
        outputs.append(emitted)
        pending = np.setdiff1d(exits[-1], entries)
        # States may never converge on periodic input, so speculate further ahead each round.
        lookahead = max(min(4 ** (len(exits) - 1), chunks // max(len(pending), 1)), 1)
        pending = np.setdiff1d(pending[:, None] + (np.arange(lookahead) << 32), entries)
        pending = pending[pending >> 32 < chunks]

    exits = np.concatenate(exits)
    order = np.argsort(entries)
    path = _prefix_scan(
        order.take(np.searchsorted(entries[order], exits), mode="clip"), chunks
    )
    return np.hstack(outputs).T[path].ravel()[: len(symbols)], int(
        exits[path[-1]] & 0xFFFFFFFF
    )


def _run(
    step: StepFunction, columns: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    outputs = np.empty(columns.shape, np.uint8)
    for position, symbols in enumerate(np.ascontiguousarray(columns)):
        states, outputs[position] = step(states, symbols)
    return states, outputs


def _prefix_scan(successors: np.ndarray, chunks: int) -> np.ndarray:
    """Return the path from the first entry, composing the state maps by pointer doubling."""
    path = np.zeros(1, np.int64)
    while len(path) < chunks:
        path = np.append(path, successors[path])
        successors = successors[successors]
    return path[:chunks]


class LazyTransducer:
    """A transducer too large to enumerate, whose transitions are compiled on first use.

    ``transition_fn`` maps a state and a symbol to the next state and the output. Cached transitions
    are cleared when the tables reach their limits, which costs time but does not affect the output.
    """

    def __init__(
        self,
        start: Hashable,
        alphabet_size: int,
        transition_fn: Callable[..., tuple[Hashable, int]],
    ):
        self._alphabet = alphabet_size
        self._follow = transition_fn
        self._keys = np.empty(1 << _SLOT_BITS, np.int64)
        self._moves = np.empty(1 << _SLOT_BITS, np.uint32)
        self._states = [start]
        self._numbers = {start: START_STATE}
        self._drop_transitions()

    def outputs(self, symbols: np.ndarray) -> np.ndarray:
        """Return the output for each symbol of a single input sequence."""
        outputs = np.empty(len(symbols), np.uint8)
        state = self._states[START_STATE]
        for offset in range(0, len(symbols), _WINDOW):
            if len(self._states) > _MAX_STATES:
                self._states, self._numbers = self._states[:1], {
                    self._states[START_STATE]: START_STATE
                }
                self._drop_transitions()
            window = slice(offset, offset + _WINDOW)
            outputs[window], state_id = transduce(
                self._step, symbols[window], self._number(state)
            )
            state = self._states[state_id]
        return outputs

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up transitions in an open-addressing hash table, compiling any that are missing."""
        if self._transitions + len(states) > len(self._keys) // 2:
            self._drop_transitions()
        keys = states.astype(np.int64) * self._alphabet + symbols
        slots = keys * 0x1E3779B97F4A7C15 >> 64 - _SLOT_BITS & len(self._keys) - 1
        unresolved = np.flatnonzero(self._keys[slots] != keys)
        while len(unresolved):
            misses = unresolved[self._keys[slots[unresolved]] < 0]
            for slot, key in dict(
                zip(slots[misses].tolist(), keys[misses].tolist())
            ).items():
                self._compile(slot, key)
            unresolved = unresolved[self._keys[slots[unresolved]] != keys[unresolved]]
            slots[unresolved] = slots[unresolved] + 1 & len(self._keys) - 1
        transitions = self._moves[slots]
        return transitions >> 8, transitions.astype(np.uint8)

    def _compile(self, slot: int, key: int) -> None:
        state_id, symbol = divmod(key, self._alphabet)
        next_state, output = self._follow(self._states[state_id], symbol)
        self._moves[slot], self._keys[slot] = (
            self._number(next_state) << 8 | output,
            key,
        )
        self._transitions += 1

    def _number(self, state: Hashable) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _drop_transitions(self) -> None:
        self._keys.fill(-1)
        self._transitions = 0
