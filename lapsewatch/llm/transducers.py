"""Data-parallel execution of a deterministic transducer over chunks of its input.

Each chunk defines a map from start state to end state. Composing these maps with a prefix scan
gives every chunk's actual start state (Mytkowicz, Musuvathi and Schulte 2014). There are too many
states to enumerate, so a chunk's map only covers the state predicted from the symbols just before
it, plus every end state in the previous chunk's map.
"""

from collections.abc import Callable, Hashable

import numpy as np

TransitionFunction = Callable[[Hashable, int], tuple[Hashable, int]]

CHUNK_SIZE = 128
LOOK_BACK = 16

# The transition cache is cleared above this size, which bounds memory without affecting results.
MAX_TRANSITIONS = 1 << 20

_SYMBOL_BITS, _SLOT_BITS = 9, 22
_SYMBOLS_PER_SCAN = 1 << 19
_EMPTY_SLOT = 0xFFFFFFFF


class Transducer:
    """A transducer whose transition table is compiled lazily from ``transition_fn``.

    ``transition_fn`` takes a state and a symbol below 512, and returns the next state and an
    integer output.
    """

    def __init__(self, start: Hashable, transition_fn: TransitionFunction) -> None:
        self._start, self._rule = start, transition_fn
        self._forget()

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Run from the start state and return the output emitted for each symbol."""
        outputs = np.empty(len(symbols), self._outputs.dtype)
        state = self._start
        for offset in range(0, len(symbols), _SYMBOLS_PER_SCAN):
            if self._compiled > MAX_TRANSITIONS:
                self._forget()
            transitions = self._scan(
                self._number(state), symbols[offset : offset + _SYMBOLS_PER_SCAN]
            )
            outputs[offset : offset + len(transitions)] = self._outputs.take(
                transitions
            )
            state = self._states[self._targets[transitions[-1]]]
        return outputs

    def _forget(self) -> None:
        self._states, self._numbers, self._compiled = [self._start], {self._start: 0}, 0
        self._keys = np.full(1 << _SLOT_BITS, _EMPTY_SLOT, np.uint32)
        self._targets = np.zeros(1 << _SLOT_BITS, np.uint32)
        self._outputs = np.zeros(1 << _SLOT_BITS, np.uint16)

    def _number(self, state: Hashable) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _scan(self, state: int, symbols: np.ndarray) -> np.ndarray:
        """Return the table slot of the transition taken on each symbol."""
        chunks = np.pad(symbols, (0, -len(symbols) % CHUNK_SIZE)).reshape(
            -1, CHUNK_SIZE
        )
        look_back_paths = self._walk(
            np.zeros(len(chunks) - 1, np.uint32), chunks[:-1, -LOOK_BACK:]
        )
        predicted_states = np.insert(self._targets[look_back_paths[:, -1]], 0, state)
        paths, path_by_entry, next_entry = self._chunk_maps(chunks, predicted_states)
        # Pointer jumping: after k iterations, ``next_entry`` composes 2 ** k consecutive maps.
        entries = np.zeros(1, np.intp)
        while len(entries) < len(chunks):
            entries = np.append(entries, next_entry[entries])
            next_entry = next_entry[next_entry]
        return paths[path_by_entry[entries[: len(chunks)]]].ravel()[: len(symbols)]

    def _chunk_maps(
        self, chunks: np.ndarray, predicted_states: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct transition paths, and each map entry's path index and next entry.

        Entry ``i`` is chunk ``i`` in its predicted start state. Entries for other start states are
        numbered after these.
        """
        paths = [self._walk(predicted_states, chunks)]
        end_states, predicted = (
            self._targets[paths[0][:, -1]].tolist(),
            predicted_states.tolist(),
        )
        last_chunk = len(chunks) - 1
        path_by_entry = list(range(last_chunk + 1))
        next_entry = [*range(1, last_chunk + 1), last_chunk]
        unresolved = [
            (chunk, chunk)
            for chunk in range(last_chunk)
            if end_states[chunk] != predicted[chunk + 1]
        ]
        entry_ids, path_cache = {}, {}
        while unresolved:
            frontier = unresolved
            unresolved = []
            pending_runs = []
            for entry, prev_chunk in frontier:
                chunk, state = prev_chunk + 1, end_states[path_by_entry[entry]]
                if state != predicted[chunk] and (chunk, state) not in entry_ids:
                    cache_key = state, chunks[chunk].tobytes()
                    if cache_key not in path_cache:
                        path_cache[cache_key] = len(end_states) + len(pending_runs)
                        pending_runs.append((state, chunk))
                    entry_ids[chunk, state] = len(path_by_entry)
                    unresolved += [(len(path_by_entry), chunk)] * (chunk < last_chunk)
                    path_by_entry.append(path_cache[cache_key])
                    next_entry.append(last_chunk)
                next_entry[entry] = entry_ids.get((chunk, state), chunk)
            if pending_runs:
                states, chunk_indices = np.array(pending_runs, np.uint32).T
                paths.append(self._walk(states, chunks[chunk_indices]))
                end_states += self._targets[paths[-1][:, -1]].tolist()
        return np.concatenate(paths), np.array(path_by_entry), np.array(next_entry)

    def _walk(self, states: np.ndarray, chunks: np.ndarray) -> np.ndarray:
        """Run all chunks in lockstep from their start states and return the transitions taken."""
        transitions = np.empty(chunks.shape[::-1], np.uint32)
        for step, symbols in enumerate(np.ascontiguousarray(chunks.T)):
            transitions[step] = slots = self._find(states << _SYMBOL_BITS | symbols)
            states = self._targets.take(slots)
        return transitions.T

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot in the open-addressing hash table, compiling new transitions."""
        slots = (keys * np.uint32(0x9E3779B1) >> 32 - _SLOT_BITS).astype(np.intp)
        misses = (self._keys.take(slots) != keys).nonzero()[0]
        while len(misses):
            to_insert = misses[self._keys[slots[misses]] == _EMPTY_SLOT]
            for slot, key in dict(
                zip(slots[to_insert].tolist(), keys[to_insert].tolist())
            ).items():
                source, symbol = divmod(key, 1 << _SYMBOL_BITS)
                target, self._outputs[slot] = self._rule(self._states[source], symbol)
                self._keys[slot], self._targets[slot] = key, self._number(target)
                self._compiled += 1
            misses = misses[self._keys[slots[misses]] != keys[misses]]
            slots[misses] = (slots[misses] + 1) % len(self._keys)
        return slots
