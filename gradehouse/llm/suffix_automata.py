"""Byte-level suffix automata and vectorized greedy cross-parsing against multiple automata."""

from collections.abc import Sequence

import numpy as np

# Parsing is vectorized while more than this many texts remain, then falls back to a scalar loop.
_MIN_LANES = 16


def suffix_automaton(sample: bytes) -> np.ndarray:
    """Build the sample's suffix automaton and return its ``(state, byte, next state)`` edges.

    Uses the online construction of Blumer et al. (1985). State 0 is the initial state.
    """
    edges: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(transitions: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(transitions)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(edges) - 1

    for byte in sample:
        state, last = last, add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = edges[state][byte]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = add_state(
            dict(edges[target]), suffix_links[target], max_lengths[state] + 1
        )
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and edges[state][byte] == target:
            edges[state][byte] = clone
            state = suffix_links[state]
    edge_list = [
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    return np.array(edge_list, np.int32).reshape(-1, 3)


class CrossParser:
    """Greedily splits texts into the longest phrases that occur in each automaton's sample.

    A byte missing from the sample forms its own phrase. All automata share one transition table.
    Each cell holds twice the next state's row offset, plus one if the transition starts a phrase.
    """

    def __init__(self, automata: Sequence[np.ndarray]) -> None:
        self.columns = np.zeros((256, len(automata)), np.int32)
        self.starts = np.zeros(len(automata), np.int32)
        tables, offset = [], 0
        for index, edges in enumerate(automata):
            sources, labels, targets = edges.T
            alphabet, columns = np.unique(labels, return_inverse=True)
            width = len(alphabet) + 1
            self.columns[alphabet, index], self.starts[index] = (
                np.arange(1, width),
                offset,
            )
            transitions = 2 * (offset + targets * width)
            restart_row = np.full(width, 2 * offset + 1, np.int32)
            restart_row[columns[sources == 0] + 1] = transitions[sources == 0] + 1
            table = np.tile(restart_row, (targets.max(initial=0) + 1, 1))
            table[sources, columns + 1] = transitions + (sources == 0)
            tables.append(table.ravel())
            offset += table.size
        self.table = np.concatenate(tables)

    def count_phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count phrases per text and automaton. ``offsets`` delimits the texts in ``data``."""
        order = np.argsort(-np.diff(offsets))
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        states = np.tile(self.starts, (len(order), 1))
        phrase_counts = np.zeros_like(states)
        vectorized_steps = int(lengths[_MIN_LANES]) if len(order) > _MIN_LANES else 0
        active_lanes = len(order)
        for step in range(vectorized_steps):
            while lengths[active_lanes - 1] <= step:
                active_lanes -= 1
            columns = self.columns.take(data[step:].take(starts[:active_lanes]), axis=0)
            transitions = self.table.take(states[:active_lanes] + columns)
            phrase_counts[:active_lanes] += transitions & 1
            states[:active_lanes] = transitions >> 1
        for lane in np.flatnonzero(lengths > vectorized_steps):
            tail = data[
                starts[lane] + vectorized_steps : starts[lane] + lengths[lane]
            ].tobytes()
            for automaton_index, state in enumerate(states[lane].tolist()):
                phrase_counts[lane, automaton_index] += self._finish(
                    tail, automaton_index, state
                )
        return phrase_counts[np.argsort(order)]

    def _finish(self, tail: bytes, automaton_index: int, state: int) -> int:
        table = memoryview(self.table)
        columns = self.columns[:, automaton_index].tolist()
        count = 0
        for byte in tail:
            transition = table[state + columns[byte]]
            count += transition & 1
            state = transition >> 1
        return count
