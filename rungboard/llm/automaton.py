"""Compile regular expressions into a single minimal DFA over bytes.

Patterns support ASCII literals, character classes and ranges, groups, alternation, greedy
quantifiers and the `i` flag. Any other syntax, such as an anchor or a negated character class,
raises `ValueError`.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

MAX_STATES = 50_000
MAX_PATTERNS = 63
LANE_BYTES = 250
JOINT_CORRECTIONS = 16


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA. State 0 is the start state.

    Attributes:
        classes: Equivalence class of each byte. All patterns treat the bytes in a class the same.
        moves: Transition table, indexed by state and byte class.
        accepts: Bitmask per state, with bit `i` set if the state accepts pattern `i`.
    """

    classes: bytes
    moves: np.ndarray
    accepts: np.ndarray

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes that are scanned in lockstep from the start state. Each lane
        is then rescanned from the previous lane's final state until it converges with the recorded
        states, which takes a few bytes on typical text. Lanes that take longer fall back to a
        sequential pass. The result is identical to a byte-by-byte scan.
        """
        symbols = np.frombuffer(data.translate(self.classes), np.uint8)
        lanes = np.pad(symbols, (0, -len(symbols) % LANE_BYTES)).reshape(-1, LANE_BYTES)
        lane_states = np.empty(lanes.shape[::-1], np.int32)
        state = np.zeros(len(lanes), np.int32)
        table = self.moves.ravel()
        width = self.moves.shape[1]
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            lane_states[step] = state = table.take(state * width + column)
        states = lane_states.T.ravel()[: len(symbols)]
        positions = np.arange(LANE_BYTES, len(symbols), LANE_BYTES)
        for _ in range(JOINT_CORRECTIONS):
            corrected = self.moves[states[positions - 1], symbols[positions]]
            changed = corrected != states[positions]
            states[positions] = corrected
            positions = positions[changed & (positions + 1 < len(symbols))] + 1
        self._carry_on(memoryview(states), memoryview(symbols), positions.tolist())
        return states

    def _carry_on(
        self, states: memoryview, symbols: memoryview, pending: list[int]
    ) -> None:
        """Correct unconverged states in place, left to right so that no byte is visited twice."""
        transitions = memoryview(self.moves)
        for start in pending:
            state = states[start - 1]
            for pos in range(start, len(symbols)):
                state = transitions[state, symbols[pos]]
                if state == states[pos]:
                    break
                states[pos] = state

    def match_ends(self, data: bytes, start: int, limit: int) -> list[int]:
        """Return the end offsets, up to `limit`, of all matches that begin at `start`."""
        state = 0
        ends = [start] if self.accepts[0] else []
        for pos in range(start, limit):
            prev_state = state
            state = self.moves.item(state, self.classes[data[pos]])
            if self.accepts.item(state):
                ends.append(pos + 1)
            elif state == prev_state and (self.moves[state] == state).all():
                break
        return ends


def compile_anchored(pattern: str) -> Automaton:
    """Compile a DFA that accepts exactly the strings that fully match `pattern`."""
    nfa = _NFA(backwards=False)
    return nfa.determinise([nfa.add_pattern(pattern)])


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a reverse-scanning DFA that accepts wherever a match of any pattern starts."""
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"one automaton holds at most {MAX_PATTERNS} patterns")
    nfa = _NFA(backwards=True)
    nfa.edges[0].append((frozenset(range(256)), 0))
    return nfa.determinise([nfa.add_pattern(pattern) for pattern in patterns])


class _NFA:
    """Builder for a nondeterministic finite automaton. Node 0 is the start node."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.edges: list[list[tuple[frozenset[int], int]]] = [[]]
        self.free_edges: list[list[int]] = [[]]

    def add_pattern(self, pattern: str) -> int:
        """Add a pattern at the start node and return its accepting node."""
        tree = syntax.parse(pattern)
        return self._sequence(tree, 0, tree.state.flags)

    def determinise(self, accepting: Sequence[int]) -> Automaton:
        """Convert to a DFA by subset construction over byte classes, then minimise it."""
        byte_sets = list({allowed for edges in self.edges for allowed, _ in edges})
        class_ids: dict[tuple, int] = {}
        classes = bytes(
            class_ids.setdefault(
                tuple(byte in allowed for allowed in byte_sets), len(class_ids)
            )
            for byte in range(256)
        )
        representatives = [
            classes.index(class_id) for class_id in range(len(class_ids))
        ]
        subsets, transitions = [self._closure([0])], []
        state_ids = {subsets[0]: 0}
        for subset in subsets:
            out_edges = [edge for node in subset for edge in self.edges[node]]
            for byte in representatives:
                next_subset = self._closure(
                    dst for allowed, dst in out_edges if byte in allowed
                )
                if next_subset not in state_ids:
                    state_ids[next_subset] = len(subsets)
                    subsets.append(next_subset)
                transitions.append(state_ids[next_subset])
            if len(subsets) > MAX_STATES:
                raise ValueError(
                    f"the patterns need over {MAX_STATES} states; use fewer counts"
                )
        accepts = [
            sum((node in nodes) << i for i, node in enumerate(accepting))
            for nodes in subsets
        ]
        return _minimise(
            classes, np.reshape(transitions, (len(subsets), -1)), np.array(accepts)
        )

    def _node(self, *predecessors: int) -> int:
        node = len(self.edges)
        self.edges.append([])
        self.free_edges.append([])
        for src in predecessors:
            self.free_edges[src].append(node)
        return node

    def _sequence(self, items, node: int, flags: int) -> int:
        for opcode, argument in list(items)[:: -1 if self.backwards else 1]:
            node = self._item(opcode, argument, node, flags)
        return node

    def _item(self, opcode, argument, node: int, flags: int) -> int:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, items = argument
            return self._sequence(items, node, (flags | add_flags) & ~del_flags)
        if opcode is syntax.BRANCH:
            return self._node(
                *(self._sequence(items, node, flags) for items in argument[1])
            )
        if opcode is syntax.MAX_REPEAT:
            return self._repeat(*argument, node, flags)
        members = argument if opcode is syntax.IN else [(opcode, argument)]
        end = self._node()
        self.edges[node].append((_byte_set(members, flags), end))
        return end

    def _repeat(
        self, min_count: int, max_count: int, items, node: int, flags: int
    ) -> int:
        for _ in range(min_count):
            node = self._sequence(items, node, flags)
        if max_count == syntax.MAXREPEAT:
            loop = self._node(node)
            self.free_edges[self._sequence(items, loop, flags)].append(loop)
            return self._node(loop)
        exits = [node]
        for _ in range(max_count - min_count):
            exits.append(self._sequence(items, exits[-1], flags))
        return self._node(*exits)

    def _closure(self, nodes: Iterable[int]) -> frozenset[int]:
        visited, frontier = set(), set(nodes)
        while frontier:
            visited |= frontier
            frontier = {
                dst for node in frontier for dst in self.free_edges[node]
            } - visited
        return frozenset(visited)


def _byte_set(members, flags: int) -> frozenset[int]:
    codes = []
    for opcode, argument in members:
        if opcode is syntax.LITERAL:
            codes.append(argument)
        elif opcode is syntax.RANGE:
            codes.extend(range(argument[0], argument[1] + 1))
        else:
            raise ValueError(f"patterns cannot use {opcode}")
    if max(codes) > 127:
        raise ValueError("patterns must be ASCII")
    allowed = bytes(codes)
    return frozenset(allowed + allowed.swapcase() if flags & re.IGNORECASE else allowed)


def _minimise(
    classes: bytes, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    group_ids, num_groups = accepts, 0
    while True:
        signatures = np.column_stack([group_ids, group_ids[transitions]])
        _, first_idx, group_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(first_idx) == num_groups:
            break
        num_groups = len(first_idx)
    representatives = np.sort(first_idx)
    new_state_ids = np.searchsorted(representatives, first_idx[group_ids]).astype(
        np.int32
    )
    return Automaton(
        classes, new_state_ids[transitions[representatives]], accepts[representatives]
    )
