"""Fuzzy matching of words against a lexicon of weighted terms.

The Levenshtein automata of all terms share their prefixes in one trie. Each state of the product
automaton is a set of trie nodes, each with its minimum edit distance. States and transitions are
computed lazily and cached in a transition table, so a whole batch of words advances with one
lookup per character, at a cost independent of the lexicon size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareweather.llm.words import lengths_to_bounds, utf8_bytes

STEM_WILDCARD = "*"

_DEAD, _START, _UNKNOWN = 0, 1, -1


@dataclass(frozen=True)
class Lexicon:
    """Lower-case ``terms`` with weights from 0 to 1.

    Terms of at least five characters allow one edit, and those of at least nine allow two; each
    edit multiplies the weight by ``per_edit``. A term ending in ``*`` is a stem, which matches by
    exact prefix. ``harmless`` is an allowlist of ordinary words that would be false positives.
    """

    terms: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    per_edit: float = 0.45

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the weight of each word's best match, or 0 if it has none."""
        weights = self._automaton.run(words)
        matched_indices = np.flatnonzero(weights)
        is_allowlisted = [
            word in self.harmless for word in words.take(matched_indices).to_pylist()
        ]
        weights[matched_indices[np.array(is_allowlisted, bool)]] = 0
        return weights

    @cached_property
    def _automaton(self) -> _LevenshteinAutomaton:
        return _LevenshteinAutomaton(self.terms, self.per_edit)


def max_edit_distance(term: str) -> int:
    return 0 if term.endswith(STEM_WILDCARD) else min(max(len(term) - 1, 0) // 4, 2)


@dataclass(eq=False)
class _TrieNode:
    children: dict[int, _TrieNode] = field(default_factory=dict)
    weight: float = 0.0
    stem_weight: float = 0.0
    allowed: int = -1
    allowed_below: int = 0


# The reachable trie nodes with their edit distances, and the highest stem weight matched so far.
_AutomatonState = tuple[frozenset[tuple[_TrieNode, int]], float]


class _LevenshteinAutomaton:
    def __init__(self, terms: Mapping[str, float], per_edit: float) -> None:
        self._per_edit = per_edit
        # Symbol 0 is reserved for characters that do not occur in any term.
        alphabet = sorted({ord(char) for term in terms for char in term})
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._longest = max(
            (len(term) + max_edit_distance(term) for term in terms), default=0
        )

        self._states: list[_AutomatonState] = []
        self._numbers: dict[_AutomatonState, int] = {}
        self._weights: list[float] = []
        self._moves = np.full((1, len(alphabet) + 1), _UNKNOWN, np.int32)
        self._number({}, 0.0)
        start_nodes: dict[_TrieNode, int] = {}
        _add_reachable_nodes(start_nodes, self._trie(terms), 0)
        self._number(start_nodes, 0.0)

    def run(self, words: pa.Array) -> np.ndarray:
        utf32_bytes = utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le")
        symbols = self._symbols.take(np.frombuffer(utf32_bytes, "<u4"), mode="clip")
        lengths = pc.utf8_length(words).to_numpy()
        starts = lengths_to_bounds(lengths)
        states = np.full(len(words), _START)
        active = np.arange(len(words))
        # One character past the longest possible match, only stems remain and weights are final.
        for position in range(self._longest + 1):
            active = active[(lengths[active] > position) & (states[active] != _DEAD)]
            state = states[active]
            symbol = symbols[starts[active] + position]
            is_uncached = self._moves[state, symbol] == _UNKNOWN
            for transition in set(
                zip(
                    state[is_uncached].tolist(),
                    symbol[is_uncached].tolist(),
                    strict=True,
                )
            ):
                self._work_out(*transition)
            states[active] = self._moves[state, symbol]
        return np.array(self._weights)[states]

    def _trie(self, terms: Mapping[str, float]) -> _TrieNode:
        root = _TrieNode()
        for term, weight in terms.items():
            path = [root]
            for char in term.removesuffix(STEM_WILDCARD):
                path.append(
                    path[-1].children.setdefault(
                        int(self._symbols[ord(char)]), _TrieNode()
                    )
                )
            for node in path:
                node.allowed_below = max(node.allowed_below, max_edit_distance(term))
            if term.endswith(STEM_WILDCARD):
                path[-1].stem_weight = weight
            else:
                path[-1].weight, path[-1].allowed = weight, max_edit_distance(term)
        return root

    def _work_out(self, state_id: int, symbol: int) -> None:
        nodes, stem_weight = self._states[state_id]
        reachable: dict[_TrieNode, int] = {}
        for node, edits in nodes:
            if symbol in node.children:
                _add_reachable_nodes(reachable, node.children[symbol], edits)
            if edits < node.allowed_below:
                # Treat the character as an insertion or a substitution.
                for target in node, *node.children.values():
                    _add_reachable_nodes(reachable, target, edits + 1)
        exact_stem_weights = (
            node.stem_weight for node, edits in reachable.items() if not edits
        )
        target = self._number(reachable, max([stem_weight, *exact_stem_weights]))
        self._moves[state_id, symbol] = target

    def _number(self, nodes: dict[_TrieNode, int], stem_weight: float) -> int:
        state = frozenset(nodes.items()), stem_weight
        if state not in self._numbers:
            if len(self._states) == len(self._moves):
                self._moves = np.vstack(
                    [self._moves, np.full_like(self._moves, _UNKNOWN)]
                )
            self._numbers[state] = len(self._states)
            self._states.append(state)
            match_weights = (
                node.weight * self._per_edit**edits
                for node, edits in nodes.items()
                if edits <= node.allowed
            )
            self._weights.append(max([stem_weight, *match_weights]))
        return self._numbers[state]


def _add_reachable_nodes(
    reachable: dict[_TrieNode, int], node: _TrieNode, edits: int
) -> None:
    """Add a node and the descendants reachable from it by deletions, within the edit limit."""
    if edits < reachable.get(node, node.allowed_below + 1):
        reachable[node] = edits
        if edits < node.allowed_below:
            for child in node.children.values():
                _add_reachable_nodes(reachable, child, edits + 1)
