"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from a single state with a self-loop for each byte, and applies one gadget
for each merge of ``left`` and ``right``, in rank order:

1. For every path ``left``, ``right``, add a parallel transition on the merged token.
2. Redirect the ``left`` transitions to a new copy of their target that has no ``right`` transition.

Every word then has exactly one accepting path, whose labels are the word's tokens.
"""

from __future__ import annotations

import math
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

_START_STATE = 0


@dataclass(frozen=True)
class TokenAutomaton:
    """Compressed transition tables of the tokenization DFA.

    All transitions on a token lead to the same state, ``targets[token]``. The table is nearly full,
    so only missing transitions are stored: ``gaps[state]`` holds the sorted starts and ends of the
    ``columns[token]`` ranges with no transition. ``spelling`` is a trie of token bytes that maps
    ``node << 8 | byte`` to the next node, and ``spelled`` maps each node to its token, or -1 if none.
    """

    targets: array
    columns: array
    gaps: list[array]
    spelling: dict[int, int]
    spelled: array

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids along the unique accepting path for ``word``.

        The search tries the longest matching token first and backtracks when no transition matches.
        Each prefix also has a unique accepting path, so no position is visited twice.
        """
        targets = self.targets
        columns = self.columns
        gaps = self.gaps
        trie = self.spelling
        node_tokens = self.spelled
        length, pos, state = len(word), 0, _START_STATE
        tokens: list[int] = []
        candidates: list[tuple[int, int, int, int]] = []
        while pos < length:
            node, num_tokens = 0, len(tokens)
            while pos < length and (node := trie.get(node << 8 | word[pos])):
                pos += 1
                candidates.append((state, node_tokens[node], pos, num_tokens))
            while True:
                state, token, pos, num_tokens = candidates.pop()
                if token >= 0 and not bisect_right(gaps[state], columns[token]) & 1:
                    break
            tokens[num_tokens:] = (token,)
            state = targets[token]
        return tokens


def compile_merges(
    vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> TokenAutomaton:
    """Compile rank-ordered merges into a DFA. Each merge must create a new token from two existing ones."""
    known_tokens = {vocabulary[bytes([byte])] for byte in range(256)}
    builder = _AutomatonBuilder(sorted(known_tokens))
    for left_bytes, right_bytes in merges:
        left = vocabulary[left_bytes]
        right = vocabulary[right_bytes]
        merged = vocabulary[left_bytes + right_bytes]
        if (
            merged in known_tokens
            or left not in known_tokens
            or right not in known_tokens
        ):
            raise ValueError(
                f"merging {left_bytes!r} and {right_bytes!r} makes no new token out of earlier ones"
            )
        known_tokens.add(merged)
        builder.add_gadget(left, right, merged)

    trie, node_tokens = {}, array("i", [-1])
    for token_bytes, token in vocabulary.items():
        if token in builder.targets:
            node = 0
            for byte in token_bytes:
                node = trie.setdefault(node << 8 | byte, len(node_tokens))
                if node == len(node_tokens):
                    node_tokens.append(-1)
            node_tokens[node] = token
    return TokenAutomaton(
        *builder.tables(max(vocabulary.values()) + 1), trie, node_tokens
    )


class _AutomatonBuilder:
    """Builds the DFA incrementally, storing deltas so that gadgets never copy transitions.

    A merged token is a child of its left token (see ``_heirs``) and gets a transition wherever its
    parent has one. A copied state has the transitions of its original, except for one excluded
    token and any children added to that token afterwards.
    """

    def __init__(self, byte_tokens: list[int]) -> None:
        self.targets = dict.fromkeys(byte_tokens, _START_STATE)
        self._byte_tokens = byte_tokens
        self._heirs: dict[int, list[int]] = {token: [] for token in byte_tokens}
        # token -> (parent token, index among the parent's children)
        self._descent: dict[int, tuple[int, int]] = {}
        # state -> (original state, excluded token, number of that token's children still allowed)
        self._copies: dict[int, tuple[int, int, int]] = {}

    def add_gadget(self, left: int, right: int, merged: int) -> None:
        """Apply the next merge. This is a no-op if ``right`` can never follow ``left``."""
        if (
            left not in self.targets
            or right not in self.targets
            or not self._has_arc(self.targets[left], right)
        ):
            return
        new_state = len(self._copies) + 1
        self._copies[new_state] = (self.targets[left], right, len(self._heirs[right]))
        self.targets[merged], self.targets[left] = self.targets[right], new_state
        self._descent[merged], self._heirs[merged] = (left, len(self._heirs[left])), []
        self._heirs[left].append(merged)

    def tables(self, token_count: int) -> tuple[array, array, list[array]]:
        """Build the ``targets``, ``columns`` and ``gaps`` tables for the reachable states."""
        # Number the columns in post-order, visiting children in insertion order, so that the
        # transitions excluded by each state copy form one contiguous range.
        columns = array("i", bytes(4 * token_count))
        subtree_starts = {}
        stack = [(token, False) for token in self._byte_tokens]
        next_column = 0
        while stack:
            token, children_visited = stack.pop()
            if children_visited:
                columns[token], next_column = next_column, next_column + 1
            else:
                subtree_starts[token] = next_column
                stack += [
                    (token, True),
                    *((child, False) for child in reversed(self._heirs[token])),
                ]

        def get_excluded_range(token: int, num_allowed: int) -> tuple[int, int]:
            children = self._heirs[token]
            return (
                subtree_starts[children[num_allowed]]
                if num_allowed < len(children)
                else columns[token]
            ), columns[token] + 1

        state_ids = {
            state: index
            for index, state in enumerate(
                sorted({_START_STATE, *self.targets.values()})
            )
        }
        targets = array(
            "i",
            (
                state_ids[self.targets.get(token, _START_STATE)]
                for token in range(token_count)
            ),
        )
        gaps = [
            _merge_ranges(
                get_excluded_range(*exclusion) for exclusion in self._lacks(state)
            )
            for state in state_ids
        ]
        return targets, columns, gaps

    def _lacks(self, state: int) -> Iterator[tuple[int, int]]:
        while state != _START_STATE:
            state, token, num_allowed = self._copies[state]
            yield token, num_allowed

    def _has_arc(self, state: int, token: int) -> bool:
        lineage = {token: math.inf}
        while token in self._descent:
            token, child_index = self._descent[token]
            lineage[token] = child_index
        return all(
            lineage.get(excluded_token, -1) < num_allowed
            for excluded_token, num_allowed in self._lacks(state)
        )


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> array:
    """Return the union of half-open ranges as a flat array of alternating starts and ends."""
    bounds = array("i")
    for start, end in sorted(ranges):
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds.extend((start, end))
    return bounds
