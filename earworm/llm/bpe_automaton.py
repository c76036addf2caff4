"""Byte-pair merges as a deterministic automaton (Berglund, Martens and van der Merwe, 2024).

Its arcs are labelled with tokens, and it accepts exactly the token sequences that the merges produce.
Each word therefore matches exactly one path, and the labels on that path are its encoding.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from earworm.kernels.arrays import ranges, start_offsets
from earworm.llm.words import segment_sums

_NONE = -1


class MergeAutomaton:
    """Automaton built from `merges`, given as (left, right, merged) token ids in priority order.

    Construction starts from one state with a self-loop for each of the `symbols`. Each merge of u and v into w adds:

    - an arc w parallel to every path consisting of an arc u followed by an arc v;
    - a copy of the target state of the u arcs, without its arc v. The u arcs are redirected to the copy.

    All arcs with the same label therefore share a `target`. Each state has an arc for most labels, so its row
    of the transition table is stored as runs of missing labels. There are few runs because the labels are
    ordered so that the arcs derived from an arc are adjacent to it.
    """

    def __init__(
        self, symbols: Sequence[int], merges: Sequence[tuple[int, int, int]], n_ids: int
    ):
        self.n_ids = n_ids
        # The extra entry maps _NONE, the sentinel preceding a word's first token, to the start state.
        target = [0] * (n_ids + 1)
        merge_steps = []
        children = defaultdict(list)
        expansions = {symbol: (symbol,) for symbol in symbols}
        for state, (left, right, merged) in enumerate(merges, start=1):
            if (
                merged in expansions
                or left not in expansions
                or right not in expansions
            ):
                raise ValueError(
                    "Every merge must make a new token out of two earlier ones"
                )
            expansions[merged] = expansions[left] + expansions[right]
            merge_steps.append((target[left], left, right, merged))
            children[left].append((state, merged))
            target[merged], target[left] = target[right], state
        self.target = np.array(target, np.int64)
        labels = self._tabulate_arcs(symbols, merge_steps, children)
        self._tabulate_spellings({token: expansions[token] for token in labels})

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        flat_indices = (states * (self.n_ids + 1) + self.column[tokens]).astype(
            self.run_edges.dtype
        )
        return np.searchsorted(self.run_edges, flat_indices, side="right") % 2 == 0

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words of the given `lengths` in lockstep, returning token ids and per-word token counts.

        Each word follows the longest matching arc and backtracks when there is none. Only one path can reach
        a given position, so no position is entered twice and the running time is linear in the word length.
        """
        starts = start_offsets(lengths + 1)
        padded_symbols = np.full(len(symbols) + len(lengths), _NONE)
        padded_symbols[ranges(starts, lengths)] = symbols
        longest_match = self._longest_tokens(padded_symbols)
        backpointers = np.full(len(padded_symbols), _NONE, np.int32)
        positions = starts
        ends = starts + lengths
        candidates = longest_match[starts]
        while len(positions):
            previous = backpointers[positions]
            must_backtrack = candidates == _NONE
            can_advance = ~must_backtrack & self.has_arc(
                self.target[previous], candidates
            )
            backpointers[positions[must_backtrack]] = _NONE
            candidates = np.where(must_backtrack, previous, candidates)
            positions = positions + self.length[candidates] * (
                can_advance.astype(int) - must_backtrack
            )
            backpointers[positions[can_advance]] = candidates[can_advance]
            candidates = np.where(
                can_advance, longest_match[positions], self.next_shorter[candidates]
            )
            unfinished = positions < ends
            positions = positions[unfinished]
            ends = ends[unfinished]
            candidates = candidates[unfinished]
        return backpointers[backpointers != _NONE], segment_sums(
            backpointers != _NONE, np.append(starts, len(padded_symbols))
        )

    def _tabulate_arcs(
        self,
        symbols: Sequence[int],
        merge_steps: list[tuple],
        children: dict[int, list],
    ) -> set[int]:
        """Build the transition table and return the tokens that label at least one arc."""
        # Order depth-first, latest merge first, so an arc and all arcs derived from it after any step form one run.
        column = [0] * (self.n_ids + 1)
        subtree_end = {}
        order = []
        stack = list(symbols)
        while stack:
            column[token := stack.pop()] = len(order)
            order.append(token)
            stack.extend(merged for _, merged in children[token])
        for token in reversed(order):
            subtree_end[token] = (
                subtree_end[children[token][0][1]]
                if children[token]
                else column[token] + 1
            )

        rows = [np.empty(0, np.min_scalar_type(self.n_ids))]
        labels = set(symbols)
        for state, (original_state, left, right, merged) in enumerate(
            merge_steps, start=1
        ):
            start, row = column[right], rows[original_state]
            if (
                left in labels
                and right in labels
                and row.searchsorted(start, side="right") % 2 == 0
            ):
                labels.add(merged)
            end = next(
                (
                    subtree_end[child]
                    for merge_state, child in children[right]
                    if merge_state >= state
                ),
                start + 1,
            )
            lo, hi = row.searchsorted(start), row.searchsorted(end, side="right")
            bounds = [
                bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0
            ]
            rows.append(
                np.concatenate([row[:lo], np.array(bounds, row.dtype), row[hi:]])
            )
        index_dtype = np.min_scalar_type(len(rows) * (self.n_ids + 1))
        reachable = np.unique(self.target).tolist()
        self.run_edges = np.concatenate(
            [
                rows[state].astype(index_dtype) + state * (self.n_ids + 1)
                for state in reachable
            ]
        )
        self.column = np.array(column, np.int64)
        return labels

    def _tabulate_spellings(self, expansions: dict[int, tuple[int, ...]]) -> None:
        """Build a token trie, stored as sorted branch keys, where branch i leads to node i + 1."""
        token_by_expansion = {
            expansion: token for token, expansion in expansions.items()
        }
        prefixes = {
            expansion[:end]
            for expansion in token_by_expansion
            for end in range(len(expansion) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self.length, self.next_shorter = np.zeros(self.n_ids + 1, np.int64), np.full(
            self.n_ids + 1, _NONE
        )
        branches, longest_match = [], [_NONE]
        for prefix in list(nodes)[1:]:
            parent = nodes[prefix[:-1]]
            branches.append(parent * (self.n_ids + 1) + prefix[-1])
            longest_match.append(token_by_expansion.get(prefix, longest_match[parent]))
            if prefix in token_by_expansion:
                self.length[longest_match[-1]], self.next_shorter[longest_match[-1]] = (
                    len(prefix),
                    longest_match[parent],
                )
        self.branches, self.longest_at_node = np.array(branches), np.array(
            longest_match
        )

    def _longest_tokens(self, padded_symbols: np.ndarray) -> np.ndarray:
        """Return the longest matching token starting at each position."""
        longest_match = np.full(len(padded_symbols), _NONE)
        positions = np.arange(len(padded_symbols))
        nodes = 0
        depth = 0
        while len(positions):
            keys = nodes * (self.n_ids + 1) + padded_symbols[positions + depth]
            nodes = np.searchsorted(self.branches, keys, side="right")
            has_branch = self.branches[nodes - 1] == keys
            positions = positions[has_branch]
            nodes = nodes[has_branch]
            depth = depth + 1
            longest_match[positions] = self.longest_at_node[nodes]
        return longest_match
