"""BPE merges compiled to a deterministic finite automaton (Berglund, Martens and van der Merwe, CIAA 2024).

Transitions are labelled with tokens, and the automaton accepts exactly the token sequences that the merges can
produce. Every word therefore matches exactly one path, whose labels are the word's tokens.

Construction starts from a single state with a self-loop per base symbol and applies each merge (u, v) in turn:
wherever a u transition is followed by a v transition, a uv transition is added between the endpoints, and the u
transitions are redirected to a copy of their target state without v. Two properties keep the tables small. First,
all transitions with the same label share a target state. Second, if labels are numbered in preorder over the tree of
left parts, latest merge first, then v and all tokens later built with v as a prefix form a contiguous range, so a
state can be stored as the label ranges it disallows.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

NO_LABEL = -1


class TokenAutomaton:
    """Transition tables for the base ``symbols`` and their ``merges``, given in priority order, highest first.

    Each label identifies the token ``tokens[label]``, which is ``lengths[label]`` symbols long. Its transitions lead
    to the state ``targets[label]``, stored as the sorted bounds of the label ranges that cannot follow it.
    """

    def __init__(
        self, symbols: Sequence[str], merges: Sequence[tuple[str, str]]
    ) -> None:
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for left, right in merges:
            if (
                left not in token_symbols
                or right not in token_symbols
                or left + right in token_symbols
            ):
                raise ValueError(
                    f"{left + right!r} must be made by exactly one merge, after those of its parts."
                )
            token_symbols[left + right] = token_symbols[left] + token_symbols[right]

        token_to_label, subtree_size = _number_tokens_in_preorder(symbols, merges)
        self.tokens = sorted(token_to_label, key=token_to_label.get)
        self.lengths = [len(token_symbols[token]) for token in self.tokens]
        self.targets = [array("i")] * len(self.tokens)

        reachable = set(symbols)
        pending_range_end = {
            token: label + subtree_size[token]
            for token, label in token_to_label.items()
        }
        for left, right in merges:
            u = token_to_label[left]
            v = token_to_label[right]
            uv = token_to_label[left + right]
            if left in reachable and right in reachable and self.can_follow(u, v):
                reachable.add(left + right)
                self.targets[uv] = self.targets[v]
                self.targets[u] = _copy_without_labels(
                    self.targets[u], v, pending_range_end[right]
                )
            pending_range_end[left] = uv

        self._index_spellings(
            {token_to_label[token]: token_symbols[token] for token in reachable}
        )

    def can_follow(self, label: int, next_label: int) -> bool:
        """Check whether the target state of ``label`` has a transition for ``next_label``."""
        return not bisect_right(self.targets[label], next_label) & 1

    def path(self, word: Sequence[str]) -> list[int]:
        """Return the labels of the unique path that matches a sequence of base symbols.

        Tries the longest match first and backtracks on failure. Only one path reaches any position, so no
        transition is tried there twice and the running time is linear in the word length.
        """
        targets = self.targets
        lengths = self.lengths
        next_shorter = self._shorter
        word_length = len(word)
        labels, position = [], 0
        while position < word_length:
            node, lookahead = self._spellings, position
            while lookahead < word_length and (child := node.get(word[lookahead])):
                label, node = child
                lookahead += 1
            while (
                label == NO_LABEL
                or labels
                and bisect_right(targets[labels[-1]], label) & 1
            ):
                if label == NO_LABEL:
                    label = labels.pop()
                    position -= lengths[label]
                label = next_shorter[label]
            labels.append(label)
            position += lengths[label]
        return labels

    def _index_spellings(self, symbols_by_label: dict[int, tuple[str, ...]]) -> None:
        """Build the longest-prefix-match trie and link each label to the label of its next shorter prefix."""
        self._spellings, self._shorter = {}, [NO_LABEL] * len(self.tokens)
        for label in sorted(symbols_by_label, key=self.lengths.__getitem__):
            *prefix_symbols, last_symbol = symbols_by_label[label]
            longest_match, node = NO_LABEL, self._spellings
            for symbol in prefix_symbols:
                longest_match, node = node.setdefault(symbol, (longest_match, {}))
            node[last_symbol], self._shorter[label] = (label, {}), longest_match


def _number_tokens_in_preorder(
    symbols: Sequence[str], merges: Sequence[tuple[str, str]]
) -> tuple[dict[str, int], dict[str, int]]:
    """Return each token's preorder label and subtree size, where a merged token is a child of its left part."""
    subtree_size = dict.fromkeys(
        [*symbols, *(left + right for left, right in merges)], 1
    )
    for left, right in reversed(merges):
        subtree_size[left] += subtree_size[left + right]
    token_to_label, free_range_end, total = {}, {}, 0
    for symbol in symbols:
        token_to_label[symbol] = total
        total = free_range_end[symbol] = total + subtree_size[symbol]
    for left, right in merges:
        free_range_end[left + right] = free_range_end[left]
        token_to_label[left + right] = free_range_end[left] = (
            free_range_end[left] - subtree_size[left + right]
        )
    return token_to_label, subtree_size


def _copy_without_labels(state: array, start: int, stop: int) -> array:
    """Return a copy of ``state`` that also disallows the labels in ``[start, stop)``."""
    first = bisect_left(state, start)
    last = bisect_right(state, stop)
    new_bounds = [
        bound for bound, index in ((start, first), (stop, last)) if index % 2 == 0
    ]
    return state[:first] + array("i", new_bounds) + state[last:]
