"""BPE merge rules and a streaming transducer that applies them with bounded lookahead."""

from collections.abc import Sequence

_NO_MERGE = 2**31


class MergeList:
    """BPE merge rules as (left, right, merged) token ids, in priority order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = [merged for _, _, merged in merges]
        self._widths = {}
        seen_tokens = set()
        for left, right, merged in merges:
            if merged in seen_tokens:
                raise ValueError(
                    "Each token must be made by one merge, before any merge uses it"
                )
            seen_tokens.update((left, right, merged))
            self._widths[merged] = self.width(left) + self.width(right)
        self.lookahead = self._sufficient_lookahead(merges)

    def width(self, token: int) -> int:
        """Return the number of input symbols in a token."""
        return self._widths.get(token, 1)

    def _sufficient_lookahead(self, merges: Sequence[tuple[int, int, int]]) -> int:
        """Return how many symbols must follow a token so that no further input can change it.

        Consider applying the merges in order to a word and to any extension of it. The two runs
        agree to the left of a boundary, initially the end of the word. A merge moves the boundary
        only by joining the token on its left to one on its right. The token to the right of the
        new boundary is then the merged token in one run and the left token in the other.
        `max_shift` bounds how far the boundary has moved while a given token is on its right.
        """
        max_shift = {}
        for left, right, merged in merges:
            shift = max_shift.get(right, 0) + self.width(left)
            max_shift[left] = max_shift[merged] = max(max_shift.get(left, 0), shift)
        return max(max_shift.values(), default=0)

    def apply(self, symbols: Sequence[int]) -> list[int]:
        """Repeatedly merge the lowest-rank pair, leftmost on ties, until no merge applies."""
        tokens, get_rank = list(symbols), self._ranks.get
        ranks = [
            get_rank(pair, _NO_MERGE) for pair in zip(tokens, tokens[1:], strict=False)
        ]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            tokens[index] = merged = self._merged[min_rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((merged, tokens[index + 1]), _NO_MERGE)
        return tokens


class MergeTransducer:
    """Encodes a word of any length, buffering only the symbols whose tokens may still change."""

    def __init__(self, merges: MergeList):
        self._merges = merges
        self.pending: list[int] = []

    def feed(self, symbols: Sequence[int]) -> list[int]:
        """Consume more symbols of the word and return the tokens that can no longer change."""
        stable_tokens = []
        lookahead = self._merges.lookahead
        for start in range(0, len(symbols), lookahead + 1):
            self.pending += symbols[start : start + lookahead + 1]
            if len(self.pending) <= lookahead:
                continue
            for token in self._merges.apply(self.pending):
                width = self._merges.width(token)
                if len(self.pending) - width < lookahead:
                    break
                stable_tokens.append(token)
                del self.pending[:width]
        return stable_tokens

    def finish(self) -> list[int]:
        """Flush the buffer at the end of the word and return the remaining tokens."""
        symbols, self.pending = self.pending, []
        return self._merges.apply(symbols)
