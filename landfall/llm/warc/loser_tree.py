"""K-way merge with a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterable, Iterator
from typing import TypeVar

Item = TypeVar("Item")


def merge_runs(runs: Iterable[Iterable[Item]]) -> Iterator[Item]:
    """Merge k sorted runs, buffering one item per run with at most ceil(log2(k)) comparisons per item.

    Each internal node stores the run that lost the comparison there. When the winning run advances,
    only the comparisons on its path to the root are repeated. Items must not be None.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)
    if not num_runs:
        return

    def precedes(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] < heads[b])

    # Node n has children 2n and 2n + 1; the leaf for run r is at index num_runs + r.
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
