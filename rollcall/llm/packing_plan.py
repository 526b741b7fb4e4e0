"""Plan the bin packing of chunks into sequences using only a histogram of chunk lengths.

The histogram has at most ``capacity`` entries, and each step allocates as many copies of a combination as the counts
allow. Running time and plan size therefore depend on the capacity, not on the corpus size.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import combinations_with_replacement

Lengths = tuple[int, ...]
Fills = list[tuple[Lengths, int]]

_BACKTRACK_STEPS = 16


class _ComplementIndex:
    """Index of the available single lengths, pairs and triples, keyed by their sum.

    Each list ends with its most balanced combination, which is tried first to save short chunks for small gaps.
    A triple is stored as its shortest length, with the other two looked up in the pair index. Counts never increase,
    so exhausted entries can be removed permanently.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.available = +Counter(counts)
        lengths = sorted(self.available)
        self._pairs: dict[int, list[Lengths]] = defaultdict(list)
        for pair in combinations_with_replacement(lengths, 2):
            if sum(pair) < capacity:
                self._pairs[sum(pair)].append(pair)
        self._triples = {
            total: [shortest for shortest in lengths if 3 * shortest <= total]
            for total in range(capacity)
        }

    def copies(self, lengths: Lengths) -> int:
        """Return how many copies of a combination can be formed from the remaining chunks."""
        return min(
            self.available[length] // lengths.count(length) for length in lengths
        )

    def take_all(self, lengths: Lengths) -> int:
        copies = self.copies(lengths)
        for length in lengths:
            self.available[length] -= copies
        return copies

    def singles(self, total: int) -> Iterator[Lengths]:
        """Yield the single length that fills a gap of ``total``, or an empty combination if ``total`` is zero."""
        yield (total,) if total else ()

    def pairs(self, total: int) -> Iterator[Lengths]:
        self._pairs[total] = [
            (a, b)
            for a, b in self._pairs[total]
            if self.available[a] and self.available[b]
        ]
        return reversed(self._pairs[total])

    def triples(self, total: int) -> Iterator[Lengths]:
        self._triples[total] = [
            shortest for shortest in self._triples[total] if self.available[shortest]
        ]
        for shortest in reversed(self._triples[total]):
            yield from (
                (shortest, *pair)
                for pair in self.pairs(total - shortest)
                if shortest <= pair[0]
            )


def _fill_exactly(
    index: _ComplementIndex,
    capacity: int,
    *search_fns: Callable[[int], Iterator[Lengths]],
) -> Fills:
    """Fill sequences exactly, longest chunk first, trying ``search_fns`` in order to find complementary lengths."""
    plan: Counter[Lengths] = Counter()
    for length in sorted(+index.available, reverse=True):
        complements = (
            complement
            for search_fn in search_fns
            for complement in search_fn(capacity - length)
        )
        while (
            index.available[length]
            and (complement := next(complements, None)) is not None
        ):
            lengths = tuple(sorted((length, *complement), reverse=True))
            plan[lengths] += index.take_all(lengths)
    return list((+plan).items())


def fill_best_fit(counts: Mapping[int, int], capacity: int) -> Counter[Lengths]:
    """Pack chunks using best-fit decreasing, processing identical sequences as one group."""
    by_free_space: dict[int, Counter[Lengths]] = defaultdict(Counter)
    by_free_space[capacity][()] = sum(counts.values())
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if by_free_space[free_space]
            )
            lengths, num_sequences = by_free_space[free_space].popitem()
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            if num_filled < num_sequences:
                by_free_space[free_space][lengths] = num_sequences - num_filled
            by_free_space[free_space - per_sequence * length][
                lengths + (length,) * per_sequence
            ] += num_filled
            remaining -= num_filled * per_sequence
    return Counter(
        {
            lengths: n
            for group in by_free_space.values()
            for lengths, n in group.items()
            if lengths
        }
    )


def _complete_with_best_fit(
    exact_fills: Fills, counts: Mapping[int, int], capacity: int
) -> Counter[Lengths]:
    residual = Counter(counts)
    for lengths, copies in exact_fills:
        for length in lengths:
            residual[length] -= copies
    return Counter(dict(exact_fills)) + fill_best_fit(residual, capacity)


def plan_sequences(counts: Mapping[int, int], capacity: int) -> Counter[Lengths]:
    """Return the number of sequences per combination of lengths, using exact fills first and best fit for the rest.

    Filling a gap with a single chunk is always optimal, so those fills come first and are never undone. The last pair
    and triple fills can use up short chunks needed elsewhere, so they are backtracked if that saves sequences.
    """
    if invalid_lengths := [length for length in counts if not 0 < length <= capacity]:
        raise ValueError(
            f"pieces must have 1 to {capacity} tokens, but one has {invalid_lengths[0]}"
        )
    index = _ComplementIndex(counts, capacity)
    single_fills = _fill_exactly(index, capacity, index.singles)
    multi_fills = _fill_exactly(index, capacity, index.pairs, index.triples)
    cutoffs = (
        len(multi_fills) * step // _BACKTRACK_STEPS
        for step in range(_BACKTRACK_STEPS, -1, -1)
    )
    return min(
        (
            _complete_with_best_fit(
                single_fills + multi_fills[:cutoff], counts, capacity
            )
            for cutoff in cutoffs
        ),
        key=Counter.total,
    )
