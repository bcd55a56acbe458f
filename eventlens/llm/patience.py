"""Alignment of two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(template: Sequence[str], text: Sequence[str]) -> list[Pair]:
    """Return the index pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are the anchors, and their longest increasing subsequence
    is kept. The gaps between them are aligned in the same way, since a common word is often unique within
    a gap. A gap without anchors falls back to matching its common prefix and suffix.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(template)), range(len(text)))]
    while gaps:
        left, right = gaps.pop()
        text_index = _unique_words(text, right)
        anchors = [
            (i, text_index[word])
            for word, i in _unique_words(template, left).items()
            if word in text_index
        ]
        matches = longest_increasing_subsequence(anchors) or _match_prefix_and_suffix(
            template, text, left, right
        )
        if matches:
            pairs += matches
            boundaries = [
                (left.start - 1, right.start - 1),
                *matches,
                (left.stop, right.stop),
            ]
            new_gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(boundaries)
            )
            gaps += filter(all, new_gaps)
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of ``pairs`` that increases in the second element, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _unique_words(words: Sequence[str], indices: range) -> dict[str, int]:
    """Map each word that occurs exactly once within ``indices`` to its position, in order of appearance."""
    positions: dict[str, int | None] = {}
    for i in indices:
        positions[words[i]] = None if words[i] in positions else i
    return {word: i for word, i in positions.items() if i is not None}


def _match_prefix_and_suffix(
    template: Sequence[str], text: Sequence[str], left: range, right: range
) -> list[Pair]:
    limit = min(len(left), len(right))
    prefix_len = next(
        (i for i in range(limit) if template[left[i]] != text[right[i]]), limit
    )
    suffix_len = next(
        (i for i in range(limit - prefix_len) if template[left[~i]] != text[right[~i]]),
        limit - prefix_len,
    )
    return [(left[i], right[i]) for i in (*range(prefix_len), *range(-suffix_len, 0))]
