"""Patience diff: align two sequences of lines, using the lines that are unique in both as anchors."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

from tallyhouse.session import pickle_module_by_value

pickle_module_by_value(__name__)


def find_common_blocks(left: Sequence[int], right: Sequence[int]) -> list[range]:
    """Return the ranges of ``right`` that align with consecutive lines of ``left``."""
    matches = enumerate(align(left, right))
    runs = (
        list(run)
        for _, run in groupby(matches, key=lambda m: (m[1][0] - m[0], m[1][1] - m[0]))
    )
    return [range(run[0][1][1], run[-1][1][1] + 1) for run in runs]


def find_moved_blocks(
    left: Sequence[int], right: Sequence[int], aligned_blocks: Sequence[range]
) -> list[range]:
    """Return the maximal ranges of ``right`` that occur anywhere in ``left`` and contain an unaligned line.

    The ranges may overlap ``aligned_blocks`` and each other.
    """
    unaligned = sorted(set(range(len(right))).difference(*aligned_blocks))
    if set(left).isdisjoint(right[position] for position in unaligned):
        return []
    stop_by_start = {
        stop - length: stop
        for stop, length in enumerate(_match_lengths(left, right), 1)
    }
    runs = (range(start, stop) for start, stop in stop_by_start.items())
    return [
        run
        for run in runs
        if bisect_left(unaligned, run.start) < bisect_left(unaligned, run.stop)
    ]


def align(left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int]]:
    """Return the position pairs of matching lines, ascending on both sides.

    The common prefix and suffix are matched first. Between them, the longest increasing subsequence of unique common
    lines provides the anchors, and the gaps around those anchors are aligned in the same way.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if left_start == left_end or right_start == right_end:
            continue
        anchors = _longest_increasing_subsequence(
            _find_anchors(
                _index_line_positions(left, left_start, left_end),
                _index_line_positions(right, right_start, right_end),
            )
        )
        if anchors:
            matches += anchors
            boundaries = [
                (left_start - 1, right_start - 1),
                *anchors,
                (left_end, right_end),
            ]
            gaps += [
                (a + 1, c, b + 1, d)
                for (a, b), (c, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(matches)


def _match_lengths(left: Sequence[int], right: Sequence[int]) -> Iterator[int]:
    """For each line of ``right``, yield the length of the longest run ending there that also occurs in ``left``."""
    transitions, links, lengths = _build_suffix_automaton(left)
    state = length = 0
    for line in right:
        while state and line not in transitions[state]:
            state = links[state]
            length = lengths[state]
        if line in transitions[state]:
            state = transitions[state][line]
            length = length + 1
        yield length


def _build_suffix_automaton(
    lines: Sequence[int],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Return each state's transitions, suffix link and maximum match length.

    The automaton tracks all occurrences of a line at once, so matching takes linear time.
    """
    transitions = [{}]
    links = [-1]
    lengths = [0]
    last = 0

    def add_state(state_transitions: dict[int, int], link: int, length: int) -> int:
        transitions.append(state_transitions)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    for line in lines:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and line not in transitions[state]:
            transitions[state][line] = last
            state = links[state]
        if state < 0:
            continue
        links[last] = target = transitions[state][line]
        if lengths[target] > lengths[state] + 1:
            links[last] = links[target] = clone = add_state(
                dict(transitions[target]), links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state][line] == target:
                transitions[state][line] = clone
                state = links[state]
    return transitions, links, lengths


def _index_line_positions(
    lines: Sequence[int], start: int, end: int
) -> dict[int, list[int]]:
    positions = defaultdict(list)
    for position in range(start, end):
        positions[lines[position]].append(position)
    return positions


def _find_anchors(
    left: dict[int, list[int]], right: dict[int, list[int]]
) -> list[tuple[int, int]]:
    """Pair the positions of lines that occur once on each side, or, failing that, each line's n-th occurrences."""
    common = [(left[line], right[line]) for line in left.keys() & right.keys()]
    unique = [
        (left_pos, right_pos)
        for left_pos, right_pos in common
        if len(left_pos) == len(right_pos) == 1
    ]
    return sorted(
        pair
        for left_pos, right_pos in unique or common
        for pair in zip(left_pos, right_pos)
    )


def _longest_increasing_subsequence(
    anchors: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of anchors whose right positions also increase, using patience sorting."""
    tops, piles = [], []
    for anchor in anchors:
        pile = bisect_left(tops, anchor[1])
        tops[pile : pile + 1] = [anchor[1]]
        piles[pile : pile + 1] = [(anchor, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        anchor, node = node
        subsequence.append(anchor)
    return subsequence[::-1]
