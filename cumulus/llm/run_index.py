"""Run-length index of a set of byte strings, and the long matches found with it.

The Burrows-Wheeler transform lists the byte before every suffix, in the
order of the suffixes. In repetitive text it falls into few runs of one byte.
The index keeps these runs, each with the suffixes at its two ends.

Inside a run, two neighbouring suffixes follow the same byte, so their match
is the tail of a longer one. Every longest match therefore shows between the
end of one run and the start of the next: comparing these suffixes only gives
the match lengths of all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD = 7  # symbols of 9 bits that fit into one number


@dataclass
class RunIndex:
    """Strings joined into `data`; `left` is how many bytes each place has to the end of its string."""

    data: np.ndarray
    left: np.ndarray
    words: np.ndarray
    symbols: np.ndarray  # the byte of each run; -1 where a string starts
    first: np.ndarray  # the suffix at the start of each run
    last: np.ndarray  # the suffix at its end


def shifted(values: np.ndarray, by: int) -> np.ndarray:
    """`values` from place `by` on, with zeros at the end."""
    out = np.zeros_like(values)
    out[:max(len(values) - by, 0)] = values[by:]
    return out


def first_words(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next bytes of every place as one number that sorts like them; ends of strings come first."""
    symbols, out = data.astype(np.int64) + 1, np.zeros(len(data), np.int64)
    for i in range(WORD):
        out = out << 9 | np.where(left > i, shifted(symbols, i), 0)
    return out


def sort_suffixes(words: np.ndarray, left: np.ndarray) -> np.ndarray:
    """All suffixes in order, by doubling the compared length; equal ones in the order of their places."""
    order = np.argsort(words)
    rank = np.empty(len(order), np.int64)  # the first place in `order` of all suffixes that are equal so far
    places, keys, depth = np.arange(len(order)), words[order], WORD
    while True:
        new = np.diff(keys, prepend=-1) != 0
        rank[order[places]] = np.maximum.accumulate(np.where(new, places, 0))
        tied = ~(new & np.append(new[1:], True))
        places = places[tied]
        open_places = places[left[order[places]] >= depth]  # the ends of shorter ones are compared already
        if not len(open_places):
            break
        items = order[open_places]
        rest = np.where(left[items] > depth, rank[np.minimum(items + depth, len(rank) - 1)] + 1, 0)
        keys = rank[items] << 32 | rest
        by_key = np.argsort(keys)
        order[open_places], keys = items[by_key], keys[by_key]
        places, depth = open_places, depth * 2
    return order[np.argsort(rank[order] << 32 | order)]


def build(strings: list[bytes]) -> RunIndex:
    """The index of strings that are not empty."""
    data, sizes = np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings])
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    words = first_words(data, left)
    order = sort_suffixes(words, left)
    before = np.append(-1, data[:-1].astype(np.int16))
    before[np.cumsum(sizes)[:-1]] = -1
    before = before[order]
    starts = np.flatnonzero((np.diff(before, prepend=-2) != 0) | (before < 0))
    return RunIndex(data, left, words, before[starts], order[starts], order[np.append(starts[1:], len(order)) - 1])


def longest_matches(index: RunIndex, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, other place, length) of matches of at least `least` bytes that no byte before them extends.

    Every string of that length that occurs twice lies in one of them, at each of its places.
    """
    a, b = index.last[:-1], index.first[1:]
    most = np.minimum(index.left[a], index.left[b])
    a, b, most = (x[most >= least] for x in (a, b, most))
    size, going = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(going):
        going = going[index.words[a[going] + size[going]] == index.words[b[going] + size[going]]]
        size[going] += WORD
        going = going[size[going] < most[going]]
    long = size > least - WORD
    a, b, most, size = a[long], b[long], most[long], np.minimum(size, most)[long]
    going = np.flatnonzero(size < most)
    while len(going):  # the bytes of the first word that differs
        going = going[index.data[a[going] + size[going]] == index.data[b[going] + size[going]]]
        size[going] += 1
        going = going[size[going] < most[going]]
    return a[size >= least], b[size >= least], size[size >= least]


def repeated_spans(strings: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, start, end) of the stretches covered by strings of `least` bytes that occur more than once."""
    index = build(strings)
    a, b, size = longest_matches(index, least)
    depth = np.zeros(len(index.data) + 1, np.int32)
    for places in (a, b):
        np.add.at(depth, places, 1)
        np.add.at(depth, places + size, -1)
    covered = np.cumsum(depth[:-1]) > 0
    ends_here = index.left == 1
    starts_here = np.append(True, ends_here[:-1])
    start = np.flatnonzero(covered & (starts_here | ~np.append(False, covered[:-1])))
    end = np.flatnonzero(covered & (ends_here | ~np.append(covered[1:], False))) + 1
    firsts = np.flatnonzero(starts_here)
    string = np.searchsorted(firsts, start, "right") - 1
    return string, start - firsts[string], end - firsts[string]
