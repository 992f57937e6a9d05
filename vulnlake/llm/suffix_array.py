"""Suffix arrays by induced sorting, and the common prefixes of neighbours in them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _classify(symbols: np.ndarray) -> np.ndarray:
    """True for each suffix that is smaller than the next one; the last suffix is larger than the end."""
    changes = np.append(np.flatnonzero(symbols[1:] != symbols[:-1]), len(symbols) - 1)
    rises = np.append(symbols[changes[:-1]] < symbols[changes[:-1] + 1], False)
    return np.repeat(rises, np.diff(changes, prepend=-1))  # in a run of equal symbols, what follows it decides


def _induce(text: Sequence[int], smaller: bytes, tails: list[int], seeds: list[int]) -> list[int]:
    """Order all suffixes from seeds that are in order, by two passes over the array.

    ``tails`` holds where the suffixes that start with each symbol end.
    """
    array = [-1] * len(text)
    ends = tails[:]
    for i in reversed(seeds):
        ends[text[i]] -= 1
        array[ends[text[i]]] = i
    heads = [0, *tails[:-1]]
    last = len(text) - 1  # nothing follows it, so it comes before all others with its symbol
    array[heads[text[last]]] = last
    heads[text[last]] += 1
    for i in array:
        if i > 0:
            i -= 1
            if not smaller[i]:
                symbol = text[i]
                array[heads[symbol]] = i
                heads[symbol] += 1
    ends = tails[:]
    for i in reversed(array):  # sees what the loop puts further down
        if i > 0:
            i -= 1
            if smaller[i]:
                symbol = text[i]
                ends[symbol] = end = ends[symbol] - 1
                array[end] = i
    return array


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of the suffixes of ``text`` (bytes or small numbers) in ascending order, in linear time.

    Suffixes are classed as smaller or larger than the one after them. The leftmost smaller ones
    of each run are sorted by the stretches between them: one induced pass orders and names the
    stretches, and where names repeat, the string of names is sorted the same way.
    """
    if len(text) < 2:
        return list(range(len(text)))
    symbols = np.frombuffer(text, np.uint8) if isinstance(text, bytes) else np.array(text)
    marks = _classify(symbols)
    smaller, tails = marks.tobytes(), np.cumsum(np.bincount(symbols)).tolist()
    leftmost = (np.flatnonzero(marks[1:] & ~marks[:-1]) + 1).tolist()
    if len(leftmost) > 1:
        ends = [0] * len(text)
        for i, end in zip(leftmost, leftmost[1:]):
            ends[i] = end + 1
        ends[leftmost[-1]] = len(text) + 1  # longer than any slice, so that it equals no other stretch
        names, name, before, size = ends[:], -1, None, 0
        for i in _induce(text, smaller, tails, leftmost):
            if end := ends[i]:
                stretch = text[i:end]
                if stretch != before or size != end - i:
                    name, before, size = name + 1, stretch, end - i
                names[i] = name
        short = [names[i] for i in leftmost]
        if name + 1 < len(leftmost):
            leftmost = [leftmost[k] for k in suffix_array(short)]
        else:
            leftmost = [i for _, i in sorted(zip(short, leftmost))]
    return _induce(text, smaller, tails, leftmost)


def common_prefixes(text: bytes, array: list[int]) -> list[int]:
    """For each position of ``text``, the bytes that its suffix shares with the one before it in ``array``.

    The values are in text order (permuted), in which each is at least the last one less one.
    """
    before = [-1] * len(text)
    for a, b in zip(array, array[1:]):
        before[b] = a
    shared, length, size = [0] * len(text), 0, len(text)
    for i, j in enumerate(before):
        if j < 0:
            length = 0
            continue
        top = size - (i if i > j else j)
        while length < top and text[i + length] == text[j + length]:
            length += 1
        shared[i] = length
        if length:
            length -= 1
    return shared
