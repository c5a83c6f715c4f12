"""Suffix arrays of byte strings by induced sorting, in numpy.

Suffixes are classified by whether they are smaller or larger than the next
one.  The leftmost-smaller substrings are sorted and named, the string of names
is ranked, and the order of all other suffixes is induced from it in two linear
scans.  A scan handles one bucket of equal first bytes at a time.

Callers here compare a bounded number of bytes, so ranking stops at ``depth``.
The string of names has an alphabet as large as itself, for which scanning by
bucket does not pay in numpy; it is ranked by doubling instead.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the end of the text is smallest."""
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    at = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0


def _scan(
    text: np.ndarray, kind: np.ndarray, queues: dict[int, list[np.ndarray]], others: dict[int, np.ndarray], order: list[int]
) -> dict[int, np.ndarray]:
    """Induce the suffixes of one kind: ``queues`` has those already known by first byte, ``others`` the other kind."""
    done = {}
    for c in order:
        waves, waiting = [], queues[c]
        while waiting:
            wave = np.concatenate(waiting)
            queues[c] = waiting = []
            waves.append(wave)
            _induce(text, kind, wave, queues)
            # Runs of one byte induce suffixes in their own bucket.
            waiting = queues[c]
        done[c] = np.concatenate(waves) if waves else np.empty(0, np.int32)
        _induce(text, kind, others[c], queues)
    return done


def _induce(text: np.ndarray, kind: np.ndarray, suffixes: np.ndarray, queues: dict[int, list[np.ndarray]]) -> None:
    before = suffixes[suffixes > 0] - 1
    before = before[kind[before]]
    if not len(before):
        return
    first = text[before]
    order = np.argsort(first, kind="stable")
    first, before = first[order], before[order]
    cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
    for c, part in zip(first[np.concatenate([[0], cuts])].tolist(), np.split(before, cuts)):
        queues[c].append(part)


def _sort_from(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All suffixes, induced from leftmost-smaller ones in the given order."""
    letters = np.flatnonzero(np.bincount(text, minlength=256)).tolist()
    first = text[starts]
    order = np.argsort(first, kind="stable")
    bounds = np.searchsorted(first[order], np.arange(257))
    seeds = {c: starts[order[bounds[c] : bounds[c + 1]]] for c in letters}
    queues: dict[int, list[np.ndarray]] = {c: [] for c in letters}
    queues[int(text[-1])].append(np.array([len(text) - 1], np.int32))
    larger = _scan(text, ~smaller, queues, seeds, letters)
    # The second scan runs from the largest suffix to the smallest.
    backwards = {c: larger[c][::-1] for c in letters}
    small = _scan(text, smaller, {c: [] for c in letters}, backwards, letters[::-1])
    return np.concatenate([part for c in letters for part in (larger[c], small[c][::-1])])


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number, padded with zeros."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray((len(text),), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)


def _names(text: np.ndarray, starts: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Rank of the substring from each leftmost-smaller suffix up to the next, equal ones alike, in text order."""
    length = np.diff(starts, append=len(text) - 1) + 1
    place = np.searchsorted(starts, ordered)
    words = words_at(text)
    size = length[place]
    new = np.concatenate([[True], size[1:] != size[:-1]])
    for done in range(0, int(size.max()), 8):
        open_ = np.flatnonzero(~new & (size > done))
        if not len(open_):
            break
        unused = (8 * (8 - np.clip(size[open_] - done, 0, 8))).astype(np.uint64)
        a, b = words[ordered[open_] + done], words[ordered[open_ - 1] + done]
        new[open_] = ((a ^ b) >> unused) != 0
    names = np.empty(len(starts), np.int64)
    names[place] = np.cumsum(new) - 1
    return names


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of a uint8 array, in order of their first ``depth`` bytes."""
    if not len(text):
        return np.empty(0, np.int32)
    smaller = _smaller(text)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    if not len(starts):
        return _sort_from(text, smaller, starts)
    order = _sort_from(text, smaller, starts)
    is_start = np.zeros(len(text), bool)
    is_start[starts] = True
    rank = _names(text, starts, order[is_start[order]])
    reach = 1
    # A name covers two bytes at least.
    while 2 * reach < depth and rank.max() + 1 < len(rank):
        following = np.zeros(len(rank), np.int64)
        following[:-reach] = rank[reach:] + 1
        rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)[1]
        reach *= 2
    return _sort_from(text, smaller, starts[np.argsort(rank, kind="stable")])
