"""Hashing, content-defined chunking and span utilities for a single document's words or bytes."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multipliers with good bit dispersion, from the SplitMix64 generator.
_COMBINE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT_32 = np.uint64(32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Document offsets of the segments that run from each anchor to the end of the next anchor's k-mer.

    `first` and `last` bound the start offsets of windows whose first segment is this one. `reach` is the
    maximum end offset of a window whose last segment is this one or an earlier one.
    """

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    last: np.ndarray
    reach: np.ndarray


def hash_pieces(pieces: Sequence[bytes | np.ndarray]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, pieces), np.uint64, len(pieces))


_BYTE_HASHES = hash_pieces([bytes([value]) for value in range(256)])


def hash_bytes(text: bytes) -> np.ndarray:
    return _BYTE_HASHES.take(np.frombuffer(text, np.uint8))


def hash_to_32_bits(ids: np.ndarray) -> np.ndarray:
    """Hash 64-bit ids to evenly distributed values in [0, 2**32), even if the ids follow a pattern."""
    return (ids.view(np.uint64) * _COMBINE_MULTIPLIER >> _SHIFT_32).view(np.int64)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Combine per-symbol hashes into one hash for each n-gram of `length` symbols."""
    for step in _doubling_steps(length):
        hashes = hashes[:-step] * _COMBINE_MULTIPLIER + hashes[step:]
        hashes ^= hashes >> _SHIFT_32
        hashes *= _MIX_MULTIPLIER
    return hashes


def split_at_anchors(hashes: np.ndarray, k: int, frame: int) -> Segments:
    """Split a sequence at its anchors: the k-mers with the minimum hash among any `frame` consecutive k-mers.

    Anchor selection is local to the frame (winnowing; Schleimer, Wilkerson and Aiken, 2003), so identical
    windows of at least `2 * frame + k - 1` symbols contain the same chain of one or more complete segments,
    regardless of position. Anchor density is about `2 / (frame + 1)`.
    """
    minimizers = hash_ngrams(hashes, k) & ~_LOW_32_MASK
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    for step in _doubling_steps(frame):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    if not len(minimizers):
        return Segments(*[np.empty(0, np.int64)] * 5)
    bounds = np.concatenate(
        ([0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [len(minimizers)])
    )
    anchors = (minimizers[bounds[:-1]] & _LOW_32_MASK).view(np.int64)
    return Segments(
        anchors[:-1],
        anchors[1:] + k,
        bounds[:-2],
        bounds[1:-1] - 1,
        bounds[2:] + (frame + k - 2),
    )


def hash_slices(
    sequence: bytes | np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a signed 64-bit hash of each slice of `sequence`."""
    slices = [
        sequence[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return hash_pieces(slices).view(np.int64)


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and every value that differs from its predecessor."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def find_run_ends(continues_run: np.ndarray) -> np.ndarray:
    """Return the last index of each item's run, given whether each item after the first continues a run."""
    ends = np.flatnonzero(np.append(~continues_run, True))
    return np.repeat(ends, np.diff(ends, prepend=-1))


def expand_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the positions covered by each span. A span that ends before it starts is treated as empty."""
    sizes = np.maximum(ends - starts, 0)
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their starts and ends in sorted order."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.append(True, gaps)], ends[np.append(gaps, True)]


def merge_spans_as_pairs(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Return the result of `merge_spans` as `(start, end)` pairs."""
    return list(
        zip(*(bound.tolist() for bound in merge_spans(starts, ends)), strict=True)
    )


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the offsets for combining a window with a shifted copy of itself until it covers `length` items."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        yield step
        covered += step
