"""Words of whole texts, and 64-bit hashes of runs of words.

Texts reach Python as UTF-8 bytes. ``bytes.split()`` then breaks at the six ASCII white-space
characters and nothing else, so a word is a maximal run of ``[^\\x20\\x09-\\x0D]``.
"""

from __future__ import annotations

import numpy as np
import xxhash

LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code for each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def joined_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring runs from the hashes of each."""
    mixed = (left * _FIRST) ^ (right + (left >> _HALF))
    mixed *= _SECOND
    return mixed ^ (mixed >> _HALF)


def run_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive codes; empty if there are fewer.

    Runs of 1, 2, 4, ... codes are hashed from two halves each, and joined to ``size``, so the
    work per code grows with the logarithm of the size.
    """
    count = len(codes) - size + 1
    if count < 1:
        return codes[:0]
    done, width = None, 0
    power, step = codes, 1
    while size:
        if size & 1:
            done = power if done is None else joined_hash(done[: len(power) - width], power[width:])
            width += step
        size >>= 1
        if size:
            power = joined_hash(power[:-step], power[step:])
            step *= 2
    return done[:count]
