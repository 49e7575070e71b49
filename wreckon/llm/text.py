"""Words and 64-bit hashes of word runs, computed inside tasks with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(29)


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text: what lies between ASCII white space. None has no words."""
    return text.encode().split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """Like :func:`words`, with A-Z in lower case and every other character as it is."""
    return text.encode().lower().split() if text else []


def hash_words(items: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash per pair of hashes; the order of the two matters."""
    out = (a * _FACTOR + b) * _FACTOR
    out ^= out >> _SHIFT
    return out * _FACTOR + np.uint64(1)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` neighbouring items, one per start."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = mix(out, hashes[k : k + n])
    return out


def shingle_set(text: str | None, length: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, in lower case.

    A text with fewer words than ``length`` has one shingle, its whole word sequence;
    a text without words has none.
    """
    hashes = hash_words(lower_words(text))
    return np.unique(run_hashes(hashes, min(length, len(hashes)))) if len(hashes) else hashes
