"""64-bit hashes of words and of runs of words, computed over whole texts with numpy.

A word is a run of bytes other than space and the controls 0x09 to 0x0D.
Hashes are polynomials modulo 2**64, so the hash of any run of words comes
from two running sums; a final mix spreads them over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes hashed at once; longer texts are cut between words.
BLOCK = 1 << 20
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))


def _power_table(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_POWERS = _power_table(_BASE, BLOCK + 1)
_INVERSES = _power_table(_BASE_INVERSE, BLOCK + 1)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= BLOCK + 1:
        return _POWERS[:n], _INVERSES[:n]
    return _power_table(_BASE, n), _power_table(_BASE_INVERSE, n)


def running_sums(codes: np.ndarray) -> np.ndarray:
    """What the hashes of all runs of these codes are made from."""
    powers, _ = _tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each run codes[start:end]; equal runs have equal hashes wherever they stand."""
    _, inverses = _tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def _blocks(data: np.ndarray) -> Iterator[np.ndarray]:
    at = 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data):  # move on to the next space, so that no word is cut
            spaces = np.flatnonzero(_IS_SPACE[data[end : end + BLOCK]])
            if len(spaces):
                end += int(spaces[0])
                break
            end = min(end + BLOCK, len(data))
        yield data[at:end]
        at = end


def word_hashes(text: str, lower: bool = False) -> np.ndarray:
    """One hash per word of the text, in order; lower=True folds A-Z first."""
    raw = text.encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw.translate(_LOWER) if lower else raw, dtype=np.uint8)
    found = []
    for block in _blocks(data):
        inside = np.zeros(len(block) + 2, dtype=np.int8)
        inside[1:-1] = ~_IS_SPACE[block]
        edges = np.flatnonzero(np.diff(inside))
        found.append(run_hashes(running_sums(_BYTE_CODE[block]), edges[0::2], edges[1::2]))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of `size` consecutive words; none if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(n)
    return run_hashes(running_sums(words), starts, starts + size)


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's `size`-word shingles, A-Z lower-cased.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words, or a null, has none.
    """
    words = word_hashes(text, lower=True) if text else np.zeros(0, dtype=np.uint64)
    if 0 < len(words) < size:
        return window_hashes(words, len(words)) ^ np.uint64(len(words))
    return np.unique(window_hashes(words, size))
