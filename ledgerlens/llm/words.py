"""Hashed words and shingles of whole Arrow text columns.

Texts stay in their Arrow buffer: words are found by byte class and hashed
with numpy for many documents at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 4_000_000

#: The reach that takes words of any length whole.
WHOLE = 1 << 62

_rng = np.random.Generator(np.random.PCG64(20_240_607))
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words are runs of anything but space and the controls 9 to 13.
BETWEEN_SPACES = np.ones(256, dtype=bool)
BETWEEN_SPACES[[9, 10, 11, 12, 13, 32]] = False

#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
LETTERS_DIGITS = np.zeros(256, dtype=bool)
LETTERS_DIGITS[48:58] = LETTERS_DIGITS[65:91] = LETTERS_DIGITS[97:123] = LETTERS_DIGITS[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits of the result depend on all bits of ``x``."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_slice(data: np.ndarray, rows: np.ndarray, is_word: np.ndarray,
                reaches: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts that lie end to end in ``data``, a row for each reach, and how many words each text has."""
    data = LOWER[data]
    inside = np.flatnonzero(is_word[data])
    if not len(inside):
        return np.empty((len(reaches), 0), np.uint64), np.zeros(len(rows) - 1, np.int64)
    new = np.empty(len(inside), bool)
    new[0] = True
    np.not_equal(inside[1:], inside[:-1] + 1, out=new[1:])
    cuts = np.searchsorted(inside, rows)  # a text's end also ends its last word
    new[cuts[:-1][cuts[:-1] < len(inside)]] = True
    starts = np.flatnonzero(new)
    lengths = np.diff(starts, append=len(inside))
    powers = np.multiply.accumulate(np.full(lengths.max(), _STEP, np.uint64))
    place = np.arange(len(inside)) - np.repeat(starts, lengths)
    sums = np.zeros(len(inside) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data[inside]] * powers[place], out=sums[1:])
    sizes = [np.minimum(lengths, reach) for reach in reaches]
    hashes = np.array([mix(sums[starts + n] - sums[starts] + n.astype(np.uint64)) for n in sizes])
    return hashes, np.diff(np.searchsorted(starts, cuts))


def prefix_hashes(texts: pa.Array, is_word: np.ndarray,
                  reaches: tuple[int, ...]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a text column: first row, hashes of its lower-cased words in order, and words per row.

    The hashes have a row for each of ``reaches``, made from at most that many
    leading bytes of each word.  A null has no words.  Equal words have equal
    hashes in every task.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        part = offsets[row:end + 1]
        yield row, *_hash_slice(data[part[0]:part[-1]], part - part[0], is_word, reaches)
        row = end


def word_hashes(texts: pa.Array, is_word: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``prefix_hashes`` of whole words, as one row."""
    for row, hashes, counts in prefix_hashes(texts, is_word, (WHOLE,)):
        yield row, hashes[0], counts


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``width`` words.

    A text of fewer words counts as one shingle; one without words has none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for _, hashes, counts in word_hashes(texts, BETWEEN_SPACES):
        ends = np.cumsum(counts)
        whole = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for i in range(width):
            whole += hashes[i:i + len(whole)] * factors[i]
        whole = mix(whole)
        for start, end in zip(ends - counts, ends, strict=True):
            n = end - start
            if n >= width:
                yield np.unique(whole[start:end - width + 1])
            elif n:
                yield mix(np.array([(hashes[start:end] * factors[:n]).sum() + np.uint64(n)], np.uint64))
            else:
                yield np.empty(0, np.uint64)
