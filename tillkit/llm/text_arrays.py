"""Words and word n-grams of whole Arrow text columns, as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. All of these are single bytes in UTF-8, so the column's own byte
buffer is split without decoding it. Texts are taken in slices of a few megabytes,
which bounds the memory of a task whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: Bytes that part words: white space, or everything in ASCII but letters.
BREAKS = {False: np.isin(np.arange(256), SPACES),
          True: np.array([b < 128 and not chr(b).isalpha() for b in range(256)])}


def byte_codes(fold_case: bool, letters: bool = False) -> np.ndarray:
    """A 64-bit code for each byte, 0 for those that part words."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    codes[BREAKS[letters]] = 0
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` owns words ``bounds[i]`` to ``bounds[i + 1]``."""

    first_row: int
    data: np.ndarray          # the bytes of the texts
    text_start: np.ndarray    # where each text begins in data, and the end
    start: np.ndarray         # first byte of each word
    end: np.ndarray           # byte after each word
    hashes: np.ndarray        # 64-bit hash of each word
    bounds: np.ndarray        # first word of each text, and the number of words

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array | pa.ChunkedArray,
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts; null texts count as empty."""
    done = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        if not len(chunk):
            continue
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        held = chunk.buffers()[2]
        data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1
            to = min(max(to, at + 1), len(chunk))
            yield done + at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
            at = to
            # Arrow would keep freed memory, hundreds of MB in a Python worker that lives on after its task.
            pa.default_memory_pool().release_unused()
        done += len(chunk)


def split_words(column: pa.Array | pa.ChunkedArray, fold_case: bool = False,
                letters: bool = False) -> Iterator[Words]:
    """The words of every text of ``column``, slice by slice.

    ``fold_case`` equates A-Z and a-z; ``letters`` takes runs of letters as words instead.
    """
    codes = byte_codes(fold_case, letters)
    for first, data, offsets in text_slices(column):
        solid = np.zeros(len(data) + 1, bool)
        solid[:-1] = codes[data] != 0
        begins = solid[:-1].copy()
        begins[1:] &= ~solid[:-2]
        at_start = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[at_start] = solid[at_start]
        start = np.flatnonzero(begins)
        ends = solid[:-1] & ~solid[1:]
        last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        ends[last] = solid[last]
        end = np.flatnonzero(ends) + 1
        if len(start):
            length = end - start
            power = np.full(int(length.max()) + 1, 0xD6E8FEB86659FD93, np.uint64)
            power[0] = 1
            power = np.cumprod(power, dtype=np.uint64)
            word = np.repeat(np.arange(len(start)), length)
            inside = np.flatnonzero(solid[:-1])
            terms = codes[data[inside]] * power[inside - start[word]]
            firsts = np.concatenate(([0], np.cumsum(length)[:-1]))
            hashes = mix(np.add.reduceat(terms, firsts) + length.astype(np.uint64))
        else:
            hashes = np.zeros(0, np.uint64)
        yield Words(first, data, offsets, start, end, hashes, np.searchsorted(start, offsets))


def ngram_hashes(words: Words, n: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each ``n`` consecutive words, in order, and the bounds of each text's run.

    With ``whole_if_short`` a text of fewer words has one hash of all it has.
    """
    total, counts = len(words.hashes), np.diff(words.bounds)
    padded = np.concatenate((words.hashes, np.zeros(n, np.uint64)))
    text = np.repeat(np.arange(len(words)), counts)
    left = words.bounds[1:][text] - np.arange(total)  # words from here to the end of the text
    out = np.zeros(total, np.uint64)
    for k in range(n):
        factor = mix(np.array([k + 1], np.uint64))[0] | np.uint64(1)
        out += np.where(left > k, padded[k:k + total], np.uint64(0)) * factor
    keep = left >= n
    if whole_if_short:
        short = (counts < n) & (counts > 0)
        keep[words.bounds[:-1][short]] = True
    bounds = np.concatenate(([0], np.cumsum(keep)))[words.bounds]
    return mix(out[keep]), bounds
