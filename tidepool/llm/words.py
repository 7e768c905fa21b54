"""Hashed words and shingles of whole Arrow text columns, computed on the UTF-8 bytes.

Words are runs of bytes other than space and tab to carriage return (0x09-0x0D); A-Z count as a-z.
A column is hashed block by block, so memory follows the block, the longest word and 8 bytes a word,
whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 19

_GAP = np.zeros(256, dtype=bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
#: Bytes other than ASCII letters, digits and those of other letters: what stands between bare words.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix(codes + np.uint64(1))


_BYTE = _byte_values()


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """Powers of an odd base modulo 2**64, kept for the next block."""
    if len(_POWERS.get(base, ())) < count:
        steps = np.full(count, base, dtype=np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps)
    return _POWERS[base]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the `len + 1` bounds of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return content[bounds[0] : bounds[-1]], bounds - bounds[0]


def _next_gap(content: np.ndarray, at: int, gap: np.ndarray) -> int:
    while at < len(content):
        ahead = gap[content[at : at + 4096]]
        if ahead.any():
            return at + int(ahead.argmax())
        at += 4096
    return len(content)


def word_hashes(
    content: np.ndarray, bounds: np.ndarray, gap: np.ndarray = _GAP, stems: tuple[int, ...] = (),
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the `len + 1` bounds of the words of each text.

    gap: which bytes separate words. stems: for each length, a further row of hashes of the words cut to so
    many bytes, 0 where a word is no longer than that; the result then has `1 + len(stems)` rows.
    """
    hashes, starts_at, begin = [], [], 0
    while begin < len(content):
        end = _next_gap(content, min(len(content), begin + BLOCK_BYTES), gap)
        block = content[begin:end]
        inside = ~gap[block]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = bounds[np.searchsorted(bounds, begin, "right") : np.searchsorted(bounds, end, "left")] - begin
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        size = max(len(block), 2 * BLOCK_BYTES)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[block] * _powers(_BASE, size)[: len(block)], out=sums[1:])
        shift = _powers(_INVERSE, size)[starts]
        found = [mix((sums[ends] - sums[starts]) * shift)]
        for length in stems:
            longer = ends - starts > length
            cut = mix((sums[np.where(longer, starts + length, starts)] - sums[starts]) * shift + np.uint64(length))
            found.append(np.where(longer, cut, np.uint64(0)))
        hashes.append(np.stack(found) if stems else found[0])
        starts_at.append(starts + begin)
        begin = end
    if not hashes:
        return np.zeros((1 + len(stems), 0) if stems else 0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    return np.concatenate(hashes, axis=-1), np.searchsorted(np.concatenate(starts_at), bounds)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of `size` words of one text; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for step in range(size):
        total = total * np.uint64(_BASE) + words[step : len(words) - size + 1 + step]
    return mix(total)


def slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[pa.Array]:
    """A text column in runs of rows of up to `limit` bytes; a longer text is a run of its own."""
    lengths = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(texts):
        base = lengths[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(lengths, base + limit, "right")))
        yield texts.slice(begin, end - begin)
        begin = end
