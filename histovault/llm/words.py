"""Fast word hashing over whole Arrow text columns.

Texts are handled as UTF-8 bytes.  A 256-entry table folds each byte: separators become 0, other
bytes their folded value.  Every word gets a 64-bit polynomial hash, taken from a running sum over
the bytes, so that no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # any odd number: it must have an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


def folding(separators: bytes) -> np.ndarray:
    """Table that lower-cases A-Z and maps ``separators`` to 0; other bytes get 64-bit codes."""
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    codes = mixed(folded + np.uint64(1))
    codes[list(separators)] = 0
    return codes


def mixed(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit mixing, so that every bit of a hash depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Words are runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = folding(bytes(c for c in range(128) if not (48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122)))
#: Words are what white space separates.
SPACED = folding(b" \t\n\v\f\r")


def _power(base: int, n: int, name: str) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        size = max(n, PIECE_BYTES + 1)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= 4 * PIECE_BYTES:  # powers for one giant word aren't worth keeping
            _powers[name] = have
    return have[:n]


@dataclass
class Words:
    """Words of a run of documents: ``hashes[first[i]:first[i + 1]]`` are those of document i.

    ``starts`` and ``ends`` are byte offsets into ``data``; ``stems`` hashes the words' first bytes.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    stems: np.ndarray
    data: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets in them; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=len(column) + 1, offset=8 * column.offset) if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def _hash_piece(data: np.ndarray, codes: np.ndarray, cuts: np.ndarray, stem: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, starts, ends and stem hashes in ``data``; no word reaches across ``cuts``."""
    coded = codes[data]
    inside = coded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(coded * _power(_BASE, len(data), "up"), out=sums[1:])
    back = _power(_INVERSE, len(data), "down")[starts]
    stems = mixed((sums[np.minimum(ends, starts + stem)] - sums[starts]) * back) if stem else starts[:0].astype(np.uint64)
    return mixed((sums[ends] - sums[starts]) * back), starts, ends, stems


def _next_separator(data: np.ndarray, codes: np.ndarray, at: int) -> int:
    while at < len(data):
        gaps = np.flatnonzero(codes[data[at : at + PIECE_BYTES]] == 0)
        if len(gaps):
            return at + int(gaps[0])
        at += PIECE_BYTES
    return len(data)


def hash_words(column: pa.Array, codes: np.ndarray, stem: int = 0) -> Words:
    """Hash every word of every text, whatever its length, and its first ``stem`` bytes if asked."""
    data, bounds = text_bytes(column)
    parts, at = [], 0
    while at < len(data):
        to = min(at + PIECE_BYTES, len(data))
        if to < len(data):  # end a piece at a text's start or a separator
            k = int(np.searchsorted(bounds, to, "right")) - 1
            if bounds[k] > at:
                to = int(bounds[k])
            else:
                to = _next_separator(data, codes, to)
        cuts = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, to)] - at
        hashes, starts, ends, stems = _hash_piece(data[at:to], codes, cuts, stem)
        parts.append((hashes, starts + at, ends + at, stems))
        at = to
    if not parts:
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    hashes, starts, ends, stems = (np.concatenate(x) for x in zip(*parts))
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, stems, data)


def text_slices(batch: pa.RecordBatch, column: str, size: int = 4 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` text bytes, one row at least."""
    if not batch.num_rows:
        return
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
