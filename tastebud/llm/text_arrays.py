"""Words and five-word shingles of Arrow text columns as flat numpy arrays.

A word is a run of characters other than ASCII white space.  All functions
work on the UTF-8 buffer of a whole column at once, so there is no Python loop
over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

# Bytes of text handled at once; the arrays made from a slice take about 40
# times its size.  A longer text is one slice of its own.
SLICE_BYTES = 2 << 20

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_CODES = np.random.default_rng(20_07).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_FACTORS = np.random.default_rng(19_97).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the ``len + 1`` offsets of the
    texts in them.  A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``size`` bytes of text (one
    row at least).  After the last one, Arrow gives back the memory it holds for
    reuse: Python workers outlive their tasks."""
    ends = np.cumsum(np.asarray(pc.binary_length(batch.column(text)).fill_null(0), dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the ``len + 1`` offsets of the
    texts' words in them."""
    solid = ~WHITE_SPACE[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[first] = solid[first]
    starts = np.flatnonzero(starts)
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = solid[last]
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the offsets of the texts' words."""
    starts, ends, texts = word_spans(data, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), texts
    lengths = ends - starts
    powers = np.full(int(lengths.max()), _STEP, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    # Only the words' own bytes, each times the power for its place in the word.
    places = np.arange(int(lengths.sum()))
    firsts = np.cumsum(lengths) - lengths
    places -= np.repeat(firsts, lengths)
    codes = _BYTE_CODES[data[~WHITE_SPACE[data]]]
    codes *= powers[places]
    return mix(np.add.reduceat(codes, firsts)), texts


def shingle_hashes(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every five neighbouring words, and the offsets of the texts'
    shingles.  A text of one to four words has one shingle of all its words; a
    text without words has none."""
    n = np.diff(texts)
    shingles = np.where(n > 0, np.maximum(n - SHINGLE_WORDS + 1, 1), 0)
    ends = np.cumsum(shingles)
    at = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(texts[:-1] - (ends - shingles), shingles)
    stop = np.repeat(texts[1:], shingles)
    h = np.zeros(len(at), np.uint64)
    for k, factor in enumerate(_WORD_FACTORS):
        inside = at + k < stop
        h += np.where(inside, words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else 0, 0) * factor
    return mix(h), np.concatenate([[0], ends]).astype(np.int64)


def text_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``shingle_hashes`` of a text column."""
    return shingle_hashes(*word_hashes(*utf8(column)))


def distinct_per_text(hashes: np.ndarray, texts: np.ndarray,
                      bits: int = 40) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes of each text in ascending order, cut to their upper
    ``bits`` (40 at most), with their counts and the new offsets."""
    owner = np.repeat(np.arange(len(texts) - 1, dtype=np.uint64), np.diff(texts))
    keys = np.sort(owner << np.uint64(bits) | hashes >> np.uint64(64 - bits))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    keys = keys[at]
    bounds = np.searchsorted(keys, np.arange(len(texts), dtype=np.uint64) << np.uint64(bits))
    return keys & np.uint64(2**bits - 1), np.diff(np.append(at, len(new))), bounds
