"""Split whole Arrow batches of texts into words without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 4 << 20

#: Bytes outside ``[\x20\x09-\x0D]``, which part words written with ASCII white space.
NOT_WHITE = np.ones(256, bool)
NOT_WHITE[[9, 10, 11, 12, 13, 32]] = False

#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])

#: Folds A-Z to a-z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Unicode's white space beyond ASCII, as UTF-8.
WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


class Words(NamedTuple):
    """The words of a batch: ``codes`` index ``vocabulary``; text i has words ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and ends; NULL counts as empty."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held is not None and offsets[-1] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each part holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def split_words(texts: pa.Array, inside: np.ndarray = NOT_WHITE, lower: bool = False) -> Words:
    """The maximal runs of ``inside`` bytes of each text, optionally with A-Z folded."""
    data, offsets = text_bytes(texts)
    data = LOWER[data] if lower else data
    keep = np.append(inside[data], False)
    first = keep.copy()
    first[1:] &= ~keep[:-1]
    first[offsets] |= keep[offsets]
    last = keep[:-1] & ~keep[1:]
    last[offsets[1:][offsets[1:] > 0] - 1] |= keep[offsets[1:][offsets[1:] > 0] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return _encoded(data[keep[:-1]], ends - starts, np.searchsorted(starts, offsets))


def split_chunks(texts: pa.Array) -> Words:
    """Cut each text before every run of white space, so that the parts put together are the text.

    Byte-level BPE never merges across such a cut: its split pattern lets
    white space begin a match but never end one that holds anything else.
    """
    data, offsets = text_bytes(texts)
    white = np.append(~NOT_WHITE[data], False)
    wide = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    for space in WIDE_SPACES if len(wide) else ():
        at = wide[data[wide] == space[0]]
        for k in range(1, len(space)):
            at = at[at + k < len(data)]
            at = at[data[at + k] == space[k]]
        for k in range(len(space)):
            white[at + k] = True
    first = white.copy()
    first[1:] &= ~white[:-1]
    first[offsets] = True
    starts = np.flatnonzero(first[:-1])
    return _encoded(data, np.diff(np.append(starts, len(data))), np.searchsorted(starts, offsets))


def _encoded(data: np.ndarray, lengths: np.ndarray, bounds: np.ndarray) -> Words:
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    words = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    coded = words.dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), bounds)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64, len(vocabulary))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each window of ``size`` consecutive words, given the words' hashes."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = mixed(total + hashes[k : k + count])
    return total
