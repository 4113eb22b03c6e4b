"""Words of many texts at once, as 64-bit hashes in numpy arrays.

The operators that compare texts work on these arrays inside Spark tasks.  Texts are taken in
slices of a few megabytes, so that memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

SPACE = 32
MIX = np.uint64(0x9E3779B97F4A7C15)
#: The first 0 to 8 bytes of a little-endian 64-bit number.
KEPT = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Longer words are hashed one by one.
LONG = 64


def _table(separators: bytes) -> bytes:
    table = bytearray(range(256))
    for upper in range(ord("A"), ord("Z") + 1):
        table[upper] = upper + 32
    for byte in separators:
        table[byte] = SPACE
    return bytes(table)


#: Words are runs of anything but space, tab, line feed, vertical tab, form feed, return.
BLANKS = _table(b"\t\n\v\f\r")
#: Words are runs of letters and digits; every ASCII sign separates.
SIGNS = _table(bytes(b for b in range(128) if not chr(b).isalnum()))


def slices(sizes: list[int], limit: int = 1 << 22) -> Iterator[slice]:
    """Consecutive ranges whose sizes add up to about ``limit``; at least one item each."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: list[bytes], table: bytes) -> tuple[np.ndarray, ...]:
    """Hash, text number, first byte and end of every word, in order.

    Byte positions count within the word's own text.  A text without words adds nothing.
    """
    joined = b" " + b" ".join(texts).translate(table) + b" " * 8
    inside = np.frombuffer(joined, np.uint8) != SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[::2], edges[1::2]
    length = end - begin
    # Eight bytes from any place on, in one step for all words that are long enough.
    eights = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = mix((eights[begin + 1] & KEPT[np.minimum(length, 8)]) + length.astype(np.uint64))
    longer = np.flatnonzero(length > 8)
    for done in range(8, LONG, 8):
        rest = length[longer] - done
        hashes[longer] = mix(hashes[longer] * MIX ^ (eights[begin[longer] + 1 + done]
                                                     & KEPT[np.minimum(rest, 8)]))
        longer = longer[rest > 8]
    for word in longer:
        hashes[word] = xxhash.xxh64_intdigest(joined[begin[word] + 1:end[word] + 1])
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(begin, offsets))
    owner = np.repeat(np.arange(len(texts)), counts)
    start = np.repeat(offsets[:-1], counts)
    return hashes, owner, begin - start, end - start


def utf8(texts) -> list[bytes]:
    """Texts as bytes; a null text is empty."""
    return [b"" if t is None else t.encode("utf-8", "replace") for t in texts]


def word_heads(texts: list[bytes], table: bytes, owner: np.ndarray, begin: np.ndarray,
               end: np.ndarray, size: int) -> np.ndarray:
    """Hash of the first ``size`` (at most 7) bytes of every word that ``word_hashes`` found."""
    joined = b" ".join(texts).translate(table) + b" " * 8
    eights = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    heads = eights[offsets[owner] + begin] & KEPT[np.minimum(end - begin, size)]
    return mix(heads ^ mix(np.uint64([size])))
