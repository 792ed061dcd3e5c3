"""Vectorized word hashing for batches of texts, avoiding a Python object per word."""

from collections.abc import Sequence

import numpy as np
import xxhash

LONG_WORD_BYTES = 32

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize on ASCII whitespace and return each word's text index and 64-bit hash."""
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = _mix64(lengths.astype(np.uint64))
    pending = slice(None)
    for offset in range(0, LONG_WORD_BYTES, 8):
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = _mix64(hashes[pending] ^ chunk)
        pending = np.flatnonzero(lengths > offset + 8)
    for idx in pending:
        hashes[idx] = xxhash.xxh3_64_intdigest(
            joined[starts[idx] : starts[idx] + lengths[idx]]
        )

    first_word_idx = starts.searchsorted(
        np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    return np.repeat(np.arange(len(texts)), np.diff(first_word_idx)), hashes.view(
        np.int64
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to ``values`` in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values
