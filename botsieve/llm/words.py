"""Vectorised tokenisation of text batches into NumPy arrays of byte offsets and hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte translation tables that map every delimiter to a space, so tokens are the runs of non-space bytes.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
ALPHANUMERIC_TRANSLATION = bytes(
    byte if byte > 0x7F else ord(chr(byte).lower()) if chr(byte).isalnum() else 0x20
    for byte in range(256)
)

SLICE_BYTES = 1 << 20
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finaliser, which is bijective and so adds no collisions."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def lookup_hashes(
    sorted_hashes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``values`` in ``sorted_hashes``. Returns the matching indices in ``values`` and in ``sorted_hashes``."""
    mask = (1 << min(24, len(sorted_hashes).bit_length() + 5)) - 1
    may_match = np.zeros(mask + 1, bool)
    may_match[sorted_hashes.view(np.int64) & mask] = True
    candidates = np.flatnonzero(may_match[values.view(np.int64) & mask])
    indices = np.minimum(
        np.searchsorted(sorted_hashes, values[candidates]), len(sorted_hashes) - 1
    )
    found = sorted_hashes[indices] == values[candidates]
    return candidates[found], indices[found]


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values, by doubling. The output is shorter by ``width - 1``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hashes[:-step] * GOLDEN_GAMMA + hashes[step:]
        hashes ^= hashes >> np.uint64(32)
        current_width += step
    return mix64(hashes)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values. The output is shorter by ``width - 1``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``max_bytes`` to bound memory usage. Individual texts are never split."""
    byte_offsets = counts_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1
    )[:-1]
    bounds = [*run_starts(byte_offsets // max_bytes), len(texts)]
    return (texts[start:end] for start, end in zip(bounds, bounds[1:]))


def release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive their tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class TokenizedTexts:
    """The tokens of a batch of texts, indexed consecutively across the batch. A null text has no tokens.

    Token ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` holds tokens ``first[t]`` up to ``first[t + 1]``.
    """

    def __init__(self, texts: pa.Array, translation: bytes) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.raw = b" ".join([b"", *encoded, b" " * 8])
        self.data = self.raw.translate(translation)
        self.text_starts = 1 + counts_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )
        in_token = np.frombuffer(self.data, np.uint8) != 0x20
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its first ``max_bytes`` bytes."""
        lengths = (
            self.ends - self.starts
            if max_bytes is None
            else np.minimum(self.ends - self.starts, max_bytes)
        )
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        hashes = mix64(
            (chunks[self.starts] & masks[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_tokens = np.flatnonzero(lengths > 8)
        if len(long_tokens):
            tail_counts = (lengths[long_tokens] - 1) // 8
            offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
            token_indices = np.repeat(long_tokens, tail_counts)
            tail_chunks = (
                chunks[self.starts[token_indices] + offsets]
                & masks[np.minimum(lengths[token_indices] - offsets, 8)]
            )
            hashes[long_tokens] += np.add.reduceat(
                mix64(mix64(tail_chunks) + offsets.view(np.uint64)),
                counts_to_offsets(tail_counts)[:-1],
            )
        return hashes

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` tokens that lies within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def owners(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given token."""
        return np.searchsorted(self.first, token_indices, side="right") - 1

    def span(self, start: int, end: int) -> list[bytes]:
        """Return the tokens from ``start`` (inclusive) to ``end`` (exclusive)."""
        return (
            self.data[self.starts[start] : self.ends[end - 1]].split()
            if end > start
            else []
        )
