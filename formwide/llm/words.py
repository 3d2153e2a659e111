"""Vectorized tokenization and hashing of text batches with numpy. These helpers run on executors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks process up to this much text at a time, plus one document. The derived arrays use tens of times more memory.
SUB_BATCH_BYTES = 2 * 1024 * 1024

_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split on ASCII whitespace. Text ``i`` contains words ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False) -> TokenizedTexts:
        """Tokenize non-null UTF-8 texts, lowercasing ASCII letters if ``fold_case`` is set."""
        # The padding lets every word be read eight bytes at a time.
        data = b" ".join([b"", *texts.to_pylist(), b" " * 8])
        byte_values = np.frombuffer(data, np.uint8)
        is_space = (byte_values == 0x20) | (
            (byte_values >= 0x09) & (byte_values <= 0x0D)
        )
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        return cls(
            data.lower() if fold_case else data,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(lengths.astype(np.uint64))
        pending = np.arange(len(lengths))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 1
) -> np.ndarray:
    """Return a 64-bit hash of the ``width`` words at each start. Each positive seed gives a different hash function."""
    base = mix64(np.array([seed], np.uint64)) | np.uint64(1)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes *= base
        hashes += word_hashes[offset:][starts]
    return mix64(hashes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to their start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def unfold(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values in order of first appearance, and each input value's index into them."""
    indices, uniques = pd.factorize(values)
    return uniques, indices


def iter_sub_batches(
    texts: pa.Array, target_bytes: int = SUB_BATCH_BYTES
) -> Iterator[slice]:
    """Return slices that split a batch of texts into consecutive sub-batches of about ``target_bytes``."""
    sub_batch_ids = (
        counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // target_bytes
    )
    bounds = [0, *(np.flatnonzero(np.diff(sub_batch_ids)) + 1).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])
