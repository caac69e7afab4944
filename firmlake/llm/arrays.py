"""Flat-array utilities for vectorized processing of text batches within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.llm.corpus import sanitize_text


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct`` indexed by ``codes[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def apply_text_udf(
    func: Callable[..., pa.Array],
    text: Column | str,
    result_type: str,
    *extra_cols: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of sanitized, non-null text and any extra columns."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if extra_cols else (batch,)
            for row_slice in iter_chunks(columns[0]):
                yield func(*(column[row_slice] for column in columns))
        # The Python worker outlives the task, so release unused memory for the executor's other work.
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic, but is marked otherwise to stop the optimiser from re-evaluating it at every use.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        sanitize_text(text), *extra_cols
    )


def iter_chunks(texts: pa.Array, n_bytes: int = 2 << 20) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of roughly ``n_bytes``, to bound a task's memory usage."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // n_bytes
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on runs of ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), list_offsets(word_lists)
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(value, seed) for value in values),
        np.uint64,
        len(values),
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` hashes."""
    n_windows = max(0, len(hashes) - width + 1)
    total = np.zeros(n_windows, np.uint64)
    for offset, multiplier in enumerate(generate_odd_multipliers(width)):
        total += hashes[offset : offset + n_windows] * multiplier
    return mix64(total)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one 64-bit key per LSH band for each MinHash signature. Different bands produce different keys."""
    weighted = signatures * generate_odd_multipliers(signatures.shape[1])
    return weighted.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a permutation of 64-bit values in which every bit affects all others."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int) -> np.ndarray:
    """Return fixed pseudo-random odd numbers. Multiplying by any of them permutes unsigned integers of any width."""
    return mix64(np.arange(1, count + 1)) | np.uint64(1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the list offsets into ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
