"""Vectorised character-trigram signatures and similarities for batches of names.

Names must be ASCII and at least three characters long. Spark's array functions can do the same, but they are
interpreted per element, which makes them many times slower.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIGRAM_BITS = 24


def trigram_similarity(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two names' trigram sets."""
    # Marked nondeterministic so Spark does not evaluate the UDF twice, in the filter and again in the projection.
    return F.arrow_udf(_compute_similarities, "double").asNondeterministic()(
        first, second
    )


def sketch_trigrams(name: Column) -> Column:
    """Return the ``size`` of a name's trigram set and a 64-bit sketch (``parities``) where each trigram flips one bit.

    The Hamming distance between two sketches is a lower bound on the number of trigrams in which the names differ.
    """
    return F.arrow_udf(
        _compute_sketches, "size bigint, parities bigint"
    ).asNondeterministic()(name)


def band_hashes(names: pa.Array, n_bands: int, rows_per_band: int) -> np.ndarray:
    """Return one row per name with its MinHash signature, as one 64-bit hash per LSH band.

    Each hash function is a single vectorised multiplication over all trigrams in the batch.
    """
    codes, row_ids = _extract_trigrams(names)
    offsets = np.searchsorted(row_ids, np.arange(len(names)))
    hashes = _mix64(codes.astype(np.uint64)).astype(np.uint32)

    multipliers = (
        _mix64(np.arange(1, n_bands * rows_per_band + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    bands = np.zeros((n_bands, len(offsets)), np.uint64)
    for hash_index, multiplier in enumerate(multipliers):
        band = hash_index // rows_per_band
        bands[band] = _mix64(
            bands[band] + np.minimum.reduceat(hashes * multiplier, offsets)
        )
    return bands.T


def _compute_sketches(names: pa.Array) -> pa.Array:
    codes, row_ids = _extract_trigrams(names)
    row_ids, codes = np.divmod(
        _sorted_unique(row_ids << _TRIGRAM_BITS | codes), 1 << _TRIGRAM_BITS
    )
    bits = np.uint64(1) << (_mix64(codes.astype(np.uint64)) >> 58)
    parities = np.bitwise_xor.reduceat(
        bits, np.searchsorted(row_ids, np.arange(len(names)))
    )
    return pa.StructArray.from_arrays(
        [np.bincount(row_ids), parities.view(np.int64)], ["size", "parities"]
    )


def _compute_similarities(first: pa.Array, second: pa.Array) -> pa.Array:
    first_keys, second_keys = (
        _sorted_unique(row_ids << _TRIGRAM_BITS | codes)
        for codes, row_ids in map(_extract_trigrams, (first, second))
    )
    shared_keys = np.intersect1d(first_keys, second_keys, assume_unique=True)
    count_per_row = partial(np.bincount, minlength=len(first))
    n_first, n_second, n_shared = (
        count_per_row(keys >> _TRIGRAM_BITS)
        for keys in (first_keys, second_keys, shared_keys)
    )
    return pa.array(n_shared / (n_first + n_second - n_shared))


def _extract_trigrams(names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return every trigram in the batch encoded as an integer, along with the row index of its source name."""
    texts = names.to_pylist()
    chars = np.frombuffer("".join(texts).encode("ascii"), np.uint8).astype(np.int64)
    row_ids = np.repeat(np.arange(len(texts)), [len(text) - 2 for text in texts])
    # Skip the last two characters of each name, which cannot start a trigram.
    offsets = np.arange(len(row_ids)) + 2 * row_ids
    return chars[offsets] << 16 | chars[offsets + 1] << 8 | chars[offsets + 2], row_ids


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
