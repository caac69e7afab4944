"""Candidate generation for a trigram similarity join, using MinHash LSH (Broder 1997; Indyk and Motwani 1998).

Most band hashes are unique to one name. To find collisions, they are shuffled in packed buffers at six bytes each.
Only shared bands are expanded into rows, and pairs that cannot reach the threshold are dropped before the next shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.matching.trigrams import band_hashes, sketch_trigrams
from firmlake.operators.pairs import pairs_sharing_signature
from firmlake.operators.skew import get_shuffle_parallelism

MIN_SIMILARITY = 0.8

# Two names collide in at least one band with probability 0.999 at similarity 0.8, 0.06 at 0.5 and 0.0004 at 0.3.
N_BANDS = 60
BAND_ROWS = 10

# A band hash's high 32 bits select its slice; the low 32 bits are its code within it. A task sorts one slice at a time.
_BANDS_PER_SLICE = 2_000_000
_OFFSET_BITS = 16
_ENTRY_DTYPE = np.dtype([("code", "<u4"), ("offset", "<u2")])


def find_candidate_pairs(names: DataFrame) -> DataFrame:
    """Return distinct item pairs (``a`` < ``b``) whose names may be similar, given (``item``, ``name``) rows.

    Names must be ASCII and at least three characters long. Two are candidates if they share a band, regardless of
    bucket size, unless their trigram counts or parities rule out ``MIN_SIMILARITY``. Items must be distinct
    integers, and pack most efficiently when consecutive. The input is scanned multiple times.
    """
    signatures = (
        _find_shared_bands(names)
        .groupBy("item")
        .agg(F.collect_set("signature").alias("signatures"))
    )
    sketches = names.join(signatures, "item").withColumn(
        "outline", sketch_trigrams(F.col("name"))
    )
    exploded = sketches.select(
        F.explode("signatures").alias("signature"),
        F.struct("item", "outline.*").alias("item"),
    )

    a, b = F.col("a"), F.col("b")
    min_symmetric_diff = F.greatest(
        F.abs(a.size - b.size), F.bit_count(a.parities.bitwiseXOR(b.parities))
    )
    can_match = (a.size + b.size - min_symmetric_diff) / (
        a.size + b.size + min_symmetric_diff
    ) >= MIN_SIMILARITY
    return (
        pairs_sharing_signature(exploded)
        .where(can_match)
        .select("a.item", "b.item")
        .toDF("a", "b")
        .distinct()
    )


def _find_shared_bands(names: DataFrame) -> DataFrame:
    """Return a (``signature``, ``item``) row for every band that an item shares with another."""
    n_slices = max(
        get_shuffle_parallelism(names.sparkSession),
        math.ceil(names.count() * N_BANDS / _BANDS_PER_SLICE),
    )
    names_with_ids = names.select(F.col("item").cast("bigint"), "name")
    packed_bands = names_with_ids.mapInArrow(
        partial(_pack_bands, n_slices), "slice bigint, base bigint, entries binary"
    )
    slices = packed_bands.repartition(n_slices, "slice").groupBy("slice")
    return slices.applyInArrow(_filter_repeated_bands, "signature bigint, item bigint")


def _pack_bands(
    n_slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack one buffer per slice and item id range. Each entry holds a band code and the item's offset from ``base``."""
    for batch in batches:
        item_ids = batch["item"].to_numpy()
        hashes = band_hashes(batch["name"], N_BANDS, BAND_ROWS)
        bases = item_ids >> _OFFSET_BITS << _OFFSET_BITS
        for base in np.unique(bases):
            bands = hashes[bases == base].ravel()
            entries = np.empty(len(bands), _ENTRY_DTYPE)
            entries["code"], entries["offset"] = bands, np.repeat(
                item_ids[bases == base] - base, N_BANDS
            )
            slices = ((bands >> 32) % n_slices).astype(np.int64)
            order = np.argsort(slices)
            unique_slices, starts = np.unique(slices[order], return_index=True)
            buffers = pa.array(
                [chunk.tobytes() for chunk in np.split(entries[order], starts[1:])],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "slice": unique_slices,
                    "base": np.full(len(unique_slices), base),
                    "entries": buffers,
                }
            )


def _filter_repeated_bands(packets: pa.Table) -> pa.Table:
    buffers = packets["entries"].to_pylist()
    entries = np.frombuffer(b"".join(buffers), _ENTRY_DTYPE)
    item_ids = (
        np.repeat(
            packets["base"].to_numpy(),
            [len(buffer) // _ENTRY_DTYPE.itemsize for buffer in buffers],
        )
        + entries["offset"]
    )
    _, inverse_indices, counts = np.unique(
        entries["code"], return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse_indices] > 1
    signatures = packets["slice"][0].as_py() << 32 | entries["code"][is_shared].astype(
        np.int64
    )
    return pa.table({"signature": signatures, "item": item_ids[is_shared]})
