"""Byte-level BPE encoding and decoding as column expressions. Neither requires a shuffle.

Each task stores the symbols of all distinct words in a chunk of texts in one flat array. In each round, every word
merges its lowest-ranked pair, and words with no mergeable pair are removed from the array. Ranks are looked up by
binary search over sorted pair keys.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.llm.arrays import (
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    apply_text_udf,
)
from firmlake.llm.vocabulary import ByteVocabulary, pre_tokenize


class BytePairCodec:
    """BPE encoder and decoder that matches the tokenizers library for the same file, without adding any tokens."""

    def __init__(self, vocabulary: ByteVocabulary):
        id_to_piece = {
            token_id: piece
            for piece, token_id in [
                *vocabulary.pieces.items(),
                *vocabulary.specials.items(),
            ]
        }
        # An out-of-vocabulary sentinel id ends each word in the flat array. It never merges and decodes to no bytes.
        self._end = max(id_to_piece) + 1
        self._spellings = pa.array(
            [id_to_piece.get(token_id, b"") for token_id in range(self._end + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [vocabulary.pieces[bytes([byte])] for byte in range(0x100)], np.int32
        )
        self._specials = vocabulary.specials

        left, right, self._merged = vocabulary.merges.T
        self._no_rank = len(self._merged)
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]

    def encode(self, text: Column | str) -> Column:
        """Encode text, including special tokens, to ids without truncation. Null or empty text yields no ids."""
        return apply_text_udf(self.encode_texts, text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""

        def decode(id_lists: pa.Array) -> pa.Array:
            return self.decode_lists(id_lists)

        return F.arrow_udf(decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and their ``decoded`` text, using one Python worker instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_lists(ids)], ["token_ids", "decoded"]
            )

        return apply_text_udf(
            encode_and_decode, text, "token_ids array<int>, decoded string"
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode a chunk of texts. This is the worker-side implementation of ``encode``."""
        words = pre_tokenize(texts, [special.decode() for special in self._specials])
        symbols = self._merge(self._spell(words.distinct))
        word_ends = np.flatnonzero(symbols == self._end)
        lengths = (np.diff(word_ends, prepend=-1) - 1)[words.codes]
        ids = symbols[concat_ranges(word_ends[words.codes] - lengths, lengths)]
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths)[words.offsets], ids)

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        """Decode a batch of token id lists. This is the worker-side implementation of ``decode``."""
        ids = id_lists.flatten().fill_null(self._end).to_numpy()
        pieces = self._spellings.take(
            np.where((ids < 0) | (ids > self._end), self._end, ids)
        )
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(list_offsets(id_lists), pieces), b""
        )
        return pa.array(
            (text.as_py().decode(errors="replace") for text in text_bytes),
            pa.string(),
            size=len(id_lists),
        )

    def _spell(self, words: pa.Array) -> np.ndarray:
        """Build the unmerged symbol array: each word's byte ids, or its special token id, then the end sentinel."""
        lengths = pc.binary_length(words).to_numpy()
        starts = lengths_to_offsets(lengths + 1)
        symbols = np.full(starts[-1], self._end, np.int32)
        word_bytes = np.frombuffer(
            b"".join(words.to_numpy(zero_copy_only=False)), np.uint8
        )
        symbols[concat_ranges(starts[:-1], lengths)] = self._byte_ids[word_bytes]
        for special, token_id in self._specials.items():
            if (word_idx := words.index(special).as_py()) >= 0:
                symbols[starts[word_idx] : starts[word_idx] + len(special)] = [
                    token_id
                ] + [-1] * (len(special) - 1)
        return symbols[symbols >= 0]

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Apply BPE merges to a flat symbol array until no word has a mergeable pair."""
        result = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(symbols):
            word_ends = np.flatnonzero(symbols == self._end)
            lengths = np.diff(word_ends, prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_ends + 1 - lengths), lengths
            )
            is_active = min_ranks != self._no_rank
            result[positions[~is_active]] = symbols[~is_active]

            pairs = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[pairs] = self._merged[ranks[pairs]]
            ranks[pairs] = ranks[pairs - 1] = -1
            is_active[pairs + 1] = False
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            ranks = ranks[remaining]
            positions = positions[remaining]

            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._rank(
                symbols[stale], symbols.take(stale + 1, mode="wrap")
            )
        return result[result >= 0]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], self._no_rank
        )


def _drop_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each run of consecutive positions (as in 'aaaa')."""
    indices = np.arange(len(pairs))
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(pairs - indices), indices, 0)
    )
    return pairs[(indices - run_starts) % 2 == 0]
