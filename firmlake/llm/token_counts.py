"""Count tokens under greedy longest-match tokenization in linear time (Song et al., 2021).

The vocabulary is stored as a trie. When a node has no transition for the next byte, greedy matching would pop tokens
off the front of the matched prefix and continue with the remainder. Each node precomputes the number of tokens popped
and its failure link, the node for that remainder. No byte is read twice, and the tokens themselves are never built.
"""

from collections.abc import Iterable
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from firmlake.llm.arrays import lengths_to_offsets, split_words, apply_text_udf

_ROOT, _DEAD_END = 0, -1


class LongestMatchCounter:
    """Counts subword tokens in words split on ASCII whitespace.

    Each word is matched with a leading space, so pieces that begin with a space start a word and the others continue
    one, following the byte-level vocabulary convention. A word that cannot be matched counts as one unknown token.
    """

    def __init__(self, pieces: Iterable[bytes]):
        pieces = set(pieces)
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(1, len(piece) + 1)},
            key=len,
        )
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        self._children = {
            nodes[prefix[:-1]] << 8 | prefix[-1]: nodes[prefix] for prefix in prefixes
        }
        self._links, self._pops = [_DEAD_END], [0]
        # Process shorter prefixes first, so the failure links each node depends on are already computed.
        for prefix in prefixes:
            link, pops = (
                (_ROOT, 1)
                if prefix in pieces
                else self._fall_back(nodes[prefix[:-1]], prefix[-1])
            )
            self._links.append(link)
            self._pops.append(pops)

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], subword_prefix: str = "##"
    ) -> Self:
        """Build a counter from a WordPiece vocabulary, in which ``subword_prefix`` marks continuation pieces."""
        converted = (
            (
                piece[len(subword_prefix) :]
                if piece.startswith(subword_prefix)
                else f" {piece}"
            )
            for piece in pieces
        )
        return cls(piece.encode() for piece in converted)

    def count(self, text: Column | str) -> Column:
        """Return a text's ``n_words``, ``n_tokens`` and ``n_unknown`` (words); all 0 if it is null, empty or blank."""
        return apply_text_udf(
            self._count_texts,
            text,
            "struct<n_words: long, n_tokens: long, n_unknown: long>",
        )

    def count_word(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if it cannot be matched."""
        children = self._children
        links = self._links
        pops = self._pops
        node, n_pieces = _ROOT, 0
        for byte in b" " + word:
            while (child := children.get(node << 8 | byte)) is None:
                n_pieces += pops[node]
                if (node := links[node]) == _DEAD_END:
                    return 0
            node = child
        while node > _ROOT:
            n_pieces += pops[node]
            node = links[node]
        return n_pieces if node == _ROOT else 0

    def _fall_back(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` has a transition; return its target and the number of pieces popped."""
        n_popped = 0
        while self._links[node] != _DEAD_END:
            n_popped += self._pops[node]
            node = self._links[node]
            if (child := self._children.get(node << 8 | byte)) is not None:
                return child, n_popped
        return _DEAD_END, 0

    def _count_texts(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        n_pieces = np.fromiter(
            map(self.count_word, distinct_words), np.int64, len(distinct_words)
        )[words.codes]
        n_known, n_unknown = (
            np.diff(lengths_to_offsets(counts)[words.offsets])
            for counts in (n_pieces, n_pieces == 0)
        )
        columns = [np.diff(words.offsets), n_known + n_unknown, n_unknown]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_tokens", "n_unknown"])
