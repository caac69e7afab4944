"""Byte-level BPE vocabulary loading (tokenizers library JSON format) and pre-tokenization."""

import json
import os
import re
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmlake.llm.arrays import TokenizedTexts, lengths_to_offsets, run_start_mask

# Bytes that the format encodes as the code point of the same value. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# The characters with Unicode's White_Space property.
_WHITE_SPACE = "[\t-\r \x85\xa0  -     　]"

# English contraction suffixes, which are split into separate words.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class ByteVocabulary:
    """``pieces`` and ``specials`` map bytes to token ids; ``merges`` has one row of (left, right, merged) ids per rank."""

    pieces: dict[bytes, int]
    specials: dict[bytes, int]
    merges: np.ndarray

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a tokenizer file local to the driver. Raise ``ValueError`` unless it is plain byte-level BPE."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        unprintable_bytes = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
        byte_decoder = {
            0x100 + index: byte for index, byte in enumerate(unprintable_bytes)
        }
        vocab = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            {
                piece.translate(byte_decoder).encode("latin-1"): token_id
                for piece, token_id in vocab.items()
            },
            {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            },
            np.array(merges, np.int64).reshape(-1, 3),
        )


def pre_tokenize(texts: pa.Array, special_tokens: list[str]) -> TokenizedTexts:
    """Split texts into words, as binary strings. BPE merges only apply within a word.

    A word is a special token, a contraction, a run of whitespace, or a run of letters, numbers or other
    characters with an optional leading space.
    """
    strings = texts.to_pylist()
    concatenated = "".join(strings)
    text_offsets = lengths_to_offsets([len(text) for text in strings])
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)

    # Words never cross the boundary of a text or special token.
    is_boundary = np.zeros(len(code_points) + 1, bool)
    in_special = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_offsets] = True
    if special_tokens:
        special_pattern = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, text in zip(text_offsets.tolist(), strings, strict=False):
            for match in special_pattern.finditer(
                concatenated, start, start + len(text)
            ):
                is_boundary[list(match.span())] = True
                in_special[match.start() + 1 : match.end()] = True

    is_word_start = _find_run_starts(code_points, is_boundary)
    for match in _CONTRACTION.finditer(concatenated):
        start, end = match.span()
        if is_word_start[start] and not is_boundary[start + 1 : end].any():
            is_word_start[start + 1], is_word_start[end] = False, True
    word_offsets = np.flatnonzero(is_word_start & ~in_special)

    utf8 = concatenated.encode()
    byte_offsets = np.flatnonzero(np.frombuffer(utf8 + b" ", np.uint8) & 0xC0 != 0x80)
    buffers = [
        None,
        pa.py_buffer(byte_offsets[word_offsets].astype(np.int32)),
        pa.py_buffer(utf8),
    ]
    words = pa.Array.from_buffers(
        pa.binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


def _find_run_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word starts, ignoring contractions."""
    classes = _classify_code_points(code_points)
    is_word_start = np.append(run_start_mask(classes), True) | is_boundary
    is_space = classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    is_word_start[:-2] |= is_last_space
    is_word_start[1:-1] &= ~(is_last_space & (code_points[:-1] == 0x20))
    return is_word_start


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    classes = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    classes[code_points] = 1
    unique_code_points = np.flatnonzero(classes)
    characters = pa.array(map(chr, unique_code_points), pa.string())
    is_space = pc.match_substring_regex(characters, _WHITE_SPACE)
    masks = [pc.utf8_is_alpha(characters), pc.utf8_is_numeric(characters), is_space]
    classes[unique_code_points] = np.select(
        [np.asarray(mask) for mask in masks], [_LETTER, _NUMBER, _SPACE], _OTHER
    )
    return classes[code_points]


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return model.get("type") == "BPE" and is_byte_level and not any(unsupported_options)
