import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmlake.llm import jobs, recipe
from firmlake.llm.bpe import BytePairCodec
from firmlake.llm.vocabulary import ByteVocabulary, tokenizer_path
from firmlake.scratch import save
from tests.llm.support import documents, edge_case_documents, read_rows
from tests.support import row_multiset, get_physical_plan

FRAGMENTS = [
    *" \n\t\xa0\x1c'.!aé1½你🙂s",
    "  ",
    "'s",
    "'ll",
    "'re",
    "'S",
    "aaaa",
    "the",
]
FRAGMENTS += ["<|endoftext|>", "<|end", "|>"]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(recipe.load_vocabulary())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(recipe.TOKENIZER_FILE))


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_job_matches_reference_tokenizer(spark, any_corpus, library):
    rows = read_rows(any_corpus, "documents", "doc_id", "text")
    expected = Counter(
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )
        for (doc_id, _), ids in zip(
            rows,
            reference_token_ids(library, [text or "" for _, text in rows]),
            strict=True,
        )
    )
    assert row_multiset(jobs.token_round_trip(spark, any_corpus)) == expected


def test_materialized_token_ids_decode_to_original_text(spark, codec):
    encoded = save(
        documents(spark, edge_case_documents()).select(
            "text", codec.encode("text").alias("ids")
        )
    ).frame
    assert all(
        (text or "") == decoded
        for text, decoded in row_multiset(encoded.select("text", codec.decode("ids")))
    )


def test_each_text_is_encoded_once(spark, sample_dir):
    assert (
        get_physical_plan(jobs.token_round_trip(spark, sample_dir)).count("in_chunks(")
        == 1
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=6,
    )
)
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    ids = codec.encode_texts(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert codec.decode_lists(ids).to_pylist() == texts


def test_character_classes_match_reference(codec, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    words = [f"{chr(code_point)}'s" for code_point in code_points]
    texts = ["".join(words[start : start + 500]) for start in range(0, len(words), 500)]
    assert codec.encode_texts(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_decoding_arbitrary_ids_matches_reference(codec, library):
    rng = random.Random(0)
    batch = [
        rng.choices([*range(300), 50_256, 60_000], k=rng.randrange(9))
        for _ in range(2_000)
    ]
    assert codec.decode_lists(pa.array(batch)).to_pylist() == library.decode_batch(
        batch, skip_special_tokens=False
    )
    assert codec.decode_lists(pa.array([None, [None, -1, 64]])).to_pylist() == ["", "a"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteVocabulary.load(tokenizer_path("word_bpe_49k.json"))
