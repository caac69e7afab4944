from collections import Counter
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from firmlake.llm import jobs, recipe
from firmlake.llm.token_counts import LongestMatchCounter
from tests.llm.support import documents, read_rows, split
from tests.support import row_multiset

WORD_PIECES = st.tuples(
    st.sampled_from(["", "##"]), st.text("abé", min_size=1, max_size=4)
).map("".join)


def test_job_matches_brute_force_greedy_tokenization(spark, any_corpus):
    pieces = recipe.load_vocabulary().pieces
    max_piece_length = max(map(len, pieces))

    @cache
    def count_tokens(word):
        remaining, n_pieces = f" {word}".encode(), 0
        while remaining:
            length = next(
                length
                for length in range(min(max_piece_length, len(remaining)), 0, -1)
                if remaining[:length] in pieces
            )
            remaining, n_pieces = remaining[length:], n_pieces + 1
        return n_pieces

    rows = read_rows(any_corpus, "documents", "doc_id", "text")
    expected = Counter(
        (doc_id, len(split(text)), sum(map(count_tokens, split(text))), 0)
        for doc_id, text in rows
    )
    assert row_multiset(jobs.token_counts(spark, any_corpus)) == expected


@settings(max_examples=500, deadline=None)
@given(
    st.sets(WORD_PIECES, max_size=25),
    st.lists(st.text("abé", min_size=1, max_size=9), max_size=10),
)
def test_wordpiece_counts_match_tokenizers_library(pieces, words):
    counter = LongestMatchCounter.from_word_pieces(pieces)
    reference_tokenizer = WordPiece(
        {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    )
    for word in words:
        assert counter.count_word(word.encode()) == sum(
            token.id > 0 for token in reference_tokenizer.tokenize(word)
        )


def test_unmatched_word_counts_as_one_unknown_token(spark):
    counter = LongestMatchCounter.from_word_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    )
    docs = documents(spark, [(1, "abcdz\nabcz a"), (2, None), (3, " ")])
    counts_df = docs.select("doc_id", counter.count("text").alias("counts")).select(
        "doc_id", "counts.*"
    )
    assert sorted(row_multiset(counts_df)) == [(1, 3, 6, 1), (2, 0, 0, 0), (3, 0, 0, 0)]
