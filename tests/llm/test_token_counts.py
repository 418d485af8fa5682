"""Test the automaton's token counts against a full WordPiece tokenizer."""

from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from climaloom.llm.queries import token_counts, get_tokenizer_path
from climaloom.llm.token_counts import LongestMatchAutomaton, Vocabulary, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_multiset,
    column,
    get_data_folder,
    make_documents_df,
    make_df,
    read_input_rows,
    with_conflicting_columns,
)


def count_tokens_with_library(vocabulary, texts):
    tokens = [
        "[UNK]",
        *vocabulary.starting,
        *(f"@@{piece}" for piece in vocabulary.continuing),
    ]
    options = {
        "unk_token": "[UNK]",
        "continuing_subword_prefix": "@@",
        "max_input_chars_per_word": 10**6,
    }
    tokenizer = Tokenizer(
        models.WordPiece(
            {token: token_id for token_id, token in enumerate(tokens)}, **options
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    sequences = [tokenizer.encode(text or "").ids for text in texts]
    return [len(ids) for ids in sequences], [ids.count(0) for ids in sequences]


@settings(max_examples=300, deadline=None)
@for_all(
    *[st.frozensets(st.text("abc", min_size=1, max_size=5), max_size=25)] * 2,
    st.text("abc", min_size=1),
)
def test_failure_links_match_greedy_wordpiece_count(
    initial_pieces, continuation_pieces, word
):
    vocabulary = Vocabulary(initial_pieces, continuation_pieces)
    (n_tokens,), (n_unknown,) = count_tokens_with_library(vocabulary, [word])
    assert divmod(LongestMatchAutomaton(vocabulary).count(word), 2**32) == (
        n_unknown,
        n_tokens,
    )


def test_counts_match_hand_computed_examples(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n,\n")
    # abcdz becomes a ##b ##c ##dz only after abcdx and ##cdy fail to match; no piece matches the last letter of abcd.
    docs = make_df(
        spark,
        [
            (1, "abcdz"),
            (2, "abcd"),
            (None, "abcdx,a !"),
            (None, "abcdx,a !"),
            (3, "a" + "b" * 99_999),
        ],
    )
    counts_df = count_tokens(docs, Vocabulary.load(tmp_path / "vocab.txt")).drop("text")
    assert collect_row_multiset(counts_df) == {
        (1, 1, 4, 0): 1,
        (2, 1, 1, 1): 1,
        (None, 2, 4, 1): 2,
        (3, 1, 100_000, 0): 1,
    }


def test_edge_case_texts_match_library(spark):
    vocabulary = Vocabulary.load(get_tokenizer_path())
    # Truncate long words because the library's runtime is cubic in word length.
    texts = [
        text[:500] if text and " " not in text else text for text in EDGE_CASE_TEXTS
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, texts), "n_tokens"),
        vocabulary,
    )
    assert (
        column(counts_df, "n_tokens"),
        column(counts_df, "n_unknown"),
    ) == count_tokens_with_library(vocabulary, texts)


def test_full_table_matches_library(spark):
    expected, _ = count_tokens_with_library(
        Vocabulary.load(get_tokenizer_path()),
        [doc["text"] for doc in read_input_rows("documents")],
    )
    assert column(token_counts(spark, get_data_folder()), "n_tokens") == expected
