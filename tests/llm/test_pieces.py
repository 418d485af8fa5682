"""Test the transducer against the SentencePiece reference implementation."""

import random

import pytest
import sentencepiece
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from climaloom.llm.batches import to_code_points
from climaloom.llm.piece_model import PieceModel
from climaloom.llm.pieces import decode, encode
from climaloom.llm.queries import sentencepiece_ids, get_tokenizer_path
from climaloom.llm.transducer import Lexicon, Transducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    get_data_folder,
    make_documents_df,
    make_df,
    read_input_rows,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.llm.model_files import write_model_file

FRAGMENTS = st.sampled_from(["  ", "the", "ing", "aa", "===", *" ▁\na-0é語🦜T."])
TEXTS = st.one_of(st.text(), st.lists(FRAGMENTS, max_size=60).map("".join))


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path())


@pytest.fixture(scope="module")
def transducer(model):
    return Transducer(model)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=str(get_tokenizer_path()))


def assert_encoding_matches_library(path, texts):
    encoder = Transducer(PieceModel.load(path))
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = list(texts)
    assert encoder.encode(texts).to_pylist() == library.encode(texts)


@settings(max_examples=500, deadline=None)
@for_all(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_shortest_path_encoding_matches_bpe_merges(transducer, library, texts):
    assert transducer.encode(texts).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("algorithm", ["unigram", "bpe"])
@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("seed", range(5))
def test_synthetic_models_with_cross_word_pieces_match_library(
    tmp_path, algorithm, byte_fallback, seed
):
    rng = random.Random(seed)
    pieces = sorted(
        {"".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(90)}
        | set("abc▁")
    )
    # BPE scores may tie because position breaks the tie; unigram ties would depend on floating-point rounding.
    scores = {
        piece: -rng.randint(1, 9) if algorithm == "bpe" else -rng.randint(64, 640) / 64
        for piece in pieces
    }
    path = write_model_file(
        tmp_path, scores, algorithm, byte_fallback, collapse_spaces=seed % 2 == 0
    )
    assert_encoding_matches_library(
        path,
        ("".join(rng.choices("aabbcc é", k=rng.randint(0, 30))) for _ in range(300)),
    )


@pytest.mark.parametrize(
    "alphabet", ["x", "acgt", "= ", "日本語のテキスト、。", "ABab01+/", "🦜"]
)
@pytest.mark.parametrize("sizes", [[50_000], range(0, 400, 5)])
def test_encodes_long_unsegmented_texts_individually_and_in_batches(
    transducer, library, alphabet, sizes
):
    rng = random.Random(0)
    texts = ["".join(rng.choices(alphabet, k=size)) for size in sizes]
    assert transducer.encode(texts).to_pylist() == library.encode(texts)


def test_splits_text_where_no_piece_contains_the_character_pair():
    is_boundary = Lexicon(["▁ab", "日本", "b"]).separates(
        to_code_points("▁ab▁日本語ba")
    )
    assert is_boundary.tolist() == [False, False, True, True, False, True, True, True]


def test_stored_normalisation_rules_are_compiled(tmp_path):
    rules = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    path = write_model_file(
        tmp_path,
        {"▁": -1, "é": -1, "f": -2, "i": -2, "fi": -3},
        "unigram",
        True,
        True,
        rules,
    )
    rng = random.Random(0)
    alphabet = "e\u0301\u0323ﬁ①Ａ\u3000\t\n\x07 ｶﾞ\u1100\u1161\u11a8ﷺ´x"
    assert_encoding_matches_library(
        path,
        ("".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(2000)),
    )


def test_rejects_unsupported_model_type(tmp_path):
    with pytest.raises(ValueError, match="only unigram and BPE"):
        PieceModel.load(write_model_file(tmp_path, {"a": -1}, "word", False, False))


def test_encodes_and_decodes_edge_case_texts(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, "a literal ▁ mark"]
    encoded_df = encode(
        with_conflicting_columns(
            make_documents_df(spark, texts), "n_tokens", "TOKEN_IDS"
        ),
        model,
    )
    expected = library.encode([text or "" for text in texts])
    actual = encoded_df.toArrow().sort_by("doc_id").to_pydict()
    assert actual["token_ids"] == expected and actual["n_tokens"] == list(
        map(len, expected)
    )
    assert actual["round_trip"] == [True] * len(EDGE_CASE_TEXTS) + [False]
    assert actual["text"] == texts and set(actual["a.b `c`"]) == {"mine"}
    assert column(decode(encoded_df, model), "text") == [
        library.decode(ids) or "" for ids in expected
    ]


def test_decodes_arbitrary_token_ids(spark, model, library):
    rng = random.Random(1)
    sequences = [
        [rng.randrange(rng.choice([4, 270, 32_000])) for _ in range(rng.randint(1, 8))]
        for _ in range(500)
    ]
    tokens_df = make_df(
        spark,
        enumerate([*sequences, None, [], [None, -5, 99_999]]),
        "doc_id bigint, token_ids array<int>",
    )
    assert column(decode(tokens_df, model), "text") == [
        *library.decode(sequences),
        None,
        "",
        library.decode([0, 0, 0]),
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, model, library):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql(
        "SELECT CAST(NULL AS bigint) AS doc_id, CAST(X'61FF62' AS string) AS text FROM range(2)"
    )
    assert (
        column(encode(malformed_df, model), "token_ids")
        == [library.encode("a\ufffdb")] * 2
    )


def test_full_table_is_encoded_without_a_shuffle(spark, library):
    result = sentencepiece_ids(spark, get_data_folder())
    assert "Exchange" not in get_executed_plan(result)
    assert column(result, "token_ids") == library.encode(
        [doc["text"] for doc in read_input_rows("documents")]
    )
