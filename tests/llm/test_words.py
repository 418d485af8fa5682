import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, lower, regexp_extract_all

from climaloom.llm.batches import WordCache, iter_chunks
from climaloom.llm.words import WORD_PATTERN, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, column, make_documents_df, words_of


@given(st.lists(st.text("abAÉé1 _.\n語の🦜"), min_size=1))
def test_split_words_matches_reference_and_hashes_are_batch_independent(texts):
    words = split_words(pa.array(texts))
    word_strings = [
        texts[i][start:end].lower()
        for i, start, end in zip(words.owner, words.starts, words.ends, strict=True)
    ]
    assert word_strings == [word for text in texts for word in words_of(text)]
    assert np.diff(words.offsets).tolist() == [len(words_of(text)) for text in texts]
    assert words.hashes.tolist() == [
        split_words(pa.array([word])).hashes[0] for word in word_strings
    ]
    assert len(set(words.hashes)) == len(set(word_strings))


def test_ngrams_never_span_two_texts():
    start_indices, hashes = split_words(pa.array(["a b c", "d", "b c a"])).ngrams(2)
    assert start_indices.tolist() == [0, 1, 4, 5]
    assert hashes[1] == hashes[2] and len(set(hashes)) == 3


def test_spark_word_regex_matches_reference(spark):
    words_df = make_documents_df(spark, EDGE_CASE_TEXTS[1:]).withColumn(
        "words", regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    )
    assert column(words_df, "words") == list(map(words_of, EDGE_CASE_TEXTS[1:]))


def test_chunking_never_splits_or_drops_texts():
    texts = pa.array(["a" * 700_000] * 4 + ["b" * 3_000_000] + [""] * 2500)
    chunks = list(iter_chunks(texts))
    assert pa.concat_arrays(chunks).equals(texts)
    assert len(chunks) > 4 and max(map(len, chunks)) <= 1001


def test_word_cache_evicts_entries_to_stay_bounded():
    cache = WordCache(len)
    assert [cache["w" * size] for size in range(1_000_000, 1_000_050)] == list(
        range(1_000_000, 1_000_050)
    )
    assert len(cache) < 20
