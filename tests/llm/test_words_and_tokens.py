"""Test vectorised word splitting and token encoding against regexes and the reference tokenizer."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import words_of
from tillbook.llm.batches import iter_slices
from tillbook.llm.substrings import remove_repeats
from tillbook.llm.tokens import Encoder, get_tokenizer_path
from tillbook.llm.words import Words, hash_ngrams

FRAGMENTS = [*" \n\t\r.,'!<1aZéß×÷漢\u00a0\u3000\u0085\u0301😀\0"]
FRAGMENTS += ["  ", "\n\n", "'s", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(get_tokenizer_path())


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert [actual[a:b] for a, b in zip(words.first, words.first[1:])] == list(
        map(words_of, texts)
    )
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )


def test_hashes_depend_on_every_byte_and_word_order():
    variants = [
        f"{'a' * index}b{'a' * (size - index)}"
        for size in range(70)
        for index in range(size)
    ]
    assert len(set(Words(pa.array(variants)).hashes)) == len(variants)
    assert (
        len(set(hash_ngrams(Words(pa.array(["a a a b a b b b a a"])).hashes, 3))) == 8
    )


def test_normalised_words_ignore_case_and_punctuation():
    left, right = (
        Words.normalised(pa.array([t]))
        for t in ("“Déjà\u00a0VU”—it's", "déjà vu, it s")
    )
    assert left.hashes.tolist() == right.hashes.tolist()


@given(TEXTS)
@settings(deadline=None, max_examples=400)
def test_token_ids_match_reference_tokenizer(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    actual = [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]
    assert actual == [[*plain_ids(text), 7] for text in texts]


def test_encoding_peak_memory_is_bounded_relative_to_output_size(encoder, plain_ids):
    texts = [f"the cat sat on mat {n % 90} " * 200 for n in range(1000)]
    encoder.encode(pa.array(texts[:1]))
    tracemalloc.start()
    ids, offsets = encoder.encode(pa.array(texts))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 3 * ids.nbytes
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "Mixed CASE,  and   spaces."
    ids, _ = Encoder(path).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def test_slices_cover_all_texts_without_splitting_any():
    slices = list(iter_slices(pa.array(["ab", "", "c" * 50, "d", "e"]), size=8))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_invalid_utf8_bytes_are_replaced(spark):
    docs = (
        spark.range(1)
        .toDF("doc_id")
        .withColumn("text", F.lit(b"a \xff").cast("string"))
    )
    assert remove_repeats(docs).select("n_words", "kept_text").first() == (
        2,
        "a \ufffd",
    )
