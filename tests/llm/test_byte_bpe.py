"""Joined encodings equal the vocabulary library's own result on the whole text."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from caremap.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PARTS = ["the", "'re", "'s", "'", "ll", " ", "  ", "\n", "\t", " ", "é", "ß", "漢字", "かな", "123", "٣", "!!!'", "...", "😀", "é", "Xyz", "un", "ing", "<|endoftext|>"]


@pytest.fixture(scope="module")
def own():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts() -> list[str | None]:
    """Texts made for the test: torn contractions, mixed scripts, and long runs without any split."""
    rng = random.Random(3)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 900))) for _ in range(40)]
    runs = ["".join(rng.choice(letters) for _ in range(n)) for letters in ("abcdeimnorstu", " ", "'!.", "01", "漢字かな", " \n") for n in (150, 900)]
    return [None, "", " ", "a", "same text", "same text", *mixed, *runs, "ab " * 700]


def test_a_join_equals_the_encoding_of_the_whole(own):
    vocabulary, rng = byte_bpe.ByteVocabulary(RANKS), random.Random(4)
    for text in made_up_texts():
        for _ in range(12):
            cut = rng.randrange(len(text or "") + 1)
            a, b = (text or "")[:cut], (text or "")[cut:]
            joined = byte_bpe.join_encodings(vocabulary, (a, vocabulary.encode(a)), (b, vocabulary.encode(b)))
            assert joined[1].tolist() == own.encode_ordinary(text or ""), (text, cut)


def test_documents_are_encoded_and_decoded_whole(spark, own):
    texts = made_up_texts()
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = byte_bpe.decode_documents(byte_bpe.encode_documents(rows, RANKS, leaf_chars=90), RANKS).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.ids == own.encode_ordinary(text) and bytes(row.data) == text.encode()


def test_digests_repeated_rows_and_empty_table(spark, own):
    schema, text = "doc_id long, text string", "word " * 9000
    ids = np.array(own.encode_ordinary(text), dtype="<u4")
    got = byte_bpe.encoding_digests(spark.createDataFrame([(1, text)] * 2 + [(None, None)], schema), RANKS).collect()
    expected = (1, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert sorted(map(tuple, got), key=str) == [expected, expected, (None, 0, hashlib.sha256().hexdigest(), hashlib.sha256().hexdigest())]
    assert byte_bpe.encoding_digests(spark.createDataFrame([], schema), RANKS).count() == 0
