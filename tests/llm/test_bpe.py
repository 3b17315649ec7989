"""Encoding equals the vocabulary library's own result on the whole text, wherever texts are cut."""

import os
import random

import pytest
from tokenizers import Tokenizer

from caremap.llm import bpe

VOCABULARIES = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json")]


def made_up_texts() -> list[str | None]:
    """Texts made for the test: unsplit runs, torn apostrophes, special tokens, marks and scripts."""
    rng = random.Random(5)
    parts = ["the", "'re", "'s", "<|endoftext|>", "é", "é", " ", "\x1c", " ", "\n", "\t", "ß", "İ", "Σ", "漢字", "123", "!!!'", "😀", "Xyz", "un", "ing"]
    mixed = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 900))) for _ in range(40)]
    unsplit = ["".join(rng.choice("abcdeimnorstu") for _ in range(n)) for n in (70, 500, 3000)]
    return [None, "", " ", "a", "same text", "same text", *mixed, *unsplit, "ab " * 700]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_encode_matches_whole_text(spark, vocabulary):
    texts = made_up_texts()
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    own = Tokenizer.from_file(vocabulary)
    got = {r.doc_id: (r.ids, r.text) for r in bpe.decode_documents(bpe.encode_documents(rows, vocabulary, leaf_chars=90), vocabulary).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert got[k] == (ids, own.decode(ids, skip_special_tokens=False)), repr(text)[:200]


def test_repeated_long_rows_stay_repeated(spark):
    rows = spark.createDataFrame([(1, "word " * 100)] * 3 + [(1, "other " * 100)], "doc_id long, text string")
    got = bpe.encode_documents(rows, VOCABULARIES[0], leaf_chars=50).collect()
    assert sorted(len(r.ids) for r in got) == [100] * 4


def test_empty_table(spark):
    assert bpe.encoding_digests(spark.createDataFrame([], "doc_id long, text string"), VOCABULARIES[0]).count() == 0
