import os
import random

import pytest
from tokenizers import Tokenizer

from granary.llm.bpe import vocabulary
from granary.llm.text_arrays import cut_long
from granary.llm.tokens import token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Made-up texts that meet every rule of the split: contractions, blanks, special strings, other scripts.
SIGNS = [*"abcst'' '  \n\t12é .,!-MDrevl\r\x1c\x85　\xa0中文😀०²", "'re", "'s", "'ll", " '", "<|endoftext|>", "the ", "aaaa"]


def test_ids_equal_the_librarys(path):
    rng = random.Random(5)
    texts = ["", " ", "\n", "it's 'tis", "a" * 5000, "<|endoftext|>"]
    texts += ["".join(rng.choices(SIGNS, k=rng.randint(0, 40))) for _ in range(3000)]
    library = Tokenizer.from_file(path)
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    ids, sizes = vocabulary(path).encode(texts)
    assert sizes.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]
    assert vocabulary(path).encode(texts, with_ids=False)[1].tolist() == sizes.tolist()


def test_long_texts_are_cut_between_words(monkeypatch, path):
    monkeypatch.setattr("granary.llm.text_arrays.CHARS_AT_ONCE", 50)
    text = "some words  with\n\n blanks, and  more of them " * 20 + "x" * 300
    parts = cut_long(text)
    assert len(parts) > 5 and "".join(parts) == text
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert vocabulary(path).encode([text])[0].tolist() == expected


def test_odd_rows(spark, path):
    rows = [(1, None, "x"), (1, None, "x"), (None, "", "x"), (3, "two words", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")
    got = sorted(map(tuple, token_counts(docs, path).collect()), key=str)
    assert got == sorted([(1, 0, 0), (1, 0, 0), (None, 0, 0), (3, 9, 2)], key=str)
    assert token_counts(docs.limit(0), path).count() == 0
