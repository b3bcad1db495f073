import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from granary.llm.packing import Waiting, pack_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_smallest_piece_gives_way_to_two_that_fit_better():
    waiting = Waiting(100)
    for length in (60, 30, 25, 14):
        waiting.add(length)
    # Greedy: 60 and 30, room for 10.  25 and 14 fill the 40 left by 30 better.
    assert sorted(waiting.fill()) == [14, 25, 60]
    assert waiting.fill() == [30] and not waiting.bits


def test_few_sequences_over_many_lengths():
    rng = random.Random(2)
    lengths = [rng.randint(1, 1500) for _ in range(20_000)]
    waiting = Waiting(2048)
    for length in lengths:
        waiting.add(length)
    filled = []
    while waiting.bits:
        filled.append(waiting.fill())
    assert sorted(x for f in filled for x in f) == sorted(lengths)
    assert max(map(sum, filled)) <= 2048
    assert len(filled) <= -(-sum(lengths) // 2048) * 1.01


def test_round_trip(spark, path):
    rng = random.Random(4)
    texts = {i: " ".join(rng.choices(["one", "two", "three", "fourteen"], k=rng.randint(0, 120))) for i in range(200)} | {900: None, 901: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").withColumnRenamed("text", "body")
    rows = pack_documents(docs, path, capacity=50, text_col="body").collect()
    library = Tokenizer.from_file(path)
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id])
        assert r.length == 50 or r.piece == 0
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids[r.doc_id]) == r.start + r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert dict(ids) == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 50


def test_documents_grouped_by_length_fill_sequences_together(spark, path):
    # Long documents fill the first splits, the short ones that fit beside them the last.
    docs = spark.createDataFrame([(i, "one " * (29 if i < 400 else 19)) for i in range(800)], "doc_id bigint, text string").coalesce(4)
    rows = pack_documents(docs, path, capacity=52).collect()
    needed = -(-sum(r.length for r in rows) // 52)
    assert len(rows) == 800 and len({r.sequence_id for r in rows}) <= 1.1 * needed


def test_odd_rows(spark, path):
    docs = spark.createDataFrame([(None, None, 1), (7, "same", 2), (7, "same", 2)], "doc_id bigint, text string, offset int")
    rows = pack_documents(docs, path).collect()
    assert sorted((str(r.doc_id), r.length) for r in rows) == [("7", 2), ("7", 2), ("None", 1)]
    assert pack_documents(docs.limit(0), path).count() == 0
