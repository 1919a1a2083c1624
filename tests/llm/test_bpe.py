"""BPE encoding against an installed encoder, and exact round trips."""

import os
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from shoppulse.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


TEXTS = ["", " ", "Hello  world!\n\n  it's 12345 o'clock…", "naïve café 你好 🙂🙂", "a" * 3000,
         "x y\t\tz  ", "<|endoftext|>", "''s're'", "zqxjkv" * 40, "\x00\x01 \x7f"]


def test_equals_the_installed_encoder(spark, path):
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                            mergeable_ranks=bpe.load_vocabulary(path).ranks)
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS + [None])],
                                 "doc_id long, text string, token_ids string")
    found = bpe.encode(rows, path).withColumn("back", bpe.token_bytes(F.col("token_ids"), path))
    for row in found.collect():
        assert row.token_ids == own.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_one_pass_gives_the_ids_and_the_bytes_they_stand_for(spark, path):
    rows = spark.createDataFrame([(text,) for text in TEXTS + [None]], "text string")
    ids, packed = (bpe.round_trip(F.col("text"), path, packed=packed) for packed in (False, True))
    for row in bpe.encode(rows, path).select("text", "token_ids", ids.alias("plain"),
                                             packed.alias("packed")).collect():
        assert row.plain.ids == row.token_ids
        assert bytes(row.packed.ids) == b"".join(i.to_bytes(4, "little") for i in row.token_ids)
        assert bytes(row.plain.decoded) == bytes(row.packed.decoded) == (row.text or "").encode()


def test_checked_ids_go_out_in_small_parts(spark, path):
    texts = (TEXTS + [None]) * 60
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": pa.array(texts)})
    parts = list(bpe.checked_parts(iter([batch]), path))
    assert max(map(len, parts)) <= bpe.TEXTS_AT_ONCE < len(texts) == sum(map(len, parts))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {row.doc_id: row.token_ids for row in bpe.encode(rows, path).collect()}
    found = bpe.encode_checked(rows, path).collect()
    assert {row.doc_id: row.token_ids for row in found} == want and all(row.exact for row in found)


def test_any_mix_of_white_space_and_marks_is_split_alike(path):
    vocabulary, pick = bpe.load_vocabulary(path), random.Random(3)
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                            mergeable_ranks=vocabulary.ranks)
    pattern = regex.compile(bpe.SPLIT_PATTERN)
    for _ in range(5000):
        text = "".join(pick.choices("ab1!'s \n\t\x1c\x1f\x85\u3000é中\r", k=pick.randint(0, 14)))
        assert vocabulary.encode(text, pattern).tolist() == own.encode_ordinary(text)


def test_appends_and_edits_equal_a_new_encoding(path):
    vocabulary, pick = bpe.load_vocabulary(path), random.Random(3)
    table = bpe.PrefixTable(vocabulary, b"the")
    for _ in range(60):
        start = pick.randint(0, len(table.data))
        new = bytes(pick.choices(b"theinrsaou ", k=pick.randint(0, 6)))
        if pick.random() < 0.5:
            table.append(new)
        else:
            table.replace(start, min(len(table.data), start + 2), new)
        assert table.encoding() == vocabulary.merged(table.data)


def test_pieces_with_and_without_shared_prefixes_agree(path):
    vocabulary = bpe.load_vocabulary(path)
    for piece in regex.findall(bpe.SPLIT_PATTERN, " ".join(TEXTS[2:4] + TEXTS[8:9])):
        data = piece.encode()
        assert list(vocabulary.piece(data)) == bpe.PrefixTable(vocabulary, data).encoding()


def test_pairs_that_may_follow_each_other_are_those_that_merging_gives_back(path):
    vocabulary, chance = bpe.load_vocabulary(path), random.Random(1)
    for limit in (300, 2000, len(vocabulary.ranks)):
        for _ in range(5000):
            first, second = chance.randrange(limit), chance.randrange(limit)
            merged = vocabulary.merged(vocabulary.tokens[first] + vocabulary.tokens[second])
            assert vocabulary.may_follow(first, second) == (merged == [first, second])


def test_a_worker_holds_no_more_than_the_vocabulary_after_its_task(path):
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(TEXTS))), "text": TEXTS})
    first = list(bpe.checked_parts([batch], path))
    vocabulary = bpe.load_vocabulary(path)
    assert not any((vocabulary._last, vocabulary._pairs, vocabulary._edges, vocabulary._pieces,
                    *vocabulary._stretches.values()))
    assert first == list(bpe.checked_parts([batch], path))
