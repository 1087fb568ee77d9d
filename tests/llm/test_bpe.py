import base64
import os

import numpy as np
import pytest
import tiktoken

from tessera.llm import bpe


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(bpe.read_ranks())


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = np.random.default_rng(5)
    letters = list("abcdeinrst ÄßéñÇ.,'0123456789\n\t 漢字🙂")
    return (["", " ", "  \n ", "a" * 3000, " " * 500, "don't we'll", "<|endoftext|>", "\u0000﻿"]
            + ["".join(rng.choice(letters, n)) for n in (1, 2, 5, 50, 400, 4000)])


def test_equals_the_tokenizer_library(vocabulary, library):
    for text in odd_texts():
        assert vocabulary.encode(text).tolist() == library.encode_ordinary(text)


def test_appends_and_edits_equal_encoding_anew(vocabulary):
    rng = np.random.default_rng(6)
    data = bytes(rng.choice(list(b"therinagon "), 600).tolist())
    encoding = bpe.PrefixEncoding(vocabulary, data[:300])
    encoding.append(data[300:])
    assert encoding.last == bpe.PrefixEncoding(vocabulary, data).last
    for _ in range(30):
        a, b = sorted(rng.integers(0, len(encoding.data) + 1, 2).tolist())
        b = min(b, a + 9)
        encoding.replace(a, b, bytes(rng.choice(list(b"ingthe"), rng.integers(0, 8)).tolist()))
        anew = bpe.PrefixEncoding(vocabulary, encoding.data)
        assert encoding.last == anew.last
        assert vocabulary.decode(np.array(encoding.ids())) == encoding.data


def test_round_trip_with_nulls_repeats_and_clashing_columns(spark, library):
    rows = [(i, text, "old") for i, text in enumerate([None, *odd_texts(), "again", "again"])] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    ranks = bpe.read_ranks()
    out = bpe.decode_texts(bpe.encode_texts(docs, ranks), ranks).collect()
    assert len(out) == len(rows)
    for row in out:
        assert bytes(row.decoded) == (row.text or "").encode()
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
    assert bpe.encode_texts(docs.limit(0), ranks).count() == 0
