"""Tests for distinct-word BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import struct

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, lit, regexp_extract_all

from folioflow.llm import bpe, queries
from folioflow.llm.vocabulary import Vocabulary, encode_word
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.build import create_df
from tests.support.compare import assert_same_rows, collect_rows

EDGE_CASE_TEXTS = [
    "I'm sure they'll say it's 'S 'RE x''s 12,345.6 ½ ٣ <|endoftext|>",
    "  two  spaces   three\n\n \tand 　 wide ᠎​﻿ ends  ",
    "é 👩‍👩‍👧 a\r\nb \x1c\x1f c\x85d",
    "\U00031350's \U0001e290's \U0001e4f0's ࡰ's",
    "ab" * 20_000 + " " * 5_000 + "!" * 5_000,
]


@given(st.text("abeinrst", min_size=1, max_size=40))
def test_encode_word_matches_tiktoken(vocabulary, tiktoken_ids, word):
    assert encode_word(vocabulary.ranks, word.encode()) == tiktoken_ids(word)


@pytest.mark.parametrize(
    "plan",
    [
        bpe.WordShuffleConfig(),
        bpe.WordShuffleConfig(20, block_words=100),
        bpe.WordShuffleConfig(frequent_words=0),
    ],
    ids=["default", "small blocks", "no broadcast"],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, tiktoken_ids, plan):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *map(generate_text, range(20))]),
        *make_edge_case_rows(),
    ]
    result_df = bpe.decode(bpe.encode(documents(rows), vocabulary, plan), vocabulary)
    expected = [
        (doc_id, tiktoken_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_unicode_letter_and_number_classes_match_tiktoken(spark, vocabulary):
    unicode_chars = "".join(map(chr, [*range(0x21, 0xD800), *range(0xE000, 0x33000)]))
    for category in (r"\p{L}", r"\p{N}"):
        encoding = tiktoken.Encoding(
            "own", pat_str=category, mergeable_ranks=vocabulary.ranks, special_tokens={}
        )
        pattern = Vocabulary(vocabulary.ranks, category).java_pattern(spark)
        matches = array_join(regexp_extract_all("text", lit(pattern), 0), "")
        actual = documents([(1, unicode_chars)]).select(matches).first()[0]
        assert not set(actual) ^ set(
            encoding.decode(encoding.encode_ordinary(unicode_chars))
        )


def test_blocks_are_not_shuffled(spark, vocabulary, capsys):
    bpe.encode(documents([(1, generate_text(1))]), vocabulary).explain()
    (scan,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if "numbers:binary" in line
    )
    assert "Bucketed: true" in scan
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("stage")
    ]


def test_decode_returns_null_for_invalid_token_ids(spark, vocabulary):
    partial_utf8_token = vocabulary.ranks[b"\xc3"]
    rows = [
        (None,),
        ([],),
        ([partial_utf8_token],),
        ([0, 10**6],),
        ([-1],),
        ([0, None],),
    ]
    encoded_df = with_conflicting_columns(
        create_df("tokens ARRAY<INT>", rows)
    ).selectExpr("tokens AS ids", "score AS decoded")
    decoded_df = bpe.decode(encoded_df, vocabulary).select("decoded")
    assert collect_rows(decoded_df) == [
        (None,),
        (b"",),
        (b"\xc3",),
        (None,),
        (None,),
        (None,),
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_round_trip_digests_match_reference_on_sample_corpus(
    spark, sample, tiktoken_ids
):
    def build_expected_row(row):
        ids = tiktoken_ids(row["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, row["text"].encode())
        )
        return row["doc_id"], len(ids), *digests

    expected = map(
        build_expected_row, pq.read_table(sample / "documents.parquet").to_pylist()
    )
    assert_same_rows(
        collect_rows(queries.token_round_trip(spark, str(sample))), expected
    )
