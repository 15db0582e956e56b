"""Tests that sequence packing is lossless, minimises padding and matches the tokenizer's output."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import records, run_sql, collect_tuples
from tests.llm.rows import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tillbook.errors import InputError
from tillbook.llm.packing import (
    tokenize_and_chunk,
    pack_documents,
    assign_chunks_to_sequences,
    plan_packing_patterns,
)
from tillbook.llm.queries import packed_pieces
from tillbook.llm.tokenizing import WordEncoder, encoder_for

EDGE_CASE_FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        "\r",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\u1680",
        "\0",
    ],
    *["a", "the", "Z", "'s", "'", ".", ",", "7", "é", "中", "\N{CONVENIENCE STORE}"],
    *["<|endoftext|>", "supercalifragilistic", "supercalifragilous"],
]


def definition(filename="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(definition())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder():
    return WordEncoder(definition(), slots=32, tokens=2000)


def assert_contiguous(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk["sequence_id"]].append((chunk["offset"], chunk["length"]))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= capacity
        )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(
    forgetful_encoder, plain_ids, texts
):
    encoded = forgetful_encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == list(map(plain_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = definition("word_bpe_49k.json")
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Hello,  World", add_special_tokens=False)
        .ids
    )
    assert (
        encoder_for(tokenizer_json).encode(pa.array(["Hello,  World"]))[0].tolist()
        == expected
    )


@given(st.lists(st.integers(1, 24), max_size=80))
def test_packing_patterns_match_worst_fit_decreasing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= 24:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    patterns = plan_packing_patterns(Counter(lengths), 24)
    assert sorted(
        pattern.tokens for pattern in patterns for _ in range(pattern.packs)
    ) == sorted(pack_sizes)
    packed_lengths = [
        [size] * repeats * pattern.packs
        for pattern in patterns
        for size, repeats in pattern.runs
    ]
    assert sorted(sum(packed_lengths, [])) == sorted(lengths)


def test_pattern_count_is_bounded_for_large_corpus():
    patterns = plan_packing_patterns(
        {length: 10**12 // length for length in range(1, 513)}, 512
    )
    assert len(patterns) <= 2 * 512


def test_packed_sequences_round_trip_to_document_tokens(spark, plain_ids):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, seed) for seed in range(60))]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "length", "ids", "offset"
    )

    chunks_by_doc = defaultdict(list)
    for sequence in records(pack_documents(docs_df, capacity=96, pad_id=7)):
        ids, n_tokens = (
            np.frombuffer(sequence["ids"], "<u4").tolist(),
            sequence["n_tokens"],
        )
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (96 - n_tokens)
        )
        for chunk in sequence["pieces"]:
            chunk_tokens = ids[chunk["offset"] :][: chunk["length"]]
            chunks_by_doc[chunk["doc_id"]].append((chunk["start"], chunk_tokens))

    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += [*plain_ids(text), 1]
    assert {
        key: sum((ids for _, ids in sorted(chunks)), [])
        for key, chunks in chunks_by_doc.items()
    } == expected


def test_equal_length_chunks_pack_tightly_regardless_of_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id DIV 2 AS doc_id", "0L AS start", "30L AS length"
    )
    assigned_df = assign_chunks_to_sequences(
        with_conflicting_columns(chunks_df, "rank", "piece", "offset"), 100
    )
    assert_contiguous(records(assigned_df), 100)
    assert assigned_df.select("sequence_id").distinct().count() == 1000
    assert collect_tuples(assigned_df.groupBy("copy", "rank").count()) == [
        (0, "extra", 1500),
        (1, "extra", 1500),
    ]

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    rerun_df = assign_chunks_to_sequences(
        session.createDataFrame(chunks_df.toArrow()), 100
    )
    assert collect_tuples(rerun_df) == collect_tuples(assigned_df, *rerun_df.columns)


def test_empty_input_returns_no_rows_and_oversized_chunk_raises(spark):
    assert records(pack_documents(documents(spark, []))) == []
    with pytest.raises(InputError, match="between 1 and 2 tokens"):
        assign_chunks_to_sequences(
            tokenize_and_chunk(documents(spark, ["three more tokens"])), capacity=2
        )


def test_sample_corpus_is_packed_with_little_padding(spark, sample_dir, plain_ids):
    tokens_by_doc = {
        row["doc_id"]: [*plain_ids(row["text"]), 1]
        for row in run_sql(sample_dir, "FROM documents")
    }
    chunks = records(packed_pieces(spark, sample_dir))
    assert_contiguous(chunks, 2048)
    for chunk in chunks:
        doc_tokens = tokens_by_doc[chunk["doc_id"]]
        chunk_tokens = np.array(doc_tokens[chunk["start"] :][: chunk["length"]], "<u4")
        assert (chunk["ids_crc32"], chunk["doc_tokens"]) == (
            zlib.crc32(chunk_tokens),
            len(doc_tokens),
        )
    total_tokens = sum(chunk["length"] for chunk in chunks)
    assert total_tokens == sum(map(len, tokens_by_doc.values()))
    assert total_tokens > 0.97 * 2048 * len({chunk["sequence_id"] for chunk in chunks})
