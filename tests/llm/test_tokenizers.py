import struct
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from foldcast.llm import fragments, piece_codec, queries, token_counts
from foldcast.llm.byte_bpe import ByteBpe
from foldcast.llm.piece_model import PieceModel
from foldcast.session import create_local_df
from tests.llm.corpus import (
    conflicting_columns_preserved,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    with_clashes,
)

SNIPPETS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "the",
    "'s",
    "'",
    "1",
    ".",
    "é",
    "\u00a0",
    "\u2003",
    "▁",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(SNIPPETS) | st.text(max_size=3), max_size=12).map("".join),
    min_size=1,
)
ROWS = [*make_edge_case_rows(), (99, "A long text, repeated. " * 6000 + "ab" * 20_000)]


@cache
def byte_library() -> Tokenizer:
    return Tokenizer.from_buffer(fragments.read_vocabulary(queries.BYTE_VOCABULARY))


def reference_token_ids(text: str | None) -> list[int]:
    return byte_library().encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return ByteBpe(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def piece_coders(model) -> tuple:
    return piece_codec.PieceEncoder(model), SentencePieceProcessor(
        model_proto=model.file
    )


@pytest.fixture(scope="module")
def unigram_coders(tmp_path_factory) -> tuple:
    """Build encoders for a hand-written unigram model without byte pieces. Scores are exactly representable, so ties are exact."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    scores = {
        "▁": -2,
        "a": -3,
        "t": -3,
        "h": -3,
        "e": -3,
        "th": -4,
        "he": -4,
        "▁t": -3.5,
        "aa": -5,
        "ea": -1,
    }
    pieces = [
        encode_field(1, text.encode()) + b"\x15" + struct.pack("<f", score)
        for text, score in scores.items()
    ]
    path = tmp_path_factory.mktemp("unigram") / "small.model"
    path.write_bytes(
        b"".join(
            encode_field(1, piece)
            for piece in [encode_field(1, b"<unk>") + b"\x18\x02", *pieces]
        )
    )
    return piece_codec.PieceEncoder(PieceModel(str(path))), SentencePieceProcessor(
        model_file=str(path)
    )


@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_byte_level_ids_and_counts_match_reference_tokenizer(vocabulary, texts):
    ids, offsets = vocabulary.encoder.ids(pa.array(texts, pa.binary()))
    expected = [reference_token_ids(text) for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert token_counts.TokenCounter(vocabulary).count(
        pa.array(texts, pa.binary())
    ).tolist() == [*map(len, expected)]


@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_viterbi_matches_sentencepiece_for_both_model_types(
    piece_coders, unigram_coders, texts
):
    for encoder, reference in (piece_coders, unigram_coders):
        assert encoder.encode(pa.array(texts, pa.binary())).to_pylist() == [
            reference.encode(text) for text in texts
        ]


def test_merges_apply_by_rank_then_left_to_right():
    assert (
        token_counts.count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2})
        == 1
    )
    assert token_counts.count_merges("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert token_counts.count_merges("", {}) == 0


def test_full_cache_does_not_affect_counts(monkeypatch, vocabulary):
    monkeypatch.setattr(fragments, "MEMO_ENTRIES", 5)
    counter = token_counts.TokenCounter(vocabulary)
    for text in (
        "one two three four",
        "five six seven one",
        "two eight nine ten eleven twelve seven",
    ):
        assert counter.count(pa.array([text], pa.binary())) == [
            len(reference_token_ids(text))
        ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe("word_bpe_49k.json")


def test_counts_tokens_in_edge_case_rows(spark):
    actual = token_counts.with_token_counts(
        with_clashes(create_documents_df(spark, ROWS)), queries.BYTE_VOCABULARY
    ).collect()
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text in ROWS
    ]
    assert sort_rows(
        (row.doc_id, row.n_bytes, row.n_tokens) for row in actual
    ) == sort_rows(expected)
    assert conflicting_columns_preserved(actual)


def test_edge_case_rows_round_trip(spark, model, piece_coders):
    encoded_df = piece_codec.with_piece_ids(
        with_clashes(create_documents_df(spark, ROWS)), model
    )
    actual = encoded_df.withColumn(
        "decoded", piece_codec.decode_pieces("ids", model)
    ).collect()
    expected = [
        (doc_id, piece_coders[1].encode(text or ""), text or "")
        for doc_id, text in ROWS
    ]
    assert sort_rows((row.doc_id, row.ids, row.decoded) for row in actual) == sort_rows(
        expected
    )
    assert conflicting_columns_preserved(actual)


def test_decodes_special_and_invalid_ids(spark, model, piece_coders):
    reference = piece_coders[1]
    hello_id = reference.encode("hello")[0]
    space_id = reference.piece_to_id("<0x20>")
    invalid_utf8_id = reference.piece_to_id("<0xFF>")
    valid_sequences = [
        [],
        [1, hello_id, hello_id, 2],
        [0, hello_id],
        [space_id, hello_id],
        [hello_id, invalid_utf8_id],
    ]
    ids_df = create_local_df(
        spark,
        zip([*valid_sequences, [-1, hello_id, None, 10**6], None]),
        "ids array<int>",
    )
    actual = [
        row[0]
        for row in ids_df.select(piece_codec.decode_pieces("ids", model)).collect()
    ]
    assert actual == [
        *map(reference.decode, valid_sequences),
        reference.decode([hello_id]),
        None,
    ]


def test_no_documents(spark, model):
    assert (
        token_counts.with_token_counts(
            create_documents_df(spark, []), queries.BYTE_VOCABULARY
        ).collect()
        == []
    )
    assert (
        piece_codec.with_piece_ids(create_documents_df(spark, []), model).collect()
        == []
    )


def test_queries_match_reference_tokenizers_without_shuffle(
    spark, data_dir, piece_coders
):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    counts_df = queries.document_token_counts(spark, data_dir)
    pieces_df = queries.sentencepiece_round_trip(spark, data_dir)
    expected_counts = {
        doc_id: len(reference_token_ids(text)) for doc_id, text in texts.items()
    }
    assert sorted(counts_df.collect()) == sorted(
        (i, len(texts[i].encode()), n, n > 512) for i, n in expected_counts.items()
    )
    expected_ids = {
        doc_id: piece_coders[1].encode(text) for doc_id, text in texts.items()
    }
    assert sorted(pieces_df.collect()) == sorted(
        (doc_id, len(piece_ids), True, piece_ids)
        for doc_id, piece_ids in expected_ids.items()
    )
    assert not any(
        "Exchange" in df._jdf.queryExecution().executedPlan().toString()
        for df in (counts_df, pieces_df)
    )
