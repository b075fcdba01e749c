"""Tests for the encoder and decoder: SentencePiece parity and round trips."""

import os
from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import sentencepiece

from cardlake.llm import queries
from cardlake.llm.piece_model import PieceType, parse_model, read_model
from cardlake.llm.tokenization import decode_documents, encode_documents
from cardlake.llm.transducer import Decoder, Encoder
from cardlake.sources.datasets import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
)

# An appended protobuf field overrides the earlier value. This one sets the model type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"
FRAGMENTS = [*"aeinrst   \n\t.,1é▁漢\U0001f642\x00", "the", "ing", "     "]
FRAGMENTS += ["ＡＢ", "e\u0301", "ﬁ", "\u3000"]


@pytest.fixture(scope="module")
def model_file() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizers")
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def model(spark, model_file):
    return read_model(spark, model_file.as_uri())


def encode_texts(model, texts: list[str]) -> list[list[int]]:
    """Return token IDs for each text, asserting that batched and individual encoding agree."""
    encoder = Encoder(model)
    batched_ids = encoder(pa.array(texts)).to_pylist()
    assert batched_ids == [encoder(pa.array([text]))[0].as_py() for text in texts]
    return batched_ids


def random_texts(fragments: list[str], count: int = 1500) -> list[str]:
    rng = Random(2)
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


def test_shortest_path_matches_bpe_segmentation(model, library):
    texts = random_texts(FRAGMENTS) + random_texts(
        [piece.text for piece in model.pieces]
    )
    texts += [symbol * count for symbol in " a-=" for count in range(70)]
    assert encode_texts(model, texts) == library.encode(texts)


def test_charmap_normalization_matches_sentencepiece(model_file):
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    model_proto = model_file.read_bytes() + normalizer.serialized_model_proto()
    texts = random_texts(FRAGMENTS)
    expected = sentencepiece.SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )
    assert encode_texts(parse_model(model_proto), texts) == expected


def test_unigram_model_selects_highest_scoring_path(model_file):
    model_proto = model_file.read_bytes() + UNIGRAM_TRAINER_SPEC
    # Use single words: after this model's whitespace tokens, SentencePiece's 32-bit score sums
    # are too imprecise to distinguish paths.
    texts = ["a" + text for text in random_texts([*"aeinrst\n漢", "the", "ing"])]
    expected = sentencepiece.SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )
    assert encode_texts(parse_model(model_proto), texts) == expected


@pytest.mark.parametrize(
    "algorithm", [b"", UNIGRAM_TRAINER_SPEC], ids=["bpe", "unigram"]
)
def test_user_defined_pieces_are_not_normalized_or_merged(model_file, algorithm):
    def serialize_user_defined_piece(text: bytes) -> bytes:
        piece = b"\x0a%c%b\x18%c" % (len(text), text, PieceType.USER_DEFINED)
        return b"\x0a%c%b" % (len(piece), piece)

    symbols = ["<|turn|>", "<|turn|>>", "ﬁＡ", "nrs"]
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nfkc", escape_whitespaces=True
    )
    user_pieces = b"".join(
        serialize_user_defined_piece(symbol.encode()) for symbol in symbols
    )
    model_proto = (
        model_file.read_bytes()
        + normalizer.serialized_model_proto()
        + user_pieces
        + algorithm
    )
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    model = parse_model(model_proto)
    # Use a fixed first letter: SentencePiece's score sums are inexact right after the leading space.
    texts = [
        "a" + text for text in random_texts([*"aeinrst<|>ﬁＡ", "the", *symbols], 500)
    ]
    texts += [*symbols, "", "<|tu", "rn|>"]
    expected = processor.encode(texts)
    assert {piece_id for ids in expected for piece_id in ids} >= set(
        map(processor.piece_to_id, symbols)
    )
    assert encode_texts(model, texts) == expected
    assert Decoder(model)(pa.array(expected)).to_pylist() == processor.decode(expected)


def test_consecutive_unknown_characters_map_to_one_id_without_byte_fallback(model):
    pieces = tuple(piece for piece in model.pieces if piece.kind != PieceType.BYTE)
    no_fallback_model = replace(model, pieces=pieces, add_dummy_prefix=False)
    letter_id = [piece.text for piece in pieces].index("a")
    assert encode_texts(no_fallback_model, ["\n\n", "\ta\n\U0010ffff", ""]) == [
        [0],
        [0, letter_id, 0],
        [],
    ]
    assert encode_texts(no_fallback_model, [""]) == [[]]


def test_rejects_unsupported_model_type(model_file):
    with pytest.raises(ValueError):
        parse_model(model_file.read_bytes() + b"\x12\x02\x18\x03")


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = Random(3)
    bounds = [rng.choices([300, 32_000], k=9) for _ in range(999)]
    sequences = [list(map(rng.randrange, limits)) for limits in bounds]
    assert Decoder(model)(pa.array(sequences)).to_pylist() == library.decode(sequences)


def test_edge_case_rows_round_trip(spark, model, library):
    tokens_df = encode_documents(
        create_documents_df(spark, EDGE_CASE_ROWS), model
    ).withColumnRenamed("text", "given")
    rows = decode_documents(tokens_df, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.token_ids == library.encode(row.given or "")
        assert (row.text, row.lossless) == (row.given or "", True)
    assert_extra_columns_preserved(rows)


def test_handles_invalid_token_ids_and_empty_input(spark, model):
    tokens_df = create_small_df(
        spark, "token_ids array<int>", [(None,), ([],), ([1, None, -1, 10**6, 2],)]
    )
    assert [row.text for row in decode_documents(tokens_df, model).collect()] == [
        None,
        "",
        " ⁇ " * 3,
    ]
    assert encode_documents(create_documents_df(spark, []), model).collect() == []


def test_query_token_ids_match_sentencepiece(spark, sample_dir, library):
    texts = dict(
        queries.read_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    rows = queries.sentencepiece_tokens(spark, sample_dir).collect()
    expected = {doc_id: library.encode(text) for doc_id, text in texts.items()}
    assert {row.doc_id: row.token_ids for row in rows} == expected
    assert all(row.lossless for row in rows)
