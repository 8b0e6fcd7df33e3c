import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    table,
)
from tieout.llm.piece_model import CONTROL, NORMAL, UNKNOWN, USER_DEFINED
from tieout.llm.sentence_pieces import PieceCodec, decode, encode, read_model

FRAGMENTS = [
    "the",
    "ing",
    "tion",
    " ",
    "   ",
    "\n",
    "\r",
    "=",
    "--",
    "aa",
    "é",
    "日本",
    "🧿",
    "<s>",
]
TEXTS = st.one_of(
    st.text(st.characters(codec="utf-8", exclude_characters="▁")),
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
)
thorough_settings = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


def make_unigram_model(
    pieces: list[tuple[str, float, int]], squeezes_spaces: bool
) -> bytes:
    """Manually serialize a SentencePiece unigram model protobuf with the given pieces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for text, score, piece_type in [
            ("<unk>", 0, UNKNOWN),
            ("<s>", 0, CONTROL),
            *pieces,
        ]
    ]
    return b"".join(entries) + encode_field(
        3, encode_field(1, b"identity") + bytes([0x20, squeezes_spaces])
    )


@pytest.fixture(scope="module")
def model(spark):
    return read_model(spark)


@pytest.fixture(scope="module")
def merging(model):
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module", params=[False, True])
def unigram(request):
    rng = random.Random(0)
    vocab = {
        "▁",
        "a",
        "b",
        *("".join(rng.choices("▁abc", k=3)) for _ in range(30)),
        "ab",
        "▁a",
    }
    pieces = [(text, -rng.randint(64, 512) / 64, NORMAL) for text in sorted(vocab)]
    model_proto = make_unigram_model(pieces, squeezes_spaces=request.param)
    return PieceCodec(model_proto), SentencePieceProcessor(model_proto=model_proto)


@given(TEXTS)
@thorough_settings
def test_bpe_ids_match_sentencepiece(merging, text):
    codec, reference = merging
    assert codec.encode([text]).to_pylist() == [reference.encode(text)]


@given(st.lists(st.text("abc x\n", max_size=30), min_size=1, max_size=3))
@thorough_settings
def test_unigram_ids_match_sentencepiece(unigram, texts):
    codec, reference = unigram
    assert codec.encode(texts).to_pylist() == list(map(reference.encode, texts))


@given(st.lists(st.one_of(TEXTS, st.text(" ▁a")), min_size=1, max_size=3))
@thorough_settings
def test_encode_decode_round_trip(merging, texts):
    codec, _ = merging
    assert codec.decode(codec.encode(texts)) == texts


def test_long_texts_without_split_points_match_sentencepiece(merging):
    codec, reference = merging
    texts = [
        generate_text(1, 20_000).replace(" ", ""),
        " " * 5001,
        "a" * 5001,
        "=" * 777,
    ]
    assert codec.encode(texts).to_pylist() == list(map(reference.encode, texts))


def test_decode_handles_null_control_and_invalid_ids(spark, merging, model):
    word_ids = merging[1].encode("word")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, 99_999, -1],
        [*word_ids, 3 + 0xFF],
    ]
    decoded = collect_by_id(
        decode(table(spark, "doc_id long, ids array<int>", enumerate(id_lists)), model)
    )
    assert [decoded[n].text for n in range(5)] == [
        "",
        "",
        "word",
        "word" + " ⁇ " * 3,
        "word\ufffd",
    ]


def test_handles_edge_case_rows(spark, model):
    encoded_df = encode(make_edge_case_documents(spark), model, verify=True)
    assert encoded_df.filter("not round_trip or n_tokens != size(ids)").isEmpty()
    assert "Exchange" not in get_executed_plan(encoded_df)
    originals = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    decoded = map(tuple, decode(encoded_df, model).collect())
    assert sorted(decoded, key=str) == sorted(originals, key=str)
    assert encode(make_documents(spark, []), model).isEmpty()


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceCodec(
            make_unigram_model([("<sep>", 0, USER_DEFINED)], squeezes_spaces=False)
        )
