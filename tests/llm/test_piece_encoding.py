import random
import struct
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rollcall.llm.piece_encoding import PieceCodec, decode_tokens, encode_texts
from rollcall.llm.piece_lattice import Lattice
from rollcall.llm.piece_model import PieceModel
from rollcall.llm.queries import encoded_documents
from rollcall.operators.frames import create_literal_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(PieceModel.read(model_path))


def encode(codec, texts):
    return codec.encode([text.encode() for text in texts]).to_pylist()


def build_unigram_model(scores, byte_fallback=True):
    """Serialize a synthetic SentencePiece unigram model from a mapping of pieces to scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score=0.0, kind=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )

    pieces = [
        encode_piece("<unk>", kind=2),
        *(
            encode_piece(f"<0x{byte:02X}>", kind=6)
            for byte in range(256 * byte_fallback)
        ),
    ]
    pieces += [encode_piece(text, score) for text, score in scores.items()]
    return (
        b"".join(pieces)
        + encode_field(2, bytes([0x18, 1, 0x98, 0x02, byte_fallback]))
        + encode_field(3, bytes([0x20, 0]))
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁"))
        | st.text(" \n.=-aeinrst"),
        max_size=20,
    )
)
def test_arbitrary_text_matches_sentencepiece_and_round_trips(codec, library, texts):
    utf8_texts = [text.encode() for text in texts]
    token_ids = codec.encode(utf8_texts)
    assert token_ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(token_ids) == utf8_texts


def test_single_and_concatenated_pieces_match_sentencepiece(codec, library, model_path):
    rng = random.Random(1)
    pieces = [text for text, _ in PieceModel.read(model_path).pieces.values()]
    texts = [
        *pieces,
        *("".join(rng.choices(pieces, k=4)).replace(" ", "") for _ in range(20_000)),
    ]
    texts += [f"a{char * count}b" for char in " -=.a*" for count in range(70)]
    assert encode(codec, texts) == library.encode(texts)


def test_very_long_words_match_sentencepiece(codec, library):
    long_word = "".join(random.Random(1).choices("aeinrst", k=3000))
    texts = [
        "x" * 500_001,
        "abcdefg" * 20_000,
        " " * 100_003,
        long_word,
        long_word[::-1],
        f"{long_word}{'s' * 2000}a",
    ]
    assert encode(codec, texts) == library.encode(texts)


@pytest.mark.parametrize("run_up", [80, 16], ids=["good guesses", "poor guesses"])
def test_lattice_search_is_vectorized_for_long_non_repeating_words(
    codec, library, monkeypatch, run_up
):
    monkeypatch.setattr("rollcall.llm.piece_lattice._RUN_UP", run_up)
    texts = [
        "".join(random.Random(seed).choices("aeinrst", k=24_100)) for seed in range(3)
    ]
    with patch.object(
        Lattice, "_advance", autospec=True, side_effect=Lattice._advance
    ) as spy_advance:
        assert encode(codec, texts) == library.encode(texts)
    assert (spy_advance.call_count < 20) == (run_up == 80)


def test_unigram_model_selects_most_likely_segmentation(tmp_path):
    rng = random.Random(1)
    pieces = {"".join(rng.choices("▁abé", k=rng.randrange(1, 6))) for _ in range(300)}
    (tmp_path / "unigram.model").write_bytes(
        build_unigram_model({text: -rng.uniform(2, 12) for text in sorted(pieces)})
    )
    reference = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    texts = [
        "".join(rng.choices(" abéabé漢", k=rng.randrange(40))) for _ in range(2000)
    ]
    actual = encode(PieceCodec(PieceModel.read(tmp_path / "unigram.model")), texts)
    expected = reference.encode(texts)
    # Ignore token order: permutations of the same pieces have equal likelihood.
    assert list(map(sorted, actual)) == list(map(sorted, expected))
    assert list(map(reference.decode, actual)) == texts


def test_rejects_model_without_byte_fallback(tmp_path):
    (tmp_path / "lossy.model").write_bytes(
        build_unigram_model({"a": -1.0}, byte_fallback=False)
    )
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.read(tmp_path / "lossy.model")


def test_edge_case_rows_round_trip(spark, model_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a▁b", prose(1, 200_000)]),
        (None, "no id"),
        (4, "one"),
    ]
    encoded_df = encode_texts(
        with_clashing_columns(documents(spark, rows), "token_ids", "n_tokens"),
        model_path,
    )
    assert encoded_df.filter(
        "round_trip AND n_tokens = size(token_ids)"
    ).count() == len(rows)
    decoded_df = decode_tokens(encoded_df.drop("text"), model_path)
    assert_same_rows(
        collect_sorted_rows(decoded_df, "doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert_other_columns_preserved(decoded_df)
    assert (
        decode_tokens(
            encode_texts(documents(spark, []), model_path), model_path
        ).count()
        == 0
    )


def test_decode_skips_special_and_invalid_token_ids(spark, model_path, library):
    token_id_lists = [
        None,
        [],
        [1, *library.encode("so"), None, -1, 0, 32_000, 2],
        [library.piece_to_id("<0xC3>")],
    ]
    decoded_df = decode_tokens(
        create_literal_df(
            spark, enumerate(token_id_lists), "row long, token_ids array<int>"
        ),
        model_path,
    )
    assert collect_sorted_rows(decoded_df, "row", "text") == [
        (0, ""),
        (1, ""),
        (2, "so"),
        (3, "�"),
    ]


def test_generated_corpus_matches_sentencepiece(corpus, library):
    rows = corpus.sql("SELECT doc_id, ifnull(text, '') FROM documents ORDER BY 1")
    expected = [(doc_id, library.encode(text), True) for doc_id, text in rows]
    assert (
        collect_sorted_rows(
            corpus.run(encoded_documents), "doc_id", "token_ids", "round_trip"
        )
        == expected
    )
