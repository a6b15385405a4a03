"""Encode texts as SentencePiece token ids and decode them, in batches and without a shuffle."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollcall.llm.batches import (
    BroadcastValue,
    apply_arrow_udf,
    sizes_to_offsets,
    find_run_starts,
    struct_array,
    to_utf8_bytes,
)
from rollcall.llm.frames import text_or_empty, with_struct_fields
from rollcall.llm.piece_lattice import INSIDE, Lattice, MergeLattice, hash_code_points
from rollcall.llm.piece_model import PieceModel


def encode_texts(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text) to each row.

    The ids match the SentencePiece library's output without BOS and EOS tokens. The one exception is a literal
    U+2581, which the library turns into a space but is preserved here using byte fallback. A null text is treated as
    empty and yields no ids. Rows are processed independently. The vocabulary is broadcast, so executors do not need
    the model file.
    """
    codec = _broadcast_codec(docs, model_path)

    def encode_batch(batch: pa.Array) -> pa.Array:
        texts = to_utf8_bytes(batch)
        ids = codec.value.encode(texts)
        round_trip = pa.array(
            [text == decoded for text, decoded in zip(texts, codec.value.decode(ids))]
        )
        return struct_array(
            token_ids=ids,
            n_tokens=ids.value_lengths().cast(pa.int64()),
            round_trip=round_trip,
        )

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_struct_fields(
        docs, apply_arrow_udf(encode_batch, schema, text_or_empty())
    )


def count_tokens(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Add only the ``n_tokens`` column, as computed by ``encode_texts``."""
    codec = _broadcast_codec(docs, model_path)

    def count_batch(batch: pa.Array) -> pa.Array:
        return struct_array(
            n_tokens=codec.value.encode(to_utf8_bytes(batch))
            .value_lengths()
            .cast(pa.int64())
        )

    return with_struct_fields(
        docs, apply_arrow_udf(count_batch, "n_tokens long", text_or_empty())
    )


def decode_tokens(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column.

    A null list yields an empty string. Control ids, null ids and out-of-vocabulary ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    codec = _broadcast_codec(df, model_path)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return struct_array(
            text=pa.array(
                [text.decode(errors="replace") for text in codec.value.decode(ids)]
            )
        )

    return with_struct_fields(
        df,
        apply_arrow_udf(
            decode_batch, "text string", col("token_ids").cast("array<long>")
        ),
    )


def _broadcast_codec(
    df: DataFrame, model_path: str | Path
) -> BroadcastValue[PieceCodec]:
    return BroadcastValue(df.sparkSession, PieceCodec(PieceModel.read(model_path)))


def _is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


class PieceCodec:
    """Splits a batch into words, tokenizes each distinct word once, and reassembles the token ids for each text."""

    def __init__(self, model: PieceModel):
        self._lattice = MergeLattice(model) if model.is_bpe else Lattice(model)
        self._surfaces = pa.array([*model.surfaces, b""], pa.binary())
        self._byte_ids = np.array(model.byte_ids, np.int32)
        self._prefix = model.prefix
        # A word boundary falls between two characters if no piece contains the byte pair that spans them.
        self._is_border = np.tile(_is_utf8_char_start(np.arange(256)), 256)
        byte_pairs = {
            left << 8 | right
            for text, _ in model.pieces.values()
            for left, right in pairwise(text.encode())
        }
        self._is_border[list(byte_pairs)] = False

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        texts = [
            self._prefix + text.decode(errors="replace").encode() if text else b""
            for text in texts
        ]
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_border[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        byte_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        word_bytes = (
            words.buffers()[2][: byte_offsets[-1]].to_pybytes() if len(words) else b""
        )
        char_hashes = hash_code_points(word_bytes.decode())
        lengths = pc.utf8_length(words).to_numpy()
        starts = sizes_to_offsets(lengths)
        length_order = np.argsort(lengths)
        char_piece_ids = np.empty(len(char_hashes), np.int32)
        for length_group in np.split(
            length_order, find_run_starts(lengths[length_order])
        )[1:]:
            positions = (
                np.arange(lengths[length_group[0]])[:, None] + starts[length_group]
            )
            char_piece_ids[positions] = self._lattice.best_paths(char_hashes[positions])

        data = np.frombuffer(word_bytes, np.uint8)
        is_char_start = _is_utf8_char_start(data)
        piece_ids = char_piece_ids[np.cumsum(is_char_start) - 1]
        ids = np.where(
            piece_ids == self._lattice.missing,
            self._byte_ids[data],
            np.where(is_char_start, piece_ids, INSIDE),
        )
        token_positions = np.flatnonzero(ids != INSIDE)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, byte_offsets), ids[token_positions]
        )

    def decode(self, id_lists: pa.ListArray) -> list[bytes]:
        empty_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < empty_id), ids, empty_id)
        )
        surface_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()), surfaces
        )
        return [
            text.removeprefix(self._prefix)
            for text in pc.binary_join(surface_lists, b"").to_pylist()
        ]
