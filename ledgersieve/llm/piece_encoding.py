"""SentencePiece encoding with byte offsets into the original text, and the corresponding decoding."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ledgersieve.llm.batches import map_slices, share, to_utf8_bytes
from ledgersieve.llm.expressions import unique_column_name
from ledgersieve.llm.normaliser import CharacterMap, Normaliser
from ledgersieve.llm.vocabularies import read_vocabulary


def encode_texts(
    docs: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add ``ids`` and ``offsets`` columns, and optionally ``decoded``, the text decoded from the ids.

    ``ids`` match the sentencepiece library's output, wrapped in BOS and EOS ids and packed as little-endian
    unsigned 32-bit integers. Token ``i`` spans bytes ``offsets[i]`` to ``offsets[i + 1]`` of the UTF-8 text.
    BOS and EOS have empty spans. If one character produces several tokens, the last token gets its span.
    Null text is treated as empty, and invalid UTF-8 is first replaced with U+FFFD. No shuffle is required.
    """
    codec = share(docs.sparkSession, SentencePieceCodec(read_vocabulary(model_path)))

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = zip(*map(codec.value.encode, to_utf8_bytes(texts)))
        columns = {
            "ids": pa.array([row.tobytes() for row in ids], pa.binary()),
            "offsets": pa.array(offsets, pa.list_(pa.int32())),
            "decoded": pa.array(
                [codec.value.decode(row) if with_decoded else None for row in ids],
                pa.string(),
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    tmp_col = unique_column_name(docs, "encoded")
    fields = ["ids", "offsets", *["decoded"] * with_decoded]
    encoded = map_slices(
        encode_batch,
        F.make_valid_utf8("text"),
        "ids binary, offsets array<int>, decoded string",
    )
    return (
        docs.withColumn(tmp_col, encoded)
        .withColumns({name: F.col(tmp_col)[name] for name in fields})
        .drop(tmp_col)
    )


def decode_ids(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the packed ``ids`` into a ``decoded`` column. Null ids decode to an empty string."""
    codec = share(df.sparkSession, SentencePieceCodec(read_vocabulary(model_path)))

    def decode_batch(packed: pa.Array) -> pa.Array:
        return pa.array(
            [
                codec.value.decode(np.frombuffer(ids, "<u4"))
                for ids in to_utf8_bytes(packed)
            ],
            pa.string(),
        )

    return df.withColumn("decoded", map_slices(decode_batch, F.col("ids"), "string"))


class SentencePieceCodec:
    """Encoder and decoder for a serialised SentencePiece model, which each worker loads lazily."""

    def __init__(self, model_bytes: bytes):
        self._serialised = model_bytes

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Normalise and tokenise the text, returning token ids and their byte offsets in the original text."""
        normalised, alignment = self._normaliser(text)
        ids = np.array(self._segmenter.encode(normalised), np.int64)
        lengths = self._piece_widths[ids]
        if not lengths.all():
            pieces = self._segmenter.encode(normalised.decode(), out_type=str)
            lengths = np.where(
                lengths > 0, lengths, [len(piece.encode()) for piece in pieces]
            )
        bos, eos = (
            [token_id] * (token_id >= 0)
            for token_id in (self._segmenter.bos_id(), self._segmenter.eos_id())
        )
        boundaries = np.cumsum(
            np.concatenate([[0] * (1 + len(bos)), lengths, np.zeros(len(eos), int)])
        )
        return (
            np.concatenate([bos, ids, eos], dtype="<u4", casting="unsafe"),
            alignment[boundaries],
        )

    def decode(self, ids: np.ndarray) -> str:
        return self._decoder.decode(ids.tolist()) if len(ids) else ""

    def _model(self) -> sentencepiece_model_pb2.ModelProto:
        return sentencepiece_model_pb2.ModelProto.FromString(self._serialised)

    @cached_property
    def _normaliser(self) -> Normaliser:
        model = self._model()
        spec = model.normalizer_spec
        whitespace_as_suffix = model.trainer_spec.treat_whitespace_as_suffix
        return Normaliser(
            character_map=(
                CharacterMap(spec.precompiled_charsmap)
                if spec.precompiled_charsmap
                else None
            ),
            verbatim=[
                entry.piece.encode()
                for entry in model.pieces
                if entry.type == entry.USER_DEFINED
            ],
            collapse_spaces=spec.remove_extra_whitespaces,
            mark_spaces=spec.escape_whitespaces,
            leading_space=spec.add_dummy_prefix and not whitespace_as_suffix,
            trailing_space=spec.add_dummy_prefix and whitespace_as_suffix,
        )

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        """A processor with normalisation disabled, so it only merges characters into pieces."""
        base = self._model()
        model = type(base)(
            pieces=base.pieces,
            trainer_spec=base.trainer_spec,
            normalizer_spec=base.normalizer_spec,
        )
        model.normalizer_spec.precompiled_charsmap = b""
        model.normalizer_spec.add_dummy_prefix = (
            model.normalizer_spec.remove_extra_whitespaces
        ) = False
        return SentencePieceProcessor(model_proto=model.SerializeToString())

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialised)

    @cached_property
    def _piece_widths(self) -> np.ndarray:
        """Normalised byte length per token id. The unknown token gets 0 because its length varies."""
        piece_types = sentencepiece_model_pb2.ModelProto.SentencePiece
        overrides = {piece_types.BYTE: 1, piece_types.UNKNOWN: 0}
        return np.array(
            [
                overrides.get(entry.type, len(entry.piece.encode()))
                for entry in self._model().pieces
            ]
        )
