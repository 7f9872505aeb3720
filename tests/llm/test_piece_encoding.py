"""Test encoding, offset alignment and decoding against the sentencepiece library."""

import hashlib
import itertools
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from ledgersieve.llm.expressions import unpack_ids
from ledgersieve.llm.piece_encoding import SentencePieceCodec, decode_ids, encode_texts
from ledgersieve.llm.queries import SENTENCEPIECE_MODEL_FILE, piece_encodings
from ledgersieve.llm.vocabularies import read_vocabulary
from tests.llm.texts import EDGE_CASE_TEXTS, load_source_texts, documents
from tests.support import assert_same_rows, data_dir

FRAGMENTS = [
    *"aeA  \t\n\x00\x01▁é\u0301\u0323ﬁ①㍿ｶﾞ\u3000\u200b\ufeff¨😀𠀀\u1100\u1161\u11a8",
    "the ",
    "<s>",
    "ﬁx",
]


def make_vocabulary_variant(
    rule_name, collapse_whitespace, byte_fallback, whitespace_as_suffix
):
    """Serialize the provided model with new normalization settings, adding a user-defined symbol if a rule is set."""
    model = ModelProto.FromString(read_vocabulary(SENTENCEPIECE_MODEL_FILE))
    if rule_name:
        spec = NormalizerSpec.FromString(
            SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
        )
        model.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
        model.pieces.add(piece="ﬁx", type=ModelProto.SentencePiece.USER_DEFINED)
    if not byte_fallback:
        del model.pieces[3:259]
    model.normalizer_spec.remove_extra_whitespaces = collapse_whitespace
    model.trainer_spec.byte_fallback, model.trainer_spec.treat_whitespace_as_suffix = (
        byte_fallback,
        whitespace_as_suffix,
    )
    return model.SerializeToString()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(SENTENCEPIECE_MODEL_FILE))


@pytest.mark.parametrize(
    "options",
    [
        ("", False, True, False),
        ("nmt_nfkc_cf", True, False, False),
        ("nfkc", False, True, False),
        ("nmt_nfkc", True, True, True),
    ],
)
def test_ids_and_offsets_match_sentencepiece_across_normalization_settings(options):
    model = make_vocabulary_variant(*options)
    codec = SentencePieceCodec(model)
    processor = SentencePieceProcessor(model_proto=model)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=12)
    )
    def check_matches_library(text):
        (ids, offsets), expected = codec.encode(
            text.encode()
        ), processor.encode_as_offset_mapping(text.encode())
        assert ids.tolist() == [1, *expected["ids"], 2]
        assert list(itertools.pairwise(offsets.tolist()))[1:-1] == expected["offsets"]
        assert codec.decode(ids) == processor.decode(ids.tolist())

    check_matches_library()


def test_edge_case_rows_round_trip_through_encoding(spark, library):
    decoded_df = decode_ids(
        encode_texts(
            documents(spark, EDGE_CASE_TEXTS, ["ids", "_encoded"]),
            SENTENCEPIECE_MODEL_FILE,
        ),
        SENTENCEPIECE_MODEL_FILE,
    )
    rows = decoded_df.select(
        "doc_id", unpack_ids(decoded_df.ids).alias("ids"), "decoded", "offsets"
    ).collect()
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_TEXTS]
    expected = [
        (
            doc_id,
            [1, *library.encode(text), 2],
            text.replace("▁", " "),
            len(text.encode()),
        )
        for doc_id, text in texts
    ]
    assert_same_rows([(*row[:3], row.offsets[len(row.ids)]) for row in rows], expected)
    assert encode_texts(documents(spark, []), SENTENCEPIECE_MODEL_FILE).collect() == []


def test_handles_invalid_utf8_and_null_ids(spark):
    invalid_utf8_df = encode_texts(
        spark.sql("SELECT string(X'61FF62') AS text"),
        SENTENCEPIECE_MODEL_FILE,
        with_decoded=True,
    )
    assert invalid_utf8_df.first().decoded == "a\ufffdb"
    assert (
        decode_ids(spark.sql("SELECT binary(NULL) AS ids"), SENTENCEPIECE_MODEL_FILE)
        .first()
        .decoded
        == ""
    )


def test_encoding_query_digests_match_sentencepiece(spark, library):
    def compute_expected_values(text):
        ids = library.encode(text, add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        return (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            len(text.encode()),
        )

    expected = [
        (doc_id, *compute_expected_values(text)) for doc_id, text in load_source_texts()
    ]
    assert_same_rows(piece_encodings(spark, data_dir("sf0.001")), expected)
