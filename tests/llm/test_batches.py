"""Tests for size-bounded Arrow slices and the session's Arrow batch size setting."""

import pyarrow as pa
import pytest

from ledgersieve.llm.batches import (
    BATCH_BYTES,
    BATCH_SETTING,
    MAX_SLICE_BYTES,
    map_slices,
    iter_slices,
    configure_arrow_batch_size,
)
from ledgersieve.session import session_settings
from tests.llm.texts import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows


@pytest.fixture
def unset_session(spark):
    with session_settings(spark, {BATCH_SETTING: BATCH_BYTES}):
        spark.conf.unset(BATCH_SETTING)
        yield spark


def test_slices_preserve_texts_and_exceed_size_limit_by_at_most_one_text():
    texts = [
        None,
        "",
        *["x" * (MAX_SLICE_BYTES // 3)] * 10,
        "y" * 3 * MAX_SLICE_BYTES,
        None,
        "z",
    ]
    slices = [text_slice.to_pylist() for text_slice in iter_slices(pa.array(texts))]
    assert [text for text_slice in slices for text in text_slice] == texts
    assert all(
        text_slice and sum(len(text or "") for text in text_slice[1:]) < MAX_SLICE_BYTES
        for text_slice in slices
    )
    assert list(iter_slices(pa.array([], pa.string()))) == []


def test_map_slices_does_not_modify_session_config(unset_session):
    docs = documents(unset_session, EDGE_CASE_TEXTS)
    assert_same_rows(
        docs.select("doc_id", map_slices(lambda texts: texts, docs.text, "string")),
        EDGE_CASE_TEXTS,
    )
    assert unset_session.conf.get(BATCH_SETTING, None) is None


def test_configure_arrow_batch_size_sets_default_and_respects_override(unset_session):
    configure_arrow_batch_size(unset_session)
    assert unset_session.conf.get(BATCH_SETTING) == BATCH_BYTES
    unset_session.conf.set(BATCH_SETTING, "16m")
    configure_arrow_batch_size(unset_session)
    assert unset_session.conf.get(BATCH_SETTING) == "16m"
