"""Test the pipeline end to end with a known case for each stage. The toxic word and the credential are fake."""

import pytest

import corpus_pipeline
from tests.llm.test_packing import reference_pieces, sequence_token_counts
from tests.llm.texts import EDGE_CASE_TEXTS, documents, edit_words, generate_text
from tests.support import assert_same_rows, make_df, collect_rows

FOOTER = generate_text(1000, 60)
ARTICLE = generate_text(1001, 200)
CLEAN_DOCS = [(n, generate_text(n, 40)) for n in range(60)]
TOXIC_DOCS = [(100 + n, f"{generate_text(100 + n, 40)} grumblewort") for n in range(30)]
SPECIAL_CASE_DOCS = [
    (200, f"{generate_text(200, 20)}\n{FOOTER}"),
    (201, f"{edit_words(FOOTER, 9)}\n{generate_text(201, 20)}"),
    (202, generate_text(7, 40)),
    (203, ARTICLE),
    (204, edit_words(ARTICLE, 50).replace(" the ", "\nthe ")),
    (205, f"{generate_text(205, 20)} password = not-a-real-one"),
    (206, "\n".join(generate_text(seed, 15) for seed in range(300, 308))),
    (207, "\n".join(generate_text(seed, 15) for seed in range(301, 309))),
    (208, "\n".join([generate_text(208, 15)] * 6)),
]


def write_corpus(spark, directory, texts, labels):
    documents(
        spark, texts, ["score", "n_removed", "redacted", "extra_0"]
    ).write.parquet(f"{directory}/documents.parquet")
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


@pytest.fixture
def inputs(monkeypatch):
    """Capture the input schema and rows of each pipeline stage, keyed by stage name."""
    captured = {}

    def spy_on_stage(name, stage):
        def run_stage(spark, docs_df, directory):
            captured[name] = docs_df.dtypes, collect_rows(docs_df)
            return stage(spark, docs_df, directory)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return captured


def test_each_stage_removes_only_targeted_content(spark, tmp_path, inputs):
    labels = [
        *((doc_id, 0) for doc_id, _ in CLEAN_DOCS[:50]),
        *((doc_id, 1) for doc_id, _ in TOXIC_DOCS[:22]),
    ]
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(
            spark,
            tmp_path,
            [*CLEAN_DOCS, *TOXIC_DOCS, *SPECIAL_CASE_DOCS, *EDGE_CASE_TEXTS],
            labels,
        ),
    )

    schemas, stage_rows = zip(*inputs.values())
    assert all(dtypes == schemas[0] for dtypes in schemas)
    raw, non_toxic, paragraph_deduped, doc_deduped, redacted = (
        {row[:2] for row in rows} for rows in stage_rows
    )
    assert non_toxic == raw - {*TOXIC_DOCS}
    assert paragraph_deduped == non_toxic - {
        *SPECIAL_CASE_DOCS[1:3],
        *SPECIAL_CASE_DOCS[7:],
    } | {(201, generate_text(201, 20)), (208, generate_text(208, 15))}
    assert doc_deduped == paragraph_deduped - {SPECIAL_CASE_DOCS[4], (904, "ONE")}
    assert redacted == doc_deduped - {SPECIAL_CASE_DOCS[5]} | {
        (205, f"{generate_text(205, 20)} password = <SECRET>")
    }
    assert len(stage_rows[-1]) == len(redacted)
    assert all(
        (row[4] or 0) == len(row[1] or "") and set(row[5:]) == {"junk"}
        for row in stage_rows[-1]
    )

    expected = [(*piece, ids.hex()) for *piece, ids in reference_pieces(redacted, 4096)]
    assert_same_rows(
        packed_df.selectExpr("doc_id", "piece", "start", "length", "lower(hex(ids))"),
        expected,
    )
    assert sum(sequence_token_counts(packed_df, 4096)) == sum(
        piece[3] for piece in expected
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
