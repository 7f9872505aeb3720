"""Tests for lookup tables that are too large to broadcast but match few rows, using a synthetic ledger."""

import random

import pytest
from ledgersieve.operators import matrix
from ledgersieve.operators.skew import LookupTable
from ledgersieve.queries import features, features_sql
from ledgersieve.session import session_settings
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_rows,
    make_transfer,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(4)
    accounts = [*[None] * 9, *(f"a{i}" for i in range(1000))]
    transfers = [
        make_transfer(*rng.choices(accounts, k=2), float(i), i % 120 or None)
        for i in range(990)
    ]
    alerts = [(None, 3), ("a1", 2), *((f"a{i}", 3 * i or None) for i in range(40))]
    targets = [(account,) for account in (None, "a1", "a500", "a500", "absent")]
    tables = {
        "transfers": transfers + transfers[:10],
        "alerts": alerts,
        "targets": targets,
    }
    return write_tables(tmp_path_factory.mktemp("selective"), **tables)


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Lower the broadcast threshold and capture the input DataFrame of each lookup that uses a shuffle join."""
    original_join = LookupTable._joined
    shuffled_inputs = []

    def spy_join(lookup, df, *args):
        shuffled_inputs.extend([] if lookup.is_small else [df])
        return original_join(lookup, df, *args)

    monkeypatch.setattr(LookupTable, "_joined", spy_join)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "400"}):
        yield shuffled_inputs


def test_leakage_guard_shuffles_only_transfers_that_may_match_an_alert(
    spark, folder, shuffled
):
    assert_matches_sql(
        features.feature_occupancy(spark, folder),
        features_sql.FEATURE_OCCUPANCY,
        folder,
    )
    assert 0 < shuffled[0].count() < 120


@pytest.mark.parametrize(
    ("how", "kind"), [("left", "bigint"), ("left", "int"), ("left_semi", "bigint")]
)
def test_selective_lookup_matches_plain_join(spark, shuffled, how, kind):
    df = spark.range(600).selectExpr(f"{kind}(nullif(id % 500, 7)) AS acct", "id")
    lookup_df = spark.range(0, 500, 9).selectExpr("id AS acct", "-id AS value")
    assert_same_rows(
        LookupTable(lookup_df, selective=True).attach(df, how=how),
        collect_rows(df.join(lookup_df, "acct", how)),
    )
    assert (shuffled[0].count() < 100) == (kind == "bigint")


def test_attach_embeddings_avoids_shuffling_the_full_embedding_table(spark, shuffled):
    vectors = [
        (None, [0.5]),
        ("a-1", None),
        *((f"a{i}", [i + 1.0]) for i in range(400)),
    ]
    embeddings_df = make_df(spark, vectors, "acct string, embedding array<double>")
    accounts = [
        None,
        None,
        "outside",
        "outside",
        "a-1",
        "a50",
        *(f"a{i}" for i in range(30, 400)),
    ]
    valid_embeddings = dict(vectors[2:])
    result_df = matrix.attach_embeddings(
        make_df(spark, [(account,) for account in accounts], "targets"),
        embeddings_df,
        1,
    )
    assert_same_rows(
        result_df,
        [
            (account, account in valid_embeddings, valid_embeddings.get(account, [0.0]))
            for account in accounts
        ],
    )
    assert len(shuffled) == 1 and shuffled[0].count() < 60


def test_scoring_matrix_shuffles_only_vectors_that_may_match_a_target(spark, shuffled):
    vectors_df = spark.range(900).selectExpr(
        "string(id) AS acct", "array(id + 1D) AS features"
    )
    matched_rows = [(str(i), True, [i + 1.0]) for i in (7, *range(40))]
    expected = [(None, False, [0.0]), ("absent", False, [0.0]), *matched_rows]
    targets_df = make_df(spark, [row[:1] for row in expected], "targets")
    assert_same_rows(
        matrix.build_scoring_matrix(
            targets_df, matrix.FeatureMatrix.from_dense(vectors_df, ["x"])
        ).dense(),
        expected,
    )
    assert "features" in shuffled[0].columns and shuffled[0].count() < 80
