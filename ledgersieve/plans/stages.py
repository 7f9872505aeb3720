"""The stages of a screening run. Each writes its output to a warehouse and can be run independently."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgersieve.config import EncoderSettings, LedgerSettings, RiskSettings, Settings
from ledgersieve.functions.scores import clip_scores
from ledgersieve.operators import subgraph
from ledgersieve.operators.accounts import label_accounts
from ledgersieve.operators.classifier import (
    AccountClassifier,
    score_accounts,
    train_classifier,
)
from ledgersieve.operators.encoder.inference import (
    encode_blocked,
    flatten_embeddings,
    gather_embeddings,
)
from ledgersieve.operators.encoder.parameters import (
    Layer,
    fresh_layers,
    layers_to_table,
)
from ledgersieve.operators.encoder.propagation import BlockedGraph, blocked_graph
from ledgersieve.operators.encoder.training import TrainingState, train_epochs
from ledgersieve.operators.ledger import prepare_ledger
from ledgersieve.operators.matrix import (
    FeatureLayout,
    FeatureMatrix,
    attach_embeddings,
    build_feature_matrix,
    build_scoring_matrix,
)
from ledgersieve.operators.profiles import account_features, with_dense_counts
from ledgersieve.operators.sampling import stratified_split
from ledgersieve.operators.skew import HotKeys, bounded_task_settings
from ledgersieve.operators.subgraph import TransferGraph
from ledgersieve.operators.thresholds import select_threshold
from ledgersieve.operators.vocabulary import Vocabulary
from ledgersieve.session import (
    fixed_partitioning,
    high_cardinality_agg_settings,
    shuffle_partitions,
)
from ledgersieve.sources.files import unique_name
from ledgersieve.sources.store import Journal, StoredTable, Warehouse
from ledgersieve.sources.workspace import ScratchSpace, checkpoint, observe_metrics

log = logging.getLogger(__name__)

GUARDED_LEDGER = "guarded_ledger"
ACCOUNT_FEATURES = "account_features"
GRAPH_NODES = "graph_nodes"
GRAPH_EDGES = "graph_edges"
ENCODER_PARAMS = "encoder_params"
ACCOUNT_EMBEDDINGS = "account_embeddings"
SCORES = "scores"

PERIOD_DAYS = 32
LOG_INTERVAL_EPOCHS = 10


def ledger_period() -> Column:
    """Return the partition key expression for the ``guarded_ledger`` table."""
    return F.expr(f"coalesce(string(floor(txn_date / {PERIOD_DAYS})), 'undated')")


def prepare_stage(
    warehouse: Warehouse, transfers: DataFrame, alerts: DataFrame, rules: LedgerSettings
) -> DataFrame:
    """Write the normalised ledger, excluding transfers on or after either account's alert day."""
    table = warehouse.table(GUARDED_LEDGER)
    with bounded_task_settings(transfers):
        ledger = table.replace_partitions(
            prepare_ledger(transfers, alerts, rules), by=ledger_period()
        ).read()
    log.info(
        "guarded ledger: kept %d of %d transfers", ledger.count(), transfers.count()
    )
    return ledger


def feature_stage(
    warehouse: Warehouse, ledger: DataFrame, alerts: DataFrame, rules: RiskSettings
) -> DataFrame:
    """Write one labelled feature row per account, along with the vocabulary for the sparse category counts."""
    spark = warehouse.spark
    table = warehouse.table(ACCOUNT_FEATURES)
    vocabulary_dir = unique_name("vocabulary")
    with (
        ScratchSpace() as scratch,
        bounded_task_settings(ledger),
        fixed_partitioning(spark, shuffle_partitions(spark)),
        high_cardinality_agg_settings(spark),
    ):
        features, vocabulary = account_features(
            ledger,
            rules,
            f"{table.path}/{vocabulary_dir}",
            scratch.cache,
            HotKeys(ledger),
        )
        labelled, metrics = observe_metrics(
            label_accounts(features, alerts),
            n_accounts="count(*)",
            n_alerted="sum(label)",
        )
        table.replace(labelled, vocabulary=vocabulary_dir)
    n_accounts = metrics.get["n_accounts"]
    n_alerted = metrics.get["n_alerted"]
    shape = n_accounts, FeatureLayout.by_name(features, vocabulary).width
    log.info(
        "features: %d accounts x %d features; %d unalerted, %d alerted",
        *shape,
        n_accounts - n_alerted,
        n_alerted,
    )
    return load_features(warehouse)


def load_vocabulary(table: StoredTable) -> Vocabulary:
    """Load the vocabulary that a table was encoded with. Both are committed atomically, so they stay consistent."""
    if not table.exists():
        raise FileNotFoundError(f"no table has been written at {table.path}")
    return Vocabulary.load(table.spark, f"{table.path}/{table.notes['vocabulary']}")


def load_features(warehouse: Warehouse) -> DataFrame:
    """Load the output of :func:`feature_stage` with category counts as a dense, zero-filled array per side."""
    table = warehouse.table(ACCOUNT_FEATURES)
    return with_dense_counts(table.read(), load_vocabulary(table))


def load_feature_matrix(warehouse: Warehouse) -> FeatureMatrix:
    """Load the output of :func:`feature_stage` as sparse vectors."""
    table = warehouse.table(ACCOUNT_FEATURES)
    return build_feature_matrix(table.read(), load_vocabulary(table))


def graph_stage(
    warehouse: Warehouse,
    ledger: DataFrame,
    alerts: DataFrame,
    targets: DataFrame,
    hot_keys: HotKeys | None = None,
) -> TransferGraph:
    """Write the nodes, edges and channel vocabulary of the one-hop subgraph around alerted and target accounts."""
    graph = subgraph.candidate_graph(
        ledger, subgraph.seed_accounts(alerts, targets), hot_keys
    )
    table = warehouse.table(GRAPH_EDGES)
    vocabulary_dir = unique_name("vocabulary")
    channels = subgraph.fit_channel_vocabulary(ledger, f"{table.path}/{vocabulary_dir}")
    with bounded_task_settings(ledger):
        edges = table.replace(
            subgraph.edge_table(graph, channels), vocabulary=vocabulary_dir
        ).read()
        nodes = subgraph.node_degrees(
            TransferGraph(graph.nodes.select("acct", "node_id", "is_candidate"), edges)
        )
        nodes = warehouse.table(GRAPH_NODES).replace(nodes).read()
    log.info("graph: %d nodes, %d edges", nodes.count(), edges.count())
    return load_graph(warehouse)


def load_graph(warehouse: Warehouse) -> TransferGraph:
    """Load the output of :func:`graph_stage`, with each edge's channel expanded into ``channel_onehot``."""
    table = warehouse.table(GRAPH_EDGES)
    edges = subgraph.with_one_hot_channels(table.read(), load_vocabulary(table))
    return TransferGraph(warehouse.table(GRAPH_NODES).read(), edges)


def train_encoder(
    warehouse: Warehouse,
    graph: BlockedGraph,
    initial_layers: Sequence[Layer],
    settings: EncoderSettings,
    journal: Journal,
) -> TrainingState:
    """Train up to ``settings.epochs`` and save the parameters.

    Every epoch is checkpointed to ``journal``. Training resumes from the latest checkpoint if one exists.
    """
    saved_state = journal.latest()
    state = (
        TrainingState.from_json(saved_state)
        if saved_state
        else TrainingState.start(initial_layers)
    )
    for epoch_state in train_epochs(graph, state, settings):
        state = epoch_state
        journal.append(state.to_json())
        if state.epoch % LOG_INTERVAL_EPOCHS == 0:
            log.info(
                "encoder: epoch %d of %d, loss %.6f",
                state.epoch,
                settings.epochs,
                state.losses[-1],
            )
    warehouse.table(ENCODER_PARAMS).replace(
        layers_to_table(warehouse.spark, state.layers), losses=state.losses
    )
    return state


def embedding_stage(
    warehouse: Warehouse,
    graph: TransferGraph,
    accounts: DataFrame,
    settings: EncoderSettings,
    journal: Journal,
) -> DataFrame:
    """Train a newly initialised encoder and write an embedding for each account in ``accounts``.

    Accounts outside the graph get a zero vector, as do all accounts if the graph has no edges.
    """
    embedding_dim = settings.widths[-1]
    with blocked_graph(graph) as blocked:
        state = train_encoder(
            warehouse,
            blocked,
            fresh_layers(settings.widths, settings.seed),
            settings,
            journal,
        )
        if blocked.n_edges:
            embeddings = encode_blocked(blocked, state.layers)
        else:
            embeddings = graph.nodes.withColumn(
                "embedding", F.array_repeat(F.lit(0.0), embedding_dim)
            )
    flattened = flatten_embeddings(
        attach_embeddings(accounts, embeddings, embedding_dim), embedding_dim
    )
    table = warehouse.table(ACCOUNT_EMBEDDINGS).replace(
        flattened, width=embedding_dim, losses=state.losses
    )
    return gather_embeddings(table.read(), embedding_dim)


def fit_with_holdout(
    matrix: FeatureMatrix, settings: Settings
) -> tuple[AccountClassifier, FeatureMatrix]:
    """Fit the classifier on the training split. The returned matrix is materialised and has ``is_validation``."""
    matrix = matrix.stored()
    split = stratified_split(matrix.rows, settings.split)
    classifier = train_classifier(
        replace(matrix, rows=split.filter("NOT is_validation")), settings.booster
    )
    return classifier, replace(matrix, rows=split)


@dataclass(frozen=True)
class Decisions:
    """``scores`` has a row per validation account and target row; ``choice`` is the selected threshold."""

    classifier: AccountClassifier
    matrix: FeatureMatrix
    scores: DataFrame
    choice: Row

    @property
    def targets(self) -> DataFrame:
        return self.scores.filter("cohort = 'target'").drop("cohort")


def decide(matrix: FeatureMatrix, targets: DataFrame, settings: Settings) -> Decisions:
    """Fit the classifier, score validation accounts and targets, and flag accounts within the alert budget."""
    classifier, matrix = fit_with_holdout(matrix, settings)
    validation_scores = score_accounts(classifier, matrix.rows.filter("is_validation"))
    target_scores = score_accounts(
        classifier, build_scoring_matrix(targets.select("acct"), matrix).rows
    )
    cohorts = validation_scores.selectExpr(
        "'validation' AS cohort", "acct", "score", "label"
    ).union(
        target_scores.select(F.lit("target"), "acct", clip_scores("score"), F.lit(None))
    )
    scored = checkpoint(cohorts.withColumn("run_id", F.lit(0)))
    choice = select_threshold(scored, settings.threshold).drop("run_id").first()
    if choice is None:
        raise ValueError(
            "there are neither validation accounts nor targets to choose a threshold for"
        )
    log.info(
        "threshold %.4f flags %d targets (fallback: %s)",
        choice.threshold,
        choice.alert_cnt,
        choice.used_fallback,
    )
    scores = scored.drop("run_id", "label").withColumns(
        {
            "threshold": F.lit(choice.threshold),
            "used_fallback": F.lit(choice.used_fallback),
            "label": (F.col("score") >= choice.threshold).cast("int"),
        }
    )
    return Decisions(classifier, matrix, scores, choice)


def decision_stage(
    warehouse: Warehouse, matrix: FeatureMatrix, targets: DataFrame, settings: Settings
) -> DataFrame:
    """Run :func:`decide` and save the classifier and all scores without publishing them."""
    decisions = decide(matrix, targets, settings)
    model_path = decisions.classifier.save(
        warehouse.spark, warehouse.new_path("classifier")
    )
    return (
        warehouse.table(SCORES)
        .replace(decisions.scores, classifier=model_path, **decisions.choice.asDict())
        .read()
    )


def load_decisions(warehouse: Warehouse) -> DataFrame:
    """Load each target row's score, threshold and label, as written by :func:`decision_stage`."""
    return warehouse.table(SCORES).read().filter("cohort = 'target'").drop("cohort")
