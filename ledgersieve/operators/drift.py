"""Feature drift since training, measured by the population stability index (PSI) over exact training deciles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgersieve.operators.ordering import running_totals
from ledgersieve.sources.workspace import checkpoint

N_BINS = 10
# A value must exceed a cut point by more than this, so floating-point summation order cannot change its bin.
CUT_TOLERANCE = 0.000001
MIN_BIN_FRACTION = 0.0001


def fit_baseline(features: DataFrame) -> DataFrame:
    """Return the ``feature`` name, nine ``cuts`` and ``training_counts`` for each numeric column of stored features.

    Cut point k is the value at ascending rank ceil(k n / 10). Duplicate cut points are kept; empty input has none.
    """
    feature_names = [
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType)
    ]
    value_counts = (
        _unpivot_features(features, feature_names).groupBy("feature", "value").count()
    )
    running_counts = running_totals(value_counts, ["feature"], "value", ["count"])
    # Number of cut points at or below a given ascending rank.
    cuts_up_to = f"least(({{}}) * {N_BINS} div count_total, {N_BINS - 1})".format
    n_below = "count_total - count_running"
    n_cuts = f"int({cuts_up_to(f'{n_below} + count')} - {cuts_up_to(n_below)})"
    placeholder_rows = features.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(feature_names)), F.lit(None)
    )
    cuts = running_counts.selectExpr(
        "feature", f"explode(array_repeat(value, {n_cuts})) AS cut"
    ).union(placeholder_rows)
    cuts = checkpoint(
        cuts.groupBy("feature").agg(F.expr("sort_array(collect_list(cut)) AS cuts"))
    )
    return _with_bin_counts(
        cuts, _unpivot_features(features, feature_names), "training_counts"
    )


def measure_drift(features: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return ``training_counts``, ``current_counts`` and ``psi`` (null without training rows) per baseline feature."""

    def bin_fractions(counts_col: str) -> str:
        n_rows = f"greatest(aggregate({counts_col}, 0L, (total, n) -> total + n), 1)"
        return (
            f"transform({counts_col}, n -> greatest(n / {n_rows}, {MIN_BIN_FRACTION}D))"
        )

    feature_names = [name for (name,) in baseline.select("feature").collect()]
    psi_terms = f"zip_with({bin_fractions('training_counts')}, {bin_fractions('current_counts')}, (p, q) -> (q - p) * ln(q / p))"
    psi = f"if(size(cuts) > 0, aggregate({psi_terms}, 0D, (total, term) -> total + term), NULL) AS psi"
    bin_counts = _with_bin_counts(
        baseline, _unpivot_features(features, feature_names), "current_counts"
    )
    return bin_counts.selectExpr("feature", "training_counts", "current_counts", psi)


def _unpivot_features(features: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    values = F.posexplode(F.array(*feature_names).cast("array<double>")).alias(
        "position", "value"
    )
    return features.select(values).select(
        F.get(F.lit(feature_names), "position").alias("feature"), "value"
    )


def _with_bin_counts(cuts: DataFrame, values: DataFrame, output_col: str) -> DataFrame:
    """Add the number of values in each bin to ``cuts``, which has one row per feature."""
    bin_index = " + ".join(
        f"int(value - get(cuts, {i}) > {CUT_TOLERANCE:f}D IS TRUE)"
        for i in range(N_BINS - 1)
    )
    broadcast_cuts = F.broadcast(cuts.select("feature", "cuts"))
    binned = values.join(broadcast_cuts, "feature").selectExpr(
        "feature", f"{bin_index} AS bin"
    )
    counts = binned.groupBy("feature").agg(
        F.array(*(F.count_if(F.col("bin") == i) for i in range(N_BINS))).alias(
            output_col
        )
    )
    return cuts.join(counts, "feature", "left").withColumn(
        output_col, F.expr(f"nvl({output_col}, array_repeat(0L, {N_BINS}))")
    )
