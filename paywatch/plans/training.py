"""Training the anomaly model and scoring every positive payment with it.

The steps: model features of every positive payment, numbered densely in
``tx_id`` order; every tenth numbered row for training; a scaler fitted on
those rows; 100 isolation trees on the scaled training rows; every
numbered row scored (training rows included); the threshold from the
training rows' scores; and the anomalies, normalised to 0..1, written as
the anomaly scores table.  The model is saved as tables.

Lineage is cut twice by writing Parquet to the shared work folder: after
numbering (the numbers must not change if work is redone) and after
scoring (the forest is evaluated once per row).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch import schemas as S
from paywatch.operators import anomalies as A
from paywatch.operators import features as Fe
from paywatch.operators.forest import fit_forest, raw_scores
from paywatch.sources.model_store import ForestModel, save_meta, save_nodes
from paywatch.session import materialize
from paywatch.sources.tables import replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelSettings:
    """Forest and threshold settings; the defaults are the documented ones."""

    trees: int = 100
    max_samples: float | int = 0.8
    contamination: float = 0.005
    seed: int = 42
    every: int = 10
    # Most rows any task holds while growing trees; larger training sets grow
    # their top levels as distributed aggregations.
    max_group_rows: int = 1_000_000
    # Most forest nodes that a task holds while scoring.
    max_broadcast_nodes: int = 2_000_000


@dataclass
class TrainingRun:
    model: ForestModel
    scored: DataFrame
    ml_scores: DataFrame
    report: dict


def prepared_features(tx: DataFrame) -> DataFrame:
    """Numbered model features of every positive payment (checkpointed by the numbering)."""
    return Fe.numbered_features(Fe.model_features(tx))


def fit_model(numbered: DataFrame, model_path: str, settings: ModelSettings = ModelSettings()) -> tuple[ForestModel, DataFrame]:
    """Fit scaler and forest on the training rows; returns the model (threshold unset) and the scaled rows."""
    train = Fe.training_sample(numbered, settings.every)
    scaler = Fe.fit_scaler(train)
    scaled = Fe.apply_scaler(numbered, scaler)
    train_scaled = Fe.training_sample(scaled, settings.every)
    n_train = scaler.rows
    nodes, psi = fit_forest(
        train_scaled.select("tx_id", *S.FEATURES),
        S.FEATURES,
        settings.trees,
        settings.max_samples,
        settings.seed,
        n_rows=n_train,
        max_group_rows=settings.max_group_rows,
    )
    model = ForestModel(scaler, nodes, settings.trees, psi, settings.seed, settings.contamination, float("nan"))
    return save_nodes(model, model_path), scaled


def train_and_score(
    tx: DataFrame, model_path: str, scores_path: str, settings: ModelSettings = ModelSettings()
) -> TrainingRun:
    """Train on a systematic sample, score every positive payment, save the model, replace ml_scores."""
    numbered = prepared_features(tx)
    model, scaled = fit_model(numbered, model_path, settings)
    scored = raw_scores(
        scaled,
        model.nodes,
        model.psi,
        S.FEATURES,
        max_broadcast_nodes=settings.max_broadcast_nodes,
        keep=["tx_id", "row_id", "step", "nameOrig"],
    )
    scored = materialize(scored, "scored")
    model.score_offset = A.training_offset(scored, settings.contamination, settings.every)
    save_meta(model, model_path)
    flagged = A.flag_anomalies(scored, model.score_offset)
    ml_scores = replace_table(A.normalize_scores(flagged), scores_path)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("rows_scored"), F.sum((F.col("is_anomaly") == -1).cast("int")).alias("anomalies")
    ).first()
    report = {"rows_scored": counts["rows_scored"], "anomalies": counts["anomalies"] or 0, "psi": model.psi}
    log.info("model trained: %s", report)
    return TrainingRun(model, flagged, ml_scores, report)
