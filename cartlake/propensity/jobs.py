"""Training and batch scoring jobs for the random forest propensity model."""

from typing import Any

from pyspark.sql import DataFrame

from cartlake.propensity.dataset import get_train_split
from cartlake.propensity.models import (
    fit_propensity,
    load_model,
    model_card,
    save_model,
    score,
    with_prediction,
)
from cartlake.session import run_concurrently
from cartlake.tables import Lake, Table

SCORES_TABLE = "gold.propensity_scores"
NEW_SCORES_TABLE = "gold.scored_events"


def train_and_score(lake: Lake, labelled_df: DataFrame, **metadata: Any) -> Table:
    """Fit the model on the training split, save it with ``metadata``, score all rows and return the scores table."""
    model = fit_propensity(get_train_split(labelled_df))
    scores = lake.table(SCORES_TABLE)
    scored = with_prediction(score(model, labelled_df))
    version, staged = run_concurrently(
        lake.spark,
        lambda: save_model(lake, model, **metadata),
        lambda: scores.stage(scored),
    )
    scores.replace(staged, model_version=version)
    return scores


def score_new_rows(
    lake: Lake, df: DataFrame, model_version: int | None = None
) -> Table:
    """Score rows with a saved model (the latest version by default) and write the result, without retraining.

    Raises ``SchemaMismatchError`` if attribute columns are missing or have changed type.
    """
    version = model_card(lake, version=model_version)["version"]
    scores = lake.table(NEW_SCORES_TABLE)
    scores.replace(score(load_model(lake, version=version), df), model_version=version)
    return scores
