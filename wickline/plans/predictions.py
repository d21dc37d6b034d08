"""Batch inference jobs that score bars and stored matrices with saved networks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline.functions.fence import pushdown_barrier
from wickline.functions.indicators import forward_direction
from wickline.functions.numeric import finite_or_null
from wickline.models.affine import load_networks
from wickline.models.scoring import saved_prediction_series, score_with_all_networks
from wickline.operators.bars import get_priced_bars, get_traded_bars
from wickline.operators.lookup import join_lookup
from wickline.operators.ranking import get_latest_per_key
from wickline.operators.series import select_series
from wickline.operators.signals import compare_rule_to_model
from wickline.sources.tables import write_table
from wickline.workspace import materialize


def predict_bars(
    archive: DataFrame, experiment: str, specs: DataFrame, units: DataFrame, output: str
) -> DataFrame:
    """Score every traded bar that has no missing features with an experiment's saved network.

    Writes all predictions to ``output/predictions`` and the latest per symbol to ``output/latest``.
    Returns all predictions, with ``is_latest`` flagging the latest per symbol.
    """
    columns = {
        "close": "close",
        "prediction": saved_prediction_series(experiment, specs, units),
    }
    scored = select_series(get_traded_bars(archive), columns)
    scored = scored.selectExpr(
        "* EXCEPT (prediction)", pushdown_barrier({"prediction": "prediction"})
    )
    predictions = write_table(
        scored.filter("prediction IS NOT NULL"), f"{output}/predictions"
    )
    latest_predictions = write_table(
        get_latest_per_key(predictions, ["symbol"], ["date_time"]), f"{output}/latest"
    )
    with_latest_time = join_lookup(
        predictions,
        latest_predictions.selectExpr("symbol", "date_time AS newest"),
        ["symbol"],
    )
    return with_latest_time.selectExpr(
        "* EXCEPT (newest)", "date_time = newest AS is_latest"
    )


def score_matrix(
    matrix: DataFrame, units: DataFrame, num_features: int, output: str
) -> DataFrame:
    """Score every row of a stored matrix with every saved network of its width, into ``output/predictions``."""
    scored = score_with_all_networks(matrix, load_networks(units), num_features)
    predictions = scored.selectExpr(
        "experiment",
        "row_id",
        "split",
        f"{finite_or_null('label')} AS label",
        "prediction",
    )
    return write_table(predictions, f"{output}/predictions")


def compare_network_to_rule(
    archive: DataFrame, experiment: str, specs: DataFrame, units: DataFrame
) -> DataFrame:
    """Compare the directional accuracy of a saved network and the crossover rule on bars with a crossover signal."""
    bars = materialize(get_priced_bars(archive))
    columns = {
        "prediction": saved_prediction_series(experiment, specs, units),
        "outcome": forward_direction(1),
    }
    return compare_rule_to_model(bars, select_series(get_traded_bars(bars), columns))
