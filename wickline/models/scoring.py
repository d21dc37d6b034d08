"""Load saved models and use them to score stored rows, requests and raw bars."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.numeric import is_finite_vector
from wickline.functions.series import Series, formula
from wickline.models.affine import AffineModel, load_networks
from wickline.models.base import METADATA_FILE, Model
from wickline.models.trees import TreeModel
from wickline.operators.features import DEFAULT_CATALOG, FeatureCatalog
from wickline.sources.files import SharedPath


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a saved model, reading its type from the metadata in ``folder``."""
    metadata_json = SharedPath(spark, f"{folder}/{METADATA_FILE}").read_text()
    if metadata_json is None:
        raise FileNotFoundError(f"no finished model in {folder}")
    kind = json.loads(metadata_json)["kind"]
    return (
        TreeModel.load(spark, folder)
        if kind == TreeModel.kind
        else AffineModel.load(spark, folder, kind)
    )


def score_with_all_networks(
    df: DataFrame, networks: Mapping[str, AffineModel], width: int
) -> DataFrame:
    """Return each row once per network of the given width, adding ``experiment`` and ``prediction``.

    The prediction is null unless the row has exactly ``width`` finite inputs.
    """
    predictions = [
        F.struct(F.lit(name), F.expr(f"IF(_fits, {network.prediction()}, NULL)"))
        for name, network in networks.items()
        if network.width == width
    ]
    prediction_array = F.array(*predictions).cast(
        "ARRAY<STRUCT<experiment: STRING, prediction: DOUBLE>>"
    )
    flagged = df.selectExpr("*", f"{is_finite_vector('inputs', width)} AS _fits")
    return flagged.select("*", F.inline(prediction_array)).drop("_fits")


def score_requests(
    requests: DataFrame, networks: Mapping[str, AffineModel]
) -> DataFrame:
    """Score each request with the network named in its ``experiment`` column.

    ``status`` is ``unknown_model``, ``bad_inputs`` or ``ok``; ``prediction`` is null unless it is ``ok``.
    """
    predictions = [
        F.when(
            (F.col("experiment") == name)
            & F.expr(is_finite_vector("inputs", net.width)),
            F.expr(net.prediction()),
        )
        for name, net in networks.items()
    ]
    scored = requests.withColumns(
        {
            "_known": F.col("experiment").isin(list(networks)),
            "prediction": F.coalesce(*predictions, F.expr("double(NULL)")),
        }
    )
    status = "CASE WHEN prediction IS NOT NULL THEN 'ok' WHEN _known THEN 'bad_inputs' ELSE 'unknown_model' END"
    return scored.selectExpr(
        "* EXCEPT (inputs, _known, prediction)", f"{status} AS status", "prediction"
    )


def prediction_series(
    model: AffineModel,
    features: Sequence[str],
    catalog: FeatureCatalog = DEFAULT_CATALOG,
) -> Series:
    """Return a series that applies the model to each bar's features; null where any feature is null."""
    definitions = catalog.resolve(features)
    return formula(
        model.prediction(["{}"] * len(features)),
        *(definitions[name] for name in features),
    )


def saved_prediction_series(
    experiment: str, specs: DataFrame, units: DataFrame
) -> Series:
    """Return a series that applies an experiment's saved network to the features in its specification."""
    matches_experiment = F.col("experiment") == experiment
    spec = specs.filter(matches_experiment).first()
    networks = load_networks(units.filter(matches_experiment))
    if spec is None or not networks:
        raise ValueError(
            f"experiment {experiment!r} lacks a specification or a saved network"
        )
    return prediction_series(networks[experiment], spec.features)
