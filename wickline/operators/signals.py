"""Evaluate the MACD crossover rule, the baseline for all models."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.indicators import crossover_signal, forward_direction
from wickline.operators.series import select_series


class Spans(NamedTuple):
    """Spans of the fast, slow and signal exponential moving averages."""

    fast_span: int = 12
    slow_span: int = 26
    signal_span: int = 9


DEFAULT_SPANS = Spans()
DEFAULT_HORIZONS = (1, 10, 60)


def compute_crossover_metrics(
    bars: DataFrame,
    span_grid: Sequence[Spans] = (DEFAULT_SPANS,),
    horizons: Sequence[int] = DEFAULT_HORIZONS,
) -> DataFrame:
    """Compute the rule's signal frequency and accuracy per symbol, span combination and horizon.

    Bars without a close ``horizon`` bars later are excluded. ``prediction_accuracy`` also counts
    a zero signal followed by a flat price as a hit, so it overstates accuracy and can exceed 1;
    ``strict_accuracy`` counts non-zero signals only. All spans and horizons are evaluated in one pass.
    """
    span_grid, horizons = list(
        dict.fromkeys(Spans(*spans) for spans in span_grid)
    ), list(dict.fromkeys(horizons))
    if not span_grid or not horizons:
        raise ValueError("at least one setting and one horizon are needed")
    signals = {
        f"signal_{i}": crossover_signal(*spans) for i, spans in enumerate(span_grid)
    }
    outcomes = {
        f"outcome_{horizon}": forward_direction(horizon) for horizon in horizons
    }

    agg_exprs = []
    for (signal, spans), (outcome, horizon) in product(
        zip(signals, span_grid), zip(outcomes, horizons)
    ):
        param_fields = ", ".join(
            f"{value} AS {name}"
            for name, value in {**spans._asdict(), "horizon": horizon}.items()
        )
        agg_exprs.append(
            f"struct({param_fields}, count({outcome}) AS n_rows, "
            f"count_if({signal} != 0 AND {outcome} IS NOT NULL) AS n_signals, "
            f"count_if({signal} = {outcome}) AS n_hits, count_if({signal} * {outcome} = 1) AS n_strict_hits)"
        )
    return (
        select_series(bars, signals | outcomes)
        .groupBy("symbol")
        .agg(F.expr(f"array({', '.join(agg_exprs)}) AS tallies"))
        .selectExpr("symbol", "inline(tallies)")
        .filter("n_rows > 0")
        .selectExpr(
            "* EXCEPT (n_hits, n_strict_hits)",
            "n_signals / n_rows AS prediction_frequency",
            "try_divide(n_hits, n_signals) AS prediction_accuracy",
            "try_divide(n_strict_hits, n_signals) AS strict_accuracy",
        )
    )


def sweep_spans(
    bars: DataFrame,
    fast: Sequence[int],
    slow: Sequence[int],
    signal: Sequence[int],
    horizon: int = 1,
) -> DataFrame:
    """Run a grid search over MACD spans. ``is_best`` marks each symbol's highest strict accuracy.

    Ties are broken in favour of the shortest spans.
    """
    metrics_df = compute_crossover_metrics(
        bars, [Spans(*spans) for spans in product(fast, slow, signal)], [horizon]
    )
    window_spec = f"PARTITION BY symbol ORDER BY strict_accuracy DESC NULLS LAST, {', '.join(Spans._fields)}"
    is_best = f"strict_accuracy IS NOT NULL AND row_number() OVER ({window_spec}) = 1"
    return metrics_df.selectExpr("* EXCEPT (horizon)", f"{is_best} AS is_best")


def compare_rule_to_model(
    bars: DataFrame, predictions_df: DataFrame, spans: Spans = DEFAULT_SPANS
) -> DataFrame:
    """Compare the accuracy of the rule and a model on the bars where the rule emits a signal.

    ``predictions_df`` holds the model's ``prediction`` and the sign of the next price change as ``outcome``.
    """
    signals_df = select_series(bars, {"signal": crossover_signal(*spans)}).filter(
        "signal != 0"
    )
    joined_df = signals_df.join(
        predictions_df.dropna(subset=["prediction", "outcome"]), ["symbol", "date_time"]
    )
    hits_df = joined_df.groupBy("symbol").agg(
        F.expr("count(*) AS n_bars"),
        F.expr("count_if(signal = outcome) AS rule_hits"),
        F.expr("count_if(signum(prediction) = outcome) AS model_hits"),
        F.expr(
            "count_if(signal = outcome AND signum(prediction) = outcome) AS both_hits"
        ),
    )
    return hits_df.selectExpr(
        "*",
        "rule_hits / n_bars AS rule_accuracy",
        "model_hits / n_bars AS model_accuracy",
    )
