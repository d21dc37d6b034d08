"""Compare every query expressible in SQL with its reference SQL, on sample and edge-case tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_tables_equal, run_sql
from wickline.queries import (
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    models,
    models_sql,
    series,
    series_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    ingest.decode_kline_payloads: ingest_sql.DECODED_KLINES,
    ingest.audit_kline_pages: ingest_sql.PAGE_AUDIT,
    ingest.ingest_klines_to_daily_files: ingest_sql.DAILY_FILES,
    ingest.ingest_recent_local_days: ingest_sql.RECENT_NEW_YORK_LINES,
    ingest.load_daily_bar_files: ingest_sql.FILE_BARS,
    ingest.bar_file_manifest: ingest_sql.FILE_MANIFEST,
    ingest.upsert_downloaded_bars: ingest_sql.MERGED_BARS,
    ingest.replace_downloaded_days: ingest_sql.REPLACED_DAYS,
    ingest.validate_bars: ingest_sql.BAR_QUALITY,
    ingest.traded_bar_series: ingest_sql.TRADED_BARS,
    ingest.select_date_range: ingest_sql.LAST_180_DAYS,
    ingest.resample_ticks_to_bars: ingest_sql.BARS_FROM_TICKS,
    ingest.roll_up_bars: ingest_sql.ROLLED_UP_BARS,
    ingest.union_bar_sources: ingest_sql.STACKED_BARS,
    exploration.explore_bar_history: exploration_sql.HISTORY_SUMMARY,
    exploration.daily_extent: exploration_sql.DAILY_EXTENT,
    exploration.missing_minute_gaps: exploration_sql.MISSING_MINUTES,
    exploration.return_histogram: exploration_sql.RETURN_HISTOGRAM,
    exploration.candle_view: exploration_sql.CANDLES,
    exploration.head_and_tail_bars: exploration_sql.HEAD_AND_TAIL,
    exploration.hourly_session_profile: exploration_sql.HOURLY_PROFILE,
    exploration.volume_decile_returns: exploration_sql.VOLUME_DECILES,
    exploration.peer_return_feature: exploration_sql.PEER_RETURNS,
    series.shifts_and_changes: series_sql.SHIFTS_AND_CHANGES,
    series.rolling_statistics: series_sql.ROLLING_VOLUME_STATISTICS,
    series.running_volume: series_sql.RUNNING_VOLUME,
    series.adjusted_exponential_means: series_sql.EXPONENTIAL_MEANS,
    series.seeded_recursive_mean: series_sql.SMOOTHED_VOLUME,
    series.macd_lines: series_sql.MACD_LINES,
    series.directional_movement: series_sql.DIRECTIONAL_MOVEMENT,
    series.forward_returns: series_sql.FORWARD_RETURNS,
    series.crossover_signals: series_sql.CROSSOVER_SIGNALS,
    series.macd_crossover_benchmark: series_sql.CROSSOVER_BENCHMARK,
    series.crossover_span_sweep: series_sql.SPAN_SWEEP,
    features.bar_shape_features: features_sql.BAR_SHAPES,
    features.price_change_features: features_sql.PRICE_CHANGES,
    features.volume_change_features: features_sql.VOLUME_CHANGES,
    features.draw_features: features_sql.DRAWDOWNS_AND_DRAWUPS,
    features.standard_score_features: features_sql.STANDARD_SCORES,
    features.volatility_features: features_sql.VOLATILITIES,
    features.stochastic_oscillators: features_sql.STOCHASTIC_OSCILLATORS,
    features.relative_strength_index: features_sql.RELATIVE_STRENGTH,
    features.on_balance_volume: features_sql.ON_BALANCE_VOLUME,
    features.average_directional_index: features_sql.AVERAGE_DIRECTIONAL_INDEX,
    features.requested_features: features_sql.REQUESTED_FEATURES,
    features.custom_feature: features_sql.CUSTOM_FEATURES,
    features.build_feature_table: features_sql.FEATURE_TABLE,
    features.refresh_features_incrementally: features_sql.REFRESHED_FEATURE_TABLE,
    features.feature_preview: features_sql.FEATURE_PREVIEW,
    features.feature_correlation_matrix: features_sql.CORRELATION_MATRIX,
    features.core_correlation_by_symbol: features_sql.CORE_CORRELATIONS,
    features.screen_redundant_features: features_sql.REDUNDANT_FEATURES,
    datasets.supervised_matrix: datasets_sql.SUPERVISED_MATRIX,
    datasets.assemble_feature_vectors: datasets_sql.FEATURE_VECTORS,
    datasets.chronological_split: datasets_sql.CHRONOLOGICAL_SPLIT,
    datasets.split_extents: datasets_sql.SPLIT_EXTENTS,
    datasets.approx_split_cutoff: datasets_sql.SPLIT_CUTOFFS,
    datasets.shared_cutoff_split: datasets_sql.SHARED_CUTOFF_SPLIT,
    datasets.export_training_sets: datasets_sql.TRAINING_SETS,
    datasets.training_files_round_trip: datasets_sql.TRAINING_LINES,
    models.score_with_saved_networks: models_sql.SAVED_NETWORK_SCORES,
    models.predict_from_bars: models_sql.BAR_PREDICTIONS,
    models.model_versus_crossover: models_sql.MODEL_VERSUS_RULE,
    evaluation.align_predictions: evaluation_sql.ALIGNED_PREDICTIONS,
    evaluation.regression_metrics: evaluation_sql.REGRESSION_METRICS,
    evaluation.rank_by_actual: evaluation_sql.RANKED_PAIRS,
    evaluation.binned_predictions: evaluation_sql.BINNED_PREDICTIONS,
    evaluation.evaluate_and_save_summary: evaluation_sql.TRAIN_TEST_METRICS,
    evaluation.read_summary_documents: evaluation_sql.SUMMARY_RESULTS,
    evaluation.experiment_metric_table: evaluation_sql.METRIC_TABLE,
    evaluation.compare_with_benchmark: evaluation_sql.RESULTS_AGAINST_BENCHMARK,
    evaluation.compare_with_strict_benchmark: evaluation_sql.RESULTS_AGAINST_STRICT_BENCHMARK,
    streams.stream_kline_ingest: ingest_sql.DECODED_KLINES,
    streams.stream_ticks_to_bars: ingest_sql.BARS_FROM_TICKS,
    streams.stream_rolling_features: streams_sql.ROLLING_FEATURE_TABLE,
    streams.stream_crossover_alerts: streams_sql.CROSSOVER_ALERTS,
    streams.stream_bars_to_predictions: streams_sql.LIVE_PREDICTIONS,
    streams.score_request_stream: streams_sql.ANSWERED_REQUESTS,
    streams.stream_prediction_metrics: streams_sql.DAILY_METRICS,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_spark, data_dir, odd_tables):
    """Yield a future of ``(actual, expected)`` for each selected case, run concurrently to reduce test time."""
    inputs = {
        "sample": (spark, str(data_dir / "sf0.01")),
        "odd": (awkward_spark, odd_tables),
    }

    def run_case(query, tables):
        session, tables_dir = inputs[tables]
        return query(session, tables_dir).toArrow(), run_sql(
            REFERENCE_SQL[query], tables_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["query"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_query_matches_reference_sql(outcomes, query, tables):
    actual, expected = outcomes[query, tables].result()
    assert expected.num_rows > 0
    assert_tables_equal(actual, expected)
