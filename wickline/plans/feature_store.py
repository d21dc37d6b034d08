"""Feature table that is updated incrementally from new, late-arriving and restated bars."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.numeric import quoted
from wickline.functions.series import as_series
from wickline.operators.bars import IS_TRADED
from wickline.operators.features import DEFAULT_CATALOG, FeatureCatalog
from wickline.operators.lookup import join_lookup
from wickline.operators.ranking import get_latest_per_key
from wickline.operators.series import IncrementalState, select_series
from wickline.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    OHLCV_COLUMNS,
    TABLE_SCHEMAS,
    require_columns,
)
from wickline.sources.files import SharedPath
from wickline.sources.stores import DatePartitionedTable, SnapshotTable
from wickline.workspace import materialize

_VERSION_COLUMNS = [*BAR_COLUMNS, "loaded_at"]
_SYMBOL_PERIOD_KEY = ["period", "symbol"]
_PARTITION_COLUMNS = ["period", "bucket"]
_PERIODS = ("day", "week", "month", "quarter", "year")


class FeatureStore:
    """Stores each bar's latest version and features, partitioned by calendar period and symbol hash bucket.

    A merge recomputes only the (symbol, period) segments whose features can change, and uses only
    enough earlier segments to fill the lookback windows. A small table of bar counts identifies both.
    Rows for other symbols in a rewritten partition are copied unchanged. A partition is the smallest
    unit a merge reads and writes, so choose ``period`` and ``buckets`` to give one or a few files each.
    Features with unbounded lookback resume from the running state stored with each row.

    A bar whose latest version is invalid is retained as a tombstone, so that an older version
    cannot restore it, but is excluded from :meth:`read`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        features: Sequence[str],
        period: str = "week",
        catalog: FeatureCatalog = DEFAULT_CATALOG,
        buckets: int = 4,
    ):
        if period not in _PERIODS:
            raise ValueError(
                f"the period must be one of {', '.join(_PERIODS)}; got {period!r}"
            )
        self._with_period = ["*", f"trunc(date(date_time), '{period}') AS period"]
        self._bucket = f"int(pmod(xxhash64(symbol), {buckets})) AS bucket"
        self._features = catalog.resolve(features)
        self._columns = {
            name: as_series(name) for name in [*OHLCV_COLUMNS, "loaded_at"]
        } | self._features
        self._continuation = IncrementalState(self._columns.values())

        column_types = dict.fromkeys(self._features, "DOUBLE") | {
            "period": "DATE",
            "bucket": "INT",
        }
        if self._continuation.remembers_everything:
            column_types |= self._continuation.state_types
        schema = ", ".join(
            [
                TABLE_SCHEMAS["minute_bars"],
                *(f"{quoted(name)} {dtype}" for name, dtype in column_types.items()),
            ]
        )
        self._table = DatePartitionedTable(spark, folder, schema, _PARTITION_COLUMNS)
        self._counts = SnapshotTable(
            spark, f"{folder}/counts", "period DATE, symbol STRING, n_traded BIGINT"
        )
        feature_exprs = {name: series.sql for name, series in self._features.items()}
        definition = {"period": period, "buckets": buckets, "features": feature_exprs}
        SharedPath(spark, f"{folder}/definition.json").claim(json.dumps(definition))

    def read(self) -> DataFrame:
        """Return one row per traded bar, equivalent to a full recompute over all versions merged so far."""
        return (
            self._table.read()
            .filter(IS_TRADED)
            .selectExpr(*BAR_COLUMNS, *map(quoted, self._features))
        )

    def merge(self, bar_versions: DataFrame) -> None:
        """Upsert bar versions and recompute the affected features. Idempotent; versions may arrive in any order."""
        require_columns(bar_versions, _VERSION_COLUMNS)
        self._publish()
        new_versions = bar_versions.select(*_VERSION_COLUMNS)
        segment_roles = materialize(
            self._roles(new_versions.selectExpr(*self._with_period))
        )
        buckets = [
            row.bucket
            for row in segment_roles.selectExpr(self._bucket).distinct().collect()
        ]
        partition_rows = self._table.read(self._table.dates_of(segment_roles)).filter(
            F.col("bucket").isin(buckets)
        )
        existing_rows = join_lookup(
            partition_rows, segment_roles, _SYMBOL_PERIOD_KEY, "left"
        )

        candidates = (
            existing_rows.filter("role = 'rewrite'")
            .select(*_VERSION_COLUMNS)
            .unionByName(new_versions)
        )
        latest_bars = materialize(
            get_latest_per_key(candidates, BAR_KEY, ["loaded_at"])
        )
        feature_rows = self._compute(
            latest_bars.filter(IS_TRADED),
            existing_rows.filter(f"role = 'context' AND {IS_TRADED}"),
        )
        updated_rows = latest_bars.filter(f"NOT {IS_TRADED}").unionByName(
            feature_rows, allowMissingColumns=True
        )
        affected_partitions = (
            segment_roles.filter("role = 'rewrite'")
            .selectExpr("period", self._bucket)
            .distinct()
        )
        unchanged_rows = join_lookup(
            existing_rows.filter("NOT role <=> 'rewrite'").drop("role"),
            affected_partitions,
            _PARTITION_COLUMNS,
        )
        self._table.stage(
            unchanged_rows.unionByName(
                updated_rows.selectExpr(*self._with_period, self._bucket)
            )
        )
        self._publish()

    def _roles(self, new_versions: DataFrame) -> DataFrame:
        """Return the (symbol, period) segments to ``rewrite`` and those to read as lookback ``context``.

        A segment that receives new versions is counted as empty, since any of its bars may be invalidated.
        """
        updated_segments = new_versions.selectExpr(
            *_SYMBOL_PERIOD_KEY, "0L AS n_traded", "true AS touched"
        )
        existing_segments = self._counts.read().selectExpr("*", "false AS touched")
        segments = (
            existing_segments.unionByName(updated_segments)
            .groupBy(*_SYMBOL_PERIOD_KEY)
            .agg(F.expr("min(n_traded) AS size"), F.expr("bool_or(touched) AS touched"))
            .selectExpr(
                "*", "sum(size) OVER (PARTITION BY symbol ORDER BY period) AS passed"
            )
        )
        distances = segments.selectExpr(
            *_SYMBOL_PERIOD_KEY,
            "passed - size - max(IF(touched, passed, NULL)) OVER (PARTITION BY symbol ORDER BY period) AS since_touch",
            "min(IF(touched, passed, NULL)) OVER (PARTITION BY symbol ORDER BY period DESC) - passed AS until_touch",
        )
        lookback = self._continuation.bars_needed
        needs_rewrite = (
            "since_touch IS NOT NULL"
            if self._continuation.remembers_everything
            else f"since_touch < {lookback}"
        )
        role_expr = f"CASE WHEN {needs_rewrite} THEN 'rewrite' WHEN until_touch < {lookback} THEN 'context' END AS role"
        return distances.selectExpr(*_SYMBOL_PERIOD_KEY, role_expr).filter(
            "role IS NOT NULL"
        )

    def _compute(self, bars: DataFrame, context: DataFrame) -> DataFrame:
        if self._continuation.remembers_everything:
            columns = self._continuation.columns() | self._features
            return select_series(
                bars, columns, history=materialize(self._continuation.tail(context))
            )
        # Rewritten segments need not be contiguous, because each is preceded by a full lookback window.
        lookback_bars = context.selectExpr(*_VERSION_COLUMNS, "false AS wanted")
        combined = bars.selectExpr("*", "true AS wanted").unionByName(lookback_bars)
        return (
            select_series(combined, {**self._columns, "wanted": "wanted"})
            .filter("wanted")
            .drop("wanted")
        )

    def _publish(self) -> None:
        """Commit any staged merge to the counts and feature tables. Both steps are rerun after an interruption."""
        staged = self._table.staged()
        if staged is None:
            return
        new_counts = staged.groupBy(*_SYMBOL_PERIOD_KEY).agg(
            F.expr(f"count_if({IS_TRADED}) AS n_traded")
        )
        versioned_counts = (
            self._counts.read()
            .selectExpr("*", "0 AS version")
            .unionByName(new_counts.selectExpr("*", "1 AS version"))
        )
        self._counts.replace(
            get_latest_per_key(versioned_counts, _SYMBOL_PERIOD_KEY, ["version"]).drop(
                "version"
            )
        )
        self._table.recover()
