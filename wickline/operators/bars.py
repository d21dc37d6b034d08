"""Clean, validate, filter, union and resample open/high/low/close/volume (OHLCV) bars."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wickline.functions.numeric import finite_or_null, is_finite, is_positive
from wickline.functions.parsing import parse_bar_time
from wickline.functions.times import (
    MINUTES_PER_DAY,
    interval_start,
    minute_of_day,
    time_from_day_minute,
)
from wickline.operators.ranking import get_latest_per_key
from wickline.operators.sizing import repartition_if_large
from wickline.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    OHLCV_COLUMNS,
    PRICE_COLUMNS,
    require_columns,
)

HAS_VALID_PRICES = is_positive(*PRICE_COLUMNS)
IS_TRADED = is_positive(*OHLCV_COLUMNS)
DEFAULT_LOOKBACK = timedelta(days=180)

# A bar is assigned the first class whose condition matches, or 'clean' if none does.
_INVALID_CLASS_CONDITIONS = {
    "missing": f"NOT {is_finite(*OHLCV_COLUMNS)}",
    "bad_price": "least(open, high, low, close) <= 0",
    "negative_volume": "volume < 0",
    "inconsistent": "high < greatest(open, low, close) OR low > least(open, high, close)",
}
_BAR_CLASS_CONDITIONS = {**_INVALID_CLASS_CONDITIONS, "zero_volume": "volume = 0"}


def parse_date_time(bars: DataFrame) -> DataFrame:
    """Parse a string ``date_time`` in ``YYYY-MM-DD HH:MM:SS`` format to a timestamp. Invalid values fail the job."""
    if not isinstance(bars.schema["date_time"].dataType, StringType):
        return bars
    error_sql = "raise_error(concat_ws(' ', 'date_time is not a real time written YYYY-MM-DD HH:MM:SS:', date_time))"
    return bars.withColumn(
        "date_time", F.expr(f"coalesce({parse_bar_time('date_time')}, {error_sql})")
    )


def get_latest_bars(archive: DataFrame) -> DataFrame:
    """Return the most recently loaded version of each bar, even if its values are invalid.

    A table without ``loaded_at`` is assumed to be deduplicated already.

    Nearly every key is unique, so a task holds all the bars that it reads. A large archive is
    therefore first repartitioned by key into a partition count that suits its size. All versions of a bar
    then go to one task, which deduplicates them incrementally.
    """
    require_columns(archive, BAR_COLUMNS)
    archive = parse_date_time(archive)
    if "loaded_at" not in archive.columns:
        return archive.select(*BAR_COLUMNS)
    versions = repartition_if_large(archive.select(*BAR_COLUMNS, "loaded_at"), BAR_KEY)
    return get_latest_per_key(versions, BAR_KEY, ["loaded_at"]).drop("loaded_at")


def get_priced_bars(archive: DataFrame) -> DataFrame:
    """Return the latest bars whose four prices are finite and positive, with no fallback to older versions."""
    return get_latest_bars(archive).filter(HAS_VALID_PRICES)


def get_traded_bars(archive: DataFrame) -> DataFrame:
    """Return the latest bars whose prices and volume are finite and positive. All features use these as input."""
    return get_latest_bars(archive).filter(IS_TRADED)


def nullify_non_finite(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices and volumes with null."""
    return bars.withColumns(
        {name: F.expr(finite_or_null(name)) for name in OHLCV_COLUMNS}
    )


def filter_between_dates(
    bars: DataFrame,
    symbol: str | None = None,
    start: date | None = None,
    end: date | None = None,
    time: str = "date_time",
) -> DataFrame:
    """Filter by symbol and by date, from ``start`` (inclusive) to ``end`` (exclusive). ``None`` skips that filter."""
    if start and end and start > end:
        raise ValueError(f"the start {start} lies after the end {end}")
    if symbol is not None:
        bars = bars.filter(F.col("symbol") == symbol)
    if start:
        bars = bars.filter(f"{time} >= TIMESTAMP_NTZ '{start.isoformat()}'")
    if end:
        bars = bars.filter(f"{time} < TIMESTAMP_NTZ '{end.isoformat()}'")
    return bars


def select_date_range(
    archive: DataFrame,
    as_of: date,
    symbol: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the latest bars in a date range (default: the 180 days before ``as_of``), with predicate pushdown."""
    filtered = filter_between_dates(
        get_latest_bars(archive),
        symbol,
        start or as_of - DEFAULT_LOOKBACK,
        end or as_of,
    )
    return nullify_non_finite(filtered)


def classify_bars(archive: DataFrame) -> DataFrame:
    """Return the latest version of each bar with its ``bar_class`` and its row and load counts."""
    require_columns(archive, BAR_COLUMNS)
    if "loaded_at" not in archive.columns:
        archive = archive.withColumn("loaded_at", F.col("date_time"))
    loads = archive.groupBy(*BAR_KEY, "loaded_at").agg(
        F.expr("count(*) AS n_rows"),
        *(F.expr(f"first({name}) AS {name}") for name in OHLCV_COLUMNS),
    )
    bars = loads.groupBy(*BAR_KEY).agg(
        *(F.expr(f"max_by({name}, loaded_at) AS {name}") for name in OHLCV_COLUMNS),
        F.expr("max(loaded_at) AS loaded_at"),
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(*) AS n_loads"),
    )
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _BAR_CLASS_CONDITIONS.items()
    )
    return bars.selectExpr("*", f"CASE {cases} ELSE 'clean' END AS bar_class")


def filter_invalid_bars(classified: DataFrame) -> DataFrame:
    """Return the bars classified as invalid. Zero volume alone does not make a bar invalid."""
    return classified.filter(
        F.col("bar_class").isin(*_INVALID_CLASS_CONDITIONS)
    ).select(*BAR_COLUMNS, "loaded_at", "bar_class")


def build_quality_report(classified: DataFrame) -> DataFrame:
    """Count each symbol's rows, bars, duplicate rows, restated bars, and bars per class."""
    return classified.groupBy("symbol").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(*) AS n_bars"),
        F.expr("sum(n_rows - n_loads) AS n_copies"),
        F.expr("count_if(n_loads > 1) AS n_restated"),
        *(
            F.expr(f"count_if(bar_class = '{name}') AS n_{name}")
            for name in [*_BAR_CLASS_CONDITIONS, "clean"]
        ),
    )


def stack_bars(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sources without deduplicating, tagging each row with its source name in ``origin``."""
    for bars in sources.values():
        require_columns(bars, BAR_COLUMNS)
    tagged = [
        bars.select(F.lit(origin).alias("origin"), *BAR_COLUMNS)
        for origin, bars in sources.items()
    ]
    return nullify_non_finite(reduce(DataFrame.unionByName, tagged))


def clean_trades(ticks: DataFrame) -> DataFrame:
    """Return the distinct trades with a finite, positive price and quantity."""
    columns = ["trade_id", "symbol", "traded_at", "price", "quantity"]
    require_columns(ticks, columns)
    return ticks.filter(is_positive("price", "quantity")).select(*columns).distinct()


def resample_trades(trades: DataFrame, minutes: int = 1) -> DataFrame:
    """Aggregate valid trades into bars. Timestamp ties are broken by trade id; empty intervals produce no bar."""
    _validate_intervals([minutes])
    sort_key = "struct(traded_at, trade_id, price)"
    return trades.groupBy(
        "symbol", F.expr(f"{interval_start('traded_at', minutes)} AS date_time")
    ).agg(
        F.expr(f"min({sort_key}).price AS open"),
        F.expr("max(price) AS high"),
        F.expr("min(price) AS low"),
        F.expr(f"max({sort_key}).price AS close"),
        F.expr("sum(quantity) AS volume"),
        F.expr("count(*) AS n_trades"),
    )


def roll_up(
    bars: DataFrame, intervals: Sequence[int] = (5, 15, 60, MINUTES_PER_DAY)
) -> DataFrame:
    """Aggregate priced bars with finite, non-negative volume to each of the given intervals, in minutes.

    Intervals are aligned to midnight and never cross it, so one shuffle by symbol and day covers
    all interval lengths.
    """
    _validate_intervals(intervals)
    valid_bars = bars.filter(f"{is_finite('volume')} AND volume >= 0")
    by_day = valid_bars.selectExpr("*", "date(date_time) AS _day").repartition(
        "symbol", "_day"
    )
    intervals_sql = ", ".join(str(minutes) for minutes in sorted(set(intervals)))
    exploded = by_day.selectExpr(
        "*", f"{minute_of_day('date_time')} AS _minute"
    ).selectExpr("*", f"explode(array({intervals_sql})) AS interval_minutes")
    first_minute = F.expr("_minute - _minute % interval_minutes AS _first_minute")
    aggregated = exploded.groupBy(
        "symbol", "_day", "interval_minutes", first_minute
    ).agg(
        F.expr("min_by(open, date_time) AS open"),
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        F.expr("max_by(close, date_time) AS close"),
        F.expr("sum(volume) AS volume"),
        F.expr("count(*) AS n_bars"),
    )
    start = f"{time_from_day_minute('_day', '_first_minute')} AS date_time"
    return aggregated.selectExpr(
        "symbol", "interval_minutes", start, *OHLCV_COLUMNS, "n_bars"
    )


def _validate_intervals(intervals: Sequence[int]) -> None:
    if not intervals or not all(
        1 <= minutes <= MINUTES_PER_DAY for minutes in intervals
    ):
        raise ValueError(
            f"intervals must be between 1 and {MINUTES_PER_DAY} minutes, got {list(intervals)}"
        )
