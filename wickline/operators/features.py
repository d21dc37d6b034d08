"""Built-in feature catalog, feature presets and feature computation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from wickline.functions import indicators
from wickline.functions.numeric import finite_or_null, quoted
from wickline.functions.recurrences import macd_lines
from wickline.functions.series import Series, pct_change, formula, as_helper_column
from wickline.operators.series import select_series
from wickline.schemas import BAR_COLUMNS, OHLCV_COLUMNS, require_columns


class FeatureCatalog:
    """An immutable registry of feature definitions, keyed by name."""

    def __init__(self, features: Mapping[str, Series]):
        self._features = dict(features)

    def __getitem__(self, name: str) -> Series:
        """Return a feature's definition, for use in derived features."""
        self.require_known([name])
        return self._features[name]

    def names(self) -> list[str]:
        """Return all feature names, sorted."""
        return sorted(self._features)

    def extended(self, features: Mapping[str, Series]) -> FeatureCatalog:
        """A new catalog that also holds these features. Names already in use are refused."""
        reserved_names = {name.lower() for name in [*self._features, *BAR_COLUMNS]}
        conflicts = [name for name in features if name.lower() in reserved_names]
        if conflicts:
            raise ValueError(f"feature name(s) already in use: {', '.join(conflicts)}")
        return FeatureCatalog({**self._features, **features})

    def resolve(self, names: Iterable[str]) -> dict[str, Series]:
        """Return the deduplicated features in request order, cast to double and null where undefined."""
        unique_names = list(dict.fromkeys(names))
        self.require_known(unique_names)
        return {
            name: formula(
                f"double({finite_or_null('{0}')})",
                as_helper_column(self._features[name]),
            )
            for name in unique_names
        }

    def require_known(self, names: Iterable[str]) -> None:
        """Raise ``ValueError`` if any name is not in the catalog."""
        unknown = [name for name in names if name not in self._features]
        if unknown:
            raise ValueError(
                f"unknown feature(s): {', '.join(unknown)}; available: {', '.join(self.names())}"
            )


def _build_rolling_features(window_size: int) -> dict[str, Series]:
    return {
        f"{window_size}m_chg_std": indicators.volatility(window_size),
        f"{window_size}m_draw_down": indicators.draw_down(window_size),
        f"{window_size}m_draw_up": indicators.draw_up(window_size),
        f"{window_size}m_price_chg": indicators.price_change(window_size),
        f"{window_size}m_z_price": indicators.z_score("close", window_size),
        f"{window_size}m_z_volume": indicators.z_score("volume", window_size),
    }


DEFAULT_CATALOG = FeatureCatalog(
    {
        **_build_rolling_features(15),
        **_build_rolling_features(60),
        **{
            f"close_to_{price}": indicators.close_relative_to(price)
            for price in ("open", "high", "low")
        },
        "1m_price_chg": indicators.price_change(1),
        "log_volume": indicators.log_volume(),
        "volume_chg": pct_change("volume"),
        "5m_smoothed_volume_chg": indicators.smoothed_volume_change(5),
        "fso": indicators.fast_stochastic(),
        "sso": indicators.slow_stochastic(),
        "rsi": indicators.relative_strength_index(),
        "obv": indicators.on_balance_volume(),
        "macd": macd_lines().divergence,
        "adx": indicators.average_directional_index(),
    }
)

# The three feature presets, each listed in model input order.
ALL_FEATURES = tuple(DEFAULT_CATALOG.names())
CORE_FEATURES = (
    "60m_chg_std",
    "60m_z_price",
    "60m_z_volume",
    "60m_draw_up",
    "60m_draw_down",
    "5m_smoothed_volume_chg",
    "log_volume",
    "close_to_high",
    "close_to_low",
    "close_to_open",
    "adx",
    "macd",
    "fso",
)
SMALL_FEATURES = (
    "60m_chg_std",
    "60m_z_price",
    "60m_z_volume",
    "close_to_high",
    "close_to_low",
    "close_to_open",
    "macd",
    "fso",
)
FEATURE_PRESETS = {
    "small8": SMALL_FEATURES,
    "core13": CORE_FEATURES,
    "all25": ALL_FEATURES,
}


def compute_features(
    bars: DataFrame,
    names: Iterable[str] = ALL_FEATURES,
    *,
    keep: Sequence[str] = tuple(OHLCV_COLUMNS),
    complete_only: bool = False,
    catalog: FeatureCatalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Return one row per traded bar with its key, the ``keep`` columns and the features in request order.

    If ``complete_only`` is set, rows with a null in any requested feature are dropped after the
    features are computed.
    """
    require_columns(bars, BAR_COLUMNS)
    features = catalog.resolve(names)
    features_df = select_series(bars, {**{name: name for name in keep}, **features})
    return (
        drop_incomplete_rows(features_df, list(features))
        if complete_only
        else features_df
    )


def drop_incomplete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given features."""
    return df.dropna(subset=[quoted(name) for name in features])
