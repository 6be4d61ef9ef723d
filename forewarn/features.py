"""Rolling feature definitions and their column names."""

from collections.abc import Iterable
from typing import NamedTuple

from forewarn.schemas import CORE_METRICS, METRICS
from forewarn.settings import FeatureSettings

INCIDENT_METRICS = ("latency_p95_ms", "error_rate")

# Maps each statistic to the metrics it is computed for.
METRICS_BY_STAT = {
    "mean": CORE_METRICS,
    "std": CORE_METRICS,
    "p95": INCIDENT_METRICS,
    "slope": INCIDENT_METRICS,
    "delta": ("latency_p95_ms", "error_rate", "request_count", "cpu_pct"),
}


class Feature(NamedTuple):
    """A statistic computed for one metric over a trailing window."""

    metric: str
    stat: str
    window: int

    @property
    def name(self) -> str:
        return f"{self.metric}_{self.stat}_{self.window}m"

    @property
    def width(self) -> int:
        """Number of positions in the window frame, including the current one."""
        return self.window + 1 if self.stat == "delta" else self.window


def build_feature_specs(stats: Iterable[str], windows: Iterable[int]) -> list[Feature]:
    """Build feature specs for `stats`, grouped by window. Row-to-row deltas ignore `windows` and come last."""
    stats = list(stats)
    if unknown_stats := [stat for stat in stats if stat not in METRICS_BY_STAT]:
        raise ValueError(f"unknown statistics: {', '.join(unknown_stats)}")
    stat_windows = [
        (stat, window) for window in windows for stat in stats if stat != "delta"
    ]
    stat_windows += [("delta", 1)] if "delta" in stats else []
    return [
        Feature(metric, stat, window)
        for stat, window in stat_windows
        for metric in METRICS_BY_STAT[stat]
    ]


def get_silver_features(settings: FeatureSettings) -> list[Feature]:
    """Return the features stored in the silver layer (84 by default)."""
    return build_feature_specs(settings.stats, settings.windows)


def get_model_input_columns(settings: FeatureSettings) -> list[str]:
    """Return the model input columns. The day index and incident flag leak the label, so they are opt-in."""
    return [
        *METRICS,
        *(feature.name for feature in get_silver_features(settings)),
        *settings.extra_inputs,
    ]
