"""Job configuration, with the defaults used by the on-call team."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date
from typing import Any, Self

BASELINE = "baseline"
BOOSTED = "boosted"


@dataclass(frozen=True)
class LayerPaths:
    """Storage path of each layer. Relative paths are resolved against the lake root.

    `validated` holds bronze and quarantine as the `destination=bronze` and `destination=quarantine` partitions.
    """

    raw: str = "raw"
    validated: str = "validated"
    silver: str = "silver"
    gold: str = "gold"
    models: str = "models"
    reports: str = "reports"


@dataclass(frozen=True)
class StorageSettings:
    """How each date partition is bucketed by service.

    An update rewrites every bucket it touches, so set `service_buckets` to give a few gigabytes per bucket. The bucket
    count can't be changed once a lake is written. Compacted bronze has at most `compacted_files` files per date.
    """

    service_buckets: int = 1
    compacted_files: int = 8


@dataclass(frozen=True)
class IncidentRule:
    """An incident is `min_run` consecutive readings above the latency limit or at or above the error rate limit.

    Labels look `horizon` readings ahead, and a service recovers after `recovery_run` consecutive healthy readings. With
    `non_overlap`, labels computed at ingestion ignore new incidents that start before the service has recovered.
    """

    latency_p95_ms: float = 1200.0
    error_rate: float = 0.05
    min_run: int = 5
    horizon: int = 15
    recovery_run: int = 5
    non_overlap: bool = False


@dataclass(frozen=True)
class SplitDays:
    """Inclusive, 1-based day ranges of the validation and test splits. All remaining days are used for training."""

    val: tuple[int, int] = (22, 26)
    test: tuple[int, int] = (27, 30)

    def holds_out(self, day: int) -> bool:
        """Return whether a day is in the validation or test split."""
        return any(first <= day <= last for first, last in (self.val, self.test))


@dataclass(frozen=True)
class FeatureSettings:
    """Trailing window sizes, the statistics computed over them, and extra silver columns to use as model inputs."""

    windows: tuple[int, ...] = (1, 5, 15, 30, 60)
    stats: tuple[str, ...] = ("mean", "std", "p95", "slope", "delta")
    extra_inputs: tuple[str, ...] = ()


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters of the logistic baseline. `inverse_penalty` is the inverse L2 regularization strength (C)."""

    negative_share: float = 0.2
    inverse_penalty: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-4
    seed: int = 42


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters of the boosted trees. Training stops after `patience` trees without validation improvement.

    Features are discretized into `bins` and split only at bin boundaries. `leaf_penalty` is the L2 regularization term
    (lambda). After the initial trees, splits for `trees_per_pass` trees are chosen together from the same margins;
    setting it to 1 gives standard sequential boosting, but is slower.
    """

    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.9
    feature_share: float = 0.9
    max_trees: int = 1000
    patience: int = 50
    leaf_penalty: float = 1.0
    bins: int = 32
    trees_per_pass: int = 5
    seed: int = 42


@dataclass(frozen=True)
class CandidateModel:
    """A candidate for model selection, defined by its model kind and hyperparameter overrides."""

    name: str
    kind: str
    parameters: Mapping[str, Any] = field(default_factory=dict, hash=False)

    def applied_to(self, settings: "Settings") -> "Settings":
        """Return the settings with this candidate's hyperparameter overrides applied."""
        section_by_kind = {BASELINE: "logistic", BOOSTED: "boosting"}
        if self.kind not in section_by_kind:
            raise ValueError(
                f"the model '{self.name}' must be of kind {' or '.join(section_by_kind)}"
            )
        return _apply_overrides(settings, {section_by_kind[self.kind]: self.parameters})


@dataclass(frozen=True)
class AlertSettings:
    """Policies that determine when a score triggers an alert.

    The manual policy uses `threshold` and `cooldown_min`. The automatic policy calibrates its threshold to
    `precision_target` and uses `auto_cooldown_min`. The budgeted policy also requires `consecutive_hits`, uses
    `budget_cooldown_min` and delivers up to `daily_budget` alerts per environment. Jobs that score with a saved model
    alert at its calibrated threshold, unless `model_threshold` is set.
    """

    threshold: float = 0.976
    cooldown_min: int = 15
    precision_target: float = 0.80
    auto_cooldown_min: int = 10
    consecutive_hits: int = 2
    budget_cooldown_min: int = 30
    daily_budget: int = 5
    model_threshold: float | None = None

    def threshold_for(self, calibrated_threshold: float) -> float:
        """Return a saved model's alert threshold: `model_threshold` if set, otherwise the calibrated threshold."""
        return (
            calibrated_threshold
            if self.model_threshold is None
            else self.model_threshold
        )


@dataclass(frozen=True)
class GridSettings:
    """Search space and constraints for the alert policy grid search. Thresholds are in thousandths."""

    lowest_milli: int = 965
    highest_milli: int = 995
    step_milli: int = 1
    cooldowns_min: tuple[int, ...] = (5, 10, 15, 20, 30)
    min_precision: float = 0.55
    max_alerts_per_day: float = 20.0
    beta: float = 0.5
    shortlist: int = 20


@dataclass(frozen=True)
class ReleaseCriteria:
    """Minimum metrics that a model and its alert policy must reach on the test split before release."""

    precision: float = 0.80
    recall: float = 0.60
    average_precision: float = 0.65
    median_lead_min: float = 10.0


@dataclass(frozen=True)
class DriftSettings:
    """Warning and alert thresholds for the population stability index (PSI) and for a drop in average precision.

    Stored profiles are used to compare `current_period` (default: each date) against `reference_period` (default: the
    preceding `reference_days`). A period is an inclusive date range. At the default `sketch_size`, the error in decile
    ranks and bin proportions is below 0.25% with 99% confidence.
    """

    psi_warn: float = 0.1
    psi_alert: float = 0.25
    window_min: int = 1440
    health_drop_warn: float = 0.05
    health_drop_alert: float = 0.10
    reference_days: int = 5
    reference_period: tuple[date, date] | None = None
    current_period: tuple[date, date] | None = None
    sketch_size: int = 2048


@dataclass(frozen=True)
class RetrainSettings:
    """Training, calibration and holdout periods ending on the latest day, and the minimum gain required to deploy."""

    train_days: int = 21
    calibration_days: int = 2
    holdout_days: int = 2
    min_gain: float = 0.0

    def periods(self, latest_day: int) -> SplitDays:
        """Return the calibration period as `val` and the holdout period as `test`."""
        holdout_start = latest_day - self.holdout_days + 1
        return SplitDays(
            (holdout_start - self.calibration_days, holdout_start - 1),
            (holdout_start, latest_day),
        )

    def first_training_day(self, latest_day: int) -> int:
        return self.periods(latest_day).val[0] - self.train_days


@dataclass(frozen=True)
class BacktestSettings:
    """Walk-forward folds with consecutive test periods. Each fold is calibrated on the days just before its test period."""

    first_test_day: int = 15
    val_days: int = 5
    test_days: int = 4

    def fold(self, fold_no: int) -> SplitDays:
        """Return the validation and test periods for a 1-based fold number."""
        test_start = self.first_test_day + (fold_no - 1) * self.test_days
        return SplitDays(
            (test_start - self.val_days, test_start - 1),
            (test_start, test_start + self.test_days - 1),
        )


@dataclass(frozen=True)
class StreamSettings:
    """Streaming options. A row is on time if it arrives no later than `lateness_min` after its event time.

    Early rows are always on time. A micro-batch reads up to `batch_bytes` of files from each feed, so a backlog is
    processed over several batches. With `state_on_disk`, streaming state is stored in RocksDB instead of on the heap;
    a job keeps the state store it was first started with.
    """

    lateness_min: int = 10
    batch_bytes: int = 4 << 30
    state_on_disk: bool = True


@dataclass(frozen=True)
class Settings:
    """Top-level settings shared by all stages."""

    keep_quarantine: bool = True
    folders: LayerPaths = LayerPaths()
    storage: StorageSettings = StorageSettings()
    incidents: IncidentRule = IncidentRule()
    splits: SplitDays = SplitDays()
    features: FeatureSettings = FeatureSettings()
    logistic: LogisticSettings = LogisticSettings()
    boosting: BoostingSettings = BoostingSettings()
    candidates: tuple[CandidateModel, ...] = (
        CandidateModel(BASELINE, BASELINE),
        CandidateModel(BOOSTED, BOOSTED),
        CandidateModel(
            "configured",
            BOOSTED,
            {"row_share": 0.8, "feature_share": 0.8, "max_trees": 400},
        ),
    )
    alerts: AlertSettings = AlertSettings()
    grid: GridSettings = GridSettings()
    release: ReleaseCriteria = ReleaseCriteria()
    drift: DriftSettings = DriftSettings()
    retrain: RetrainSettings = RetrainSettings()
    backtest: BacktestSettings = BacktestSettings()
    stream: StreamSettings = StreamSettings()

    @classmethod
    def load(cls, path: str) -> Self:
        """Load settings from a TOML file with one table per section. Omitted settings keep their defaults."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        if "candidates" in overrides:
            overrides["candidates"] = [
                CandidateModel(**entry) for entry in overrides["candidates"]
            ]
        return _apply_overrides(cls(), overrides)


def _apply_overrides(default: Any, overrides: Any) -> Any:
    if not is_dataclass(default):
        return tuple(overrides) if isinstance(overrides, list) else overrides
    unknown_keys = sorted(set(overrides) - {field.name for field in fields(default)})
    if unknown_keys:
        raise ValueError(
            f"unknown settings for {type(default).__name__}: {', '.join(unknown_keys)}"
        )
    return replace(
        default,
        **{
            name: _apply_overrides(getattr(default, name), value)
            for name, value in overrides.items()
        },
    )
