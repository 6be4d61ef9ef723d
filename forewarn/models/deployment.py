"""Deployment metadata shared by all models."""

from dataclasses import dataclass

from forewarn.operators.thresholds import FALLBACK_THRESHOLD


@dataclass(frozen=True, eq=False, kw_only=True)
class DeploymentMetadata:
    """The calibrated decision threshold and the latest day in the silver table at training time.

    The periods of a `retrained` model end on that day; other models use the periods configured in the settings.
    """

    threshold: float = FALLBACK_THRESHOLD
    newest_day: int = 0
    retrained: bool = False
