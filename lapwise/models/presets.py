"""Prediction presets, each named after the race it was originally designed for."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from lapwise.functions.laps import SECTORS_S
from lapwise.functions.weather import (
    DEFAULT_TEMPERATURE_C,
    wet_adjust_additive,
    wet_adjust_flat,
    wet_adjust_multiplier,
)
from lapwise.models.boosting import Boosting
from lapwise.operators.preparation import field_means, field_medians


@dataclass(frozen=True)
class Preset:
    """Configuration for a job that predicts standings from the feature table.

    Attributes:
        inputs: Feature table columns to read, in addition to ``label``.
        features: Ordered model features. Each is an input or one of the derived columns
            ``adjusted_qualifying_s``, ``temperature`` and ``rain_pct``.
        label: The target column.
        required: Inputs that must be present. Entrants missing any of them are dropped.
        fill: Computes per-race imputation values for the remaining missing values.
        fills_label: Whether to impute labels too, so that new drivers are included in training.
        wet_rule: Builds the ``adjusted_qualifying_s`` expression.
        temperature_c: Default temperature when the forecast is unused or unavailable.
        test_pct: The percentage of each race's entrants held out from training.
        effects: The features that the published reports plot predictions against.
        announces_podium: Whether podiums are published.
    """

    name: str
    inputs: tuple[str, ...]
    features: tuple[str, ...]
    boosting: Boosting
    test_pct: int
    label: str = "complete_lap_s"
    required: tuple[str, ...] = ()
    fill: Callable[[DataFrame, list[str]], DataFrame] | None = None
    fills_label: bool = False
    wet_rule: Callable[[], Column] | None = None
    temperature_c: float = DEFAULT_TEMPERATURE_C
    effects: tuple[str, ...] = ()
    announces_podium: bool = False

    @property
    def columns(self) -> list[str]:
        """All feature table columns that the preset reads."""
        return [*self.inputs, self.label]


SLOW = Boosting(trees=200, learning_rate=0.1, max_depth=3, seed=38)
FAST = Boosting(trees=100, learning_rate=0.7, max_depth=3, seed=37)
DEEP = Boosting(trees=100, learning_rate=0.1, max_depth=6, sample_share=0.8, seed=37)
BOOSTING_CONFIGS = {"slow": SLOW, "fast": FAST, "deep": DEEP}

_CORE_INPUTS = ("qualifying_s", "rain", "temp_c", "team_score")
_CORE_FEATURES = ("adjusted_qualifying_s", "rain", "temperature", "team_score")

BAHRAIN = Preset(
    "bahrain",
    inputs=("qualifying_s", *SECTORS_S),
    features=("qualifying_s", *SECTORS_S, "temperature", "rain"),
    boosting=SLOW,
    test_pct=20,
    fill=field_means,
    temperature_c=27.0,
)
JAPAN = Preset(
    "japan",
    inputs=("qualifying_s", *SECTORS_S, "wet_factor", "rain", "temp_c"),
    features=("qualifying_s", *SECTORS_S, "wet_factor", "temperature", "rain_pct"),
    boosting=SLOW,
    test_pct=20,
    fill=field_means,
)
SAUDI_ARABIA = Preset(
    "saudi_arabia",
    inputs=(*_CORE_INPUTS, "wet_factor"),
    features=_CORE_FEATURES,
    boosting=SLOW,
    test_pct=20,
    required=("qualifying_s", "wet_factor", "team_score", "complete_lap_s"),
    wet_rule=wet_adjust_additive,
    effects=("team_score",),
)
MIAMI = Preset(
    "miami",
    inputs=(*_CORE_INPUTS, "wet_factor", "pace_s_per_km"),
    features=(*_CORE_FEATURES, "pace_s_per_km"),
    boosting=SLOW,
    test_pct=20,
    label="mean_lap_s",
    fill=field_means,
    fills_label=True,
    wet_rule=wet_adjust_additive,
    effects=("team_score",),
)
ITALY = replace(MIAMI, name="italy", announces_podium=True)
MONACO = Preset(
    "monaco",
    inputs=(*_CORE_INPUTS, "wet_factor", "pace_s", "position_change"),
    features=(*_CORE_FEATURES, "pace_s", "position_change"),
    boosting=FAST,
    test_pct=30,
    required=("complete_lap_s",),
    fill=field_medians,
    wet_rule=wet_adjust_multiplier,
    effects=("pace_s",),
    announces_podium=True,
)
SPAIN = replace(
    MONACO,
    name="spain",
    inputs=(*_CORE_INPUTS, "pace_s", "position_change"),
    boosting=DEEP,
    wet_rule=wet_adjust_flat,
    temperature_c=25.0,
)
BELGIUM = replace(SPAIN, name="belgium")

PRESETS = {
    preset.name: preset
    for preset in (BAHRAIN, JAPAN, SAUDI_ARABIA, MIAMI, ITALY, MONACO, SPAIN, BELGIUM)
}


def get_preset(name: str) -> Preset:
    if name not in PRESETS:
        raise ValueError(f"Unknown preset {name!r}; choose from {', '.join(PRESETS)}")
    return PRESETS[name]
