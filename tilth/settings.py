"""User configuration: processing rules and job input and output paths."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, NamedTuple
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError


class Calibration(NamedTuple):
    """Physical value = device value * multiplier + offset."""

    multiplier: float = 1.0
    offset: float = 0.0


class ValidRange(NamedTuple):
    """Inclusive bounds for calibrated values; values outside them are anomalies."""

    low: float
    high: float


LowTail = Literal["lower", "upper"]

# A mapping of reading type to two numbers, or the path of an equivalent three-column Parquet table, one row per type.
RuleSet = Mapping[str, tuple[float, float]] | str

# The local time zone, the outlier threshold in standard deviations, and the rolling mean's window size.
DEFAULT_ZONE = "Asia/Kolkata"
DEFAULT_SIGMAS = 3.0
ROLLING_DAYS = 7

# Inclusive valid ranges for the four standard reading types.
DEFAULT_RANGES = {
    "temperature": ValidRange(-20.0, 60.0),
    "humidity": ValidRange(0.0, 100.0),
    "soil_moisture": ValidRange(0.0, 100.0),
    "light_intensity": ValidRange(0.0, 100000.0),
}
STANDARD_TYPES = tuple(DEFAULT_RANGES)
DEFAULT_CALIBRATION = dict.fromkeys(STANDARD_TYPES, Calibration())


@dataclass(frozen=True)
class Rules:
    """Rules for transforming raw readings into published readings.

    Passing ``calibration`` or ``ranges`` replaces its defaults entirely, so an empty mapping disables
    that rule. Both accept a mapping, whose values may be plain pairs, or the path of a table.

    Attributes:
        zone: The time zone used to group readings by date and hour.
        calibration: Conversion from device units, by reading type.
        ranges: Valid calibrated values, by reading type.
        sigmas: Outlier capping threshold, in standard deviations from the reading type's mean.
        low_tail: The bound that replaces a low outlier.
        timestamp_formats: Spark datetime patterns for UTC timestamp strings, accepted in addition to ISO 8601.
        strict_timestamps: Fail on an unparseable timestamp instead of dropping its row.
    """

    zone: str = DEFAULT_ZONE
    calibration: RuleSet = field(default_factory=DEFAULT_CALIBRATION.copy)
    ranges: RuleSet = field(default_factory=DEFAULT_RANGES.copy)
    sigmas: float = DEFAULT_SIGMAS
    low_tail: LowTail = "lower"
    timestamp_formats: Sequence[str] = ()
    strict_timestamps: bool = False

    def __post_init__(self) -> None:
        try:
            ZoneInfo(self.zone)
        except ZoneInfoNotFoundError as error:
            raise ValueError(f"Unknown time zone: {self.zone!r}") from error
        if not self.sigmas > 0:
            raise ValueError(f"sigmas must be positive, not {self.sigmas}")
        if self.low_tail not in ("lower", "upper"):
            raise ValueError(
                f"low_tail must be 'lower' or 'upper', not {self.low_tail!r}"
            )
        object.__setattr__(
            self, "calibration", _normalize_rule_set(Calibration, self.calibration)
        )
        object.__setattr__(self, "ranges", _normalize_rule_set(ValidRange, self.ranges))


@dataclass(frozen=True)
class JobSettings:
    """Input and output paths and processing rules for the end-to-end job.

    Attributes:
        input_dir: The folder that gateways upload Parquet files to.
        output_dir: The folder that holds the published tables and the job's progress.
        report_file: The ``metric,value`` CSV that each run overwrites.
        rules: The processing rules.
        keep_extra_columns: Preserve columns other than the five reading columns in the store.
    """

    input_dir: str = "data/raw"
    output_dir: str = "data/processed"
    report_file: str = "data_quality_report.csv"
    rules: Rules = field(default_factory=Rules)
    keep_extra_columns: bool = True


def _normalize_rule_set(rule_type: type, rule_set: RuleSet) -> RuleSet:
    if isinstance(rule_set, str):
        return rule_set
    return {
        reading_type: rule_type(float(first), float(second))
        for reading_type, (first, second) in rule_set.items()
    }
