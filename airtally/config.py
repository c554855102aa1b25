"""Configuration shared by all jobs: run date, derived time windows and scoring constants."""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from airtally.functions.periods import Period, TimeRange, day_range

ENTITY_KEYS = ("name", "channel_id")


@dataclass(frozen=True)
class Config:
    """Job parameters. Results depend only on these and the input data, not on the system clock.

    Attributes:
        run_date: Last day that a run covers. Every window is counted back from it.
        run_interval_days: Days between two scheduled runs.
        lookback_days: Length of the scoring windows.
        period_count: Number of equal periods that the local window is split into.
        timezone: Time zone that defines the calendar days of the local window.
        samples_per_hour: Number of samples of a live channel that equal one hour of airtime.
        broadcast_gap_minutes: Maximum gap between consecutive samples of the same broadcast.
        min_airtime_hours: Airtime that a channel must exceed to be scored.
        min_title_samples: Sample count that a title must exceed to be included for a channel.
        fence_multiplier: Interquartile range (IQR) multiplier for the outlier fences.
        score_centre: Raw loyalty value that maps to a final score of 0.
        score_scale: Raw loyalty per point of final score.
        tier_quantiles: Upper quantile bounds of the Low and Medium loyalty tiers.
        variety_edges: Upper bounds of the three lower variety bands.
        shooter_edges: Shooter airtime shares that separate the shooter bands.
        top_games: Number of game rank columns.
        top_genres: Number of genre rank columns.
        whole_hours: Whether variety truncates each game's hours watched to whole hours.
        entity_key: Grouping key for scoring. ``name`` aggregates channels that share a name;
            ``channel_id`` scores each channel separately.
    """

    run_date: date = date(2024, 4, 1)
    run_interval_days: int = 14
    lookback_days: int = 90
    period_count: int = 5
    timezone: str = "America/Los_Angeles"
    samples_per_hour: int = 6
    broadcast_gap_minutes: int = 30
    min_airtime_hours: int = 30
    min_title_samples: int = 18
    fence_multiplier: float = 3.0
    score_centre: float = 3.119576806
    score_scale: float = 1.62
    tier_quantiles: tuple[float, float] = (0.2, 0.5)
    variety_edges: tuple[float, float, float] = (0.25, 0.5, 0.75)
    shooter_edges: tuple[float, float, float] = (0.0001, 0.2, 0.5)
    top_games: int = 10
    top_genres: int = 3
    whole_hours: bool = True
    entity_key: str = "name"

    def __post_init__(self) -> None:
        if self.entity_key not in ENTITY_KEYS:
            raise ValueError(
                f"entity_key must be one of {ENTITY_KEYS}, not {self.entity_key!r}"
            )
        for name in _POSITIVE_FIELDS:
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        for name, length in _ASCENDING_FIELD_LENGTHS.items():
            edges = list(getattr(self, name))
            if len(edges) != length or edges != sorted(edges):
                raise ValueError(f"{name} must be {length} ascending numbers")
        if self.lookback_days % self.period_count:
            raise ValueError("lookback_days must be a multiple of period_count")

    def on(self, run_date: date) -> "Config":
        """Return a copy of this config with the given run date."""
        return replace(self, run_date=run_date)

    def days_back(self, days: int) -> date:
        """Return the run date minus ``days``."""
        return self.run_date - timedelta(days=days)

    def latest_runs(self, count: int) -> list[date]:
        """Return the last ``count`` scheduled run dates, oldest first, ending with ``run_date``."""
        return [
            self.days_back(i * self.run_interval_days) for i in reversed(range(count))
        ]

    @property
    def trailing_window(self) -> TimeRange:
        """UTC window for airtime, mix and variety: the run date and the lookback days before it."""
        return day_range(self.days_back(self.lookback_days), self.run_date)

    @property
    def local_window(self) -> TimeRange:
        """Window for outliers and loyalty: ``lookback_days`` local days ending on the run date."""
        return day_range(
            self.days_back(self.lookback_days - 1), self.run_date, self.timezone
        )

    @property
    def period_days(self) -> int:
        """Length of one period in days."""
        return self.lookback_days // self.period_count

    def period(self, number: int) -> Period:
        """Return a period of local days. Period 0 ends on the run date; higher ones are older."""
        last_day = self.days_back(number * self.period_days)
        first_day = last_day - timedelta(days=self.period_days - 1)
        return Period(
            number, first_day, last_day, day_range(first_day, last_day, self.timezone)
        )

    @property
    def periods(self) -> list[Period]:
        """Consecutive periods covering the local window, newest first."""
        return [self.period(number) for number in range(self.period_count)]

    @property
    def min_samples(self) -> int:
        """Airtime threshold as an integer sample count, to avoid rounding errors."""
        return self.min_airtime_hours * self.samples_per_hour

    @property
    def slot(self) -> timedelta:
        """Polling interval for a channel."""
        return timedelta(hours=1) / self.samples_per_hour

    @property
    def broadcast_gap(self) -> timedelta:
        """Maximum gap between consecutive samples of the same broadcast."""
        return timedelta(minutes=self.broadcast_gap_minutes)


_POSITIVE_FIELDS = (
    "run_interval_days",
    "lookback_days",
    "period_count",
    "samples_per_hour",
    "broadcast_gap_minutes",
    "score_scale",
    "top_games",
    "top_genres",
)
_ASCENDING_FIELD_LENGTHS = {"tier_quantiles": 2, "variety_edges": 3, "shooter_edges": 3}

DEFAULTS = Config()
