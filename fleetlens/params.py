"""Typed options shared by the jobs.

Every report is reproducible: the instant a run treats as "now" is a parameter. The
bundled jobs default it to the close of the reporting period they describe.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

# Close of the reporting period: the default "now" of every job (UTC).
REPORT_AS_OF = datetime(2026, 12, 31, tzinfo=timezone.utc)
# Default look-back of apps, queries and hosts, in days.
DEFAULT_DAYS = 30
# Default length of the list of newest events; no other job limits its events unless asked.
DEFAULT_MAX_EVENTS = 1_000_000
# Default safety buffer of the savings reports, in percent.
DEFAULT_BUFFER = 20
# Default host role excluded from the capacity reports (edge nodes).
DEFAULT_ROLE = "GATEWAY"

APP_TYPE_MR = 0
APP_TYPE_HIVE = 1
APP_TYPE_SPARK = 2
APP_TYPE_HIVE_ON_TEZ = 15
APP_TYPES = (APP_TYPE_MR, APP_TYPE_HIVE, APP_TYPE_SPARK, APP_TYPE_HIVE_ON_TEZ)


def _utc(value: datetime | str) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


@dataclass(frozen=True)
class TimeWindow:
    """A time range; explicit bounds win over a look-back from ``now``."""

    start: datetime
    end: datetime

    def __post_init__(self):
        object.__setattr__(self, "start", _utc(self.start))
        object.__setattr__(self, "end", _utc(self.end))
        if self.start > self.end:
            raise ValueError(f"window start {self.start.isoformat()} is after its end {self.end.isoformat()}")

    @classmethod
    def resolve(cls, start=None, end=None, days: int = DEFAULT_DAYS, now=None) -> "TimeWindow":
        now = _utc(now) if now is not None else REPORT_AS_OF
        end = _utc(end) if end is not None else now
        start = _utc(start) if start is not None else end - timedelta(days=days)
        return cls(start, end)


@dataclass(frozen=True)
class QueryThresholds:
    """Limits of the nine query rules; ``None`` turns a rule off.

    Rules 1-8 compare a number with the truncated limit; rule 9 compares the
    statistics flag as text.
    """

    memory_spilled: float | None = 0
    estimated_per_node_peak_memory: float | None = 2726
    memory_per_node_peak: float | None = 491
    duration: float | None = 66
    rows_produced: float | None = 10
    memory_aggregate_peak: float | None = 491
    admission_wait: float | None = 1
    hdfs_bytes_read_remote: float | None = 0
    stats_corrupt: str | None = "false"


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the tuning score: skew only, split only, both, count rank, duration rank."""

    skew: int = 8
    split: int = 12
    both: int = 22
    num_recs: int = 28
    duration: int = 30


@dataclass(frozen=True)
class CostlyAppLimits:
    """An app is costly when it ran long enough and used enough CPU or memory."""

    min_duration_ms: int = 180 * 1000
    min_vcore_seconds: int = 10_000
    min_memory_seconds: int = 1_000_000


@dataclass(frozen=True)
class EventSelection:
    """Which summary events feed an app extract.

    A ``max_events`` of 0 or less takes all. A null ``cluster`` selects nothing;
    ``all_clusters`` takes every cluster, whatever ``cluster`` says.
    """

    app_type: int
    cluster: str | None = "default"
    window: TimeWindow = field(default_factory=TimeWindow.resolve)
    max_events: int = 0
    all_clusters: bool = False
