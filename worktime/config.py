"""Report parameters and connection settings."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

_TIME_OF_DAY = re.compile(r"^(\d{2}):(\d{2}):(\d{2})$")


@dataclass(frozen=True)
class Params:
    """Tunable constants of the attendance rules.

    shift_start: wall-clock time of day after which a first sample is late.
    min_idle_samples: shortest run of inactive samples that counts as idle.
    sample_minutes: minutes one sample stands for.
    days: divisor of the average-hours report (a fixed period length).
    working_days: days from which leave is counted; None takes the dates in the log.
    """

    shift_start: str = "09:00:00"
    min_idle_samples: int = 6
    sample_minutes: int = 5
    days: int = 6
    working_days: int | None = None

    def __post_init__(self):
        shift_seconds(self.shift_start)
        if int(self.min_idle_samples) < 1:
            raise ValueError("min_idle_samples must be at least 1")
        if int(self.sample_minutes) <= 0:
            raise ValueError("sample_minutes must be positive")
        if int(self.days) <= 0:
            raise ValueError("days must be positive")

    @property
    def shift_seconds(self) -> int:
        return shift_seconds(self.shift_start)


def shift_seconds(shift_start: str) -> int:
    """Seconds after midnight of an ``HH:mm:ss`` time of day; errors on anything else."""
    m = _TIME_OF_DAY.match(shift_start or "")
    if not m:
        raise ValueError(f"shift_start must be HH:mm:ss, got {shift_start!r}")
    h, mi, s = (int(x) for x in m.groups())
    if h > 23 or mi > 59 or s > 59:
        raise ValueError(f"shift_start is not a valid time of day: {shift_start!r}")
    return h * 3600 + mi * 60 + s


@dataclass(frozen=True)
class JdbcSettings:
    """Where a table lives in a database reached over JDBC.

    Reads are split into ``num_partitions`` ranges of ``partition_column``
    (numeric, date or timestamp) between ``lower_bound`` and ``upper_bound``;
    rows outside the bounds still land in the first or last range.
    """

    url: str
    table: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    partition_column: str | None = None
    lower_bound: str | None = None
    upper_bound: str | None = None
    num_partitions: int | None = None
    fetchsize: int = 10000
    batchsize: int = 10000
    extra: dict = field(default_factory=dict)

    def __post_init__(self):
        if not self.url or not str(self.url).strip():
            raise ValueError("JDBC url is required")
        if not self.table or not str(self.table).strip():
            raise ValueError("JDBC table is required")
        ranged = [self.partition_column, self.lower_bound, self.upper_bound, self.num_partitions]
        if any(v is not None for v in ranged) and not all(v is not None for v in ranged):
            raise ValueError(
                "partition_column, lower_bound, upper_bound and num_partitions go together"
            )

    @classmethod
    def from_conf(cls, conf, prefix: str) -> "JdbcSettings":
        """Build settings from a mapping or a Spark ``RuntimeConfig``.

        Keys are ``<prefix>.url``, ``<prefix>.table``, ``<prefix>.user``,
        ``<prefix>.password``, ``<prefix>.driver``, ``<prefix>.partitionColumn``,
        ``<prefix>.lowerBound``, ``<prefix>.upperBound``, ``<prefix>.numPartitions``.
        """

        def get(key):
            full = f"{prefix}.{key}"
            if hasattr(conf, "get") and not isinstance(conf, dict):
                return conf.get(full, None)
            return conf.get(full)

        n = get("numPartitions")
        return cls(
            url=get("url"),
            table=get("table"),
            user=get("user"),
            password=get("password"),
            driver=get("driver"),
            partition_column=get("partitionColumn"),
            lower_bound=get("lowerBound"),
            upper_bound=get("upperBound"),
            num_partitions=int(n) if n is not None else None,
        )

    def options(self) -> dict:
        opts = {"url": self.url, "dbtable": self.table, "fetchsize": str(self.fetchsize),
                "batchsize": str(self.batchsize),
                "preferTimestampNTZ": "true"}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        if self.partition_column is not None:
            opts.update(partitionColumn=self.partition_column, lowerBound=str(self.lower_bound),
                        upperBound=str(self.upper_bound), numPartitions=str(self.num_partitions))
        opts.update({k: str(v) for k, v in self.extra.items()})
        return opts
