"""Audit configuration."""

from dataclasses import dataclass
from datetime import date

COLLAPSE_MODES = ("month", "stride")


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of gas days."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the window ends on {self.end}, before it starts on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start}/{self.end}"

    @classmethod
    def parse(cls, interval: str) -> "DateWindow":
        return cls(*map(date.fromisoformat, interval.split("/")))

    @property
    def first_month(self) -> date:
        return self.start.replace(day=1)

    @property
    def n_months(self) -> int:
        """Number of calendar months in the window, including partial months."""
        return (
            12 * (self.end.year - self.start.year)
            + self.end.month
            - self.start.month
            + 1
        )


@dataclass(frozen=True)
class Settings:
    """Audit scope and scoring parameters.

    Attributes:
        window: The range of gas days to audit.
        threshold: The minimum squared correlation required to confirm a mapping.
        run_date: The date recorded on new verdicts. It is not read from the system clock, so a
            restart after midnight writes the same lines.
        analysts: The allow list of analysts who may own a pipe.
        seed: The random seed for all sampling, searches and models.
        collapse: How the reconcile stage aggregates a plant's locations: by ``month``, or by
            ``stride`` to reproduce legacy scores. Results differ if a location has missing months.
    """

    window: DateWindow = DateWindow(date(2014, 1, 1), date(2018, 5, 31))
    threshold: float = 0.5
    run_date: date = date(2020, 1, 31)
    analysts: tuple[str, ...] = (
        "analyst_0",
        "analyst_1",
        "analyst_2",
        "analyst_3",
        "analyst_4",
    )
    seed: int = 7
    collapse: str = "month"

    def __post_init__(self) -> None:
        if not 0 <= self.threshold <= 1:
            raise ValueError(
                f"the threshold must lie from 0 to 1, not at {self.threshold}"
            )
        if self.collapse not in COLLAPSE_MODES:
            raise ValueError(
                f"the collapse must be one of {COLLAPSE_MODES}, not {self.collapse!r}"
            )


STANDARD = Settings()
