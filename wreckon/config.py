"""Report parameters shared by every job: the state, the years and the period labels."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ReportConfig:
    """Which state is reported and which years make up the periods.

    A period is either one year (``'2016'``) or the span of all configured years
    (``'2016-2019'``); incidents outside the years count in no period.

    ``incidents`` is the folder of a stored incident table (see ``prepare.run_preparation``).
    Reports then read it instead of preparing the raw feed again.
    """

    state: str = "CA"
    years: tuple[int, ...] = (2016, 2017, 2018, 2019)
    incidents: str | None = None

    @property
    def all_years_label(self) -> str:
        return f"{self.years[0]}-{self.years[-1]}"

    @property
    def periods(self) -> list[str]:
        return [str(y) for y in self.years] + [self.all_years_label]

    def years_of(self, period: str) -> list[int]:
        """The years a period label covers; raises on an unknown label."""
        if period == self.all_years_label:
            return list(self.years)
        if period.isdigit() and int(period) in self.years:
            return [int(period)]
        raise ValueError(f"unknown period {period!r}; expected one of {self.periods}")

    def with_state(self, state: str) -> "ReportConfig":
        return replace(self, state=state)


DEFAULT = ReportConfig()
