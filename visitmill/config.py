"""Batch job configuration: which export files to read and which reports to write."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from datetime import date, timedelta


def parse_day(text: str) -> date:
    """Parse a date in ``yyyyMMdd`` format."""
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{8}", text):
        raise ValueError(f"expected a date written as yyyyMMdd, got {text!r}")
    return date(int(text[:4]), int(text[4:6]), int(text[6:]))


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of local dates from ``start`` to ``stop``."""

    start: date
    stop: date

    def __post_init__(self) -> None:
        if self.stop < self.start:
            raise ValueError(
                f"the stop date {self.stop} lies before the start date {self.start}"
            )

    def days(self) -> list[date]:
        return [
            self.start + timedelta(days=offset)
            for offset in range((self.stop - self.start).days + 1)
        ]

    def __str__(self) -> str:
        return f"{self.start:%Y%m%d}to{self.stop:%Y%m%d}"


@dataclass(frozen=True)
class JobConfig:
    """Settings for a report run: the export ``folder``, the dates to load and the report groups to write."""

    dates: DateRange
    daily: bool
    monthly: bool
    folder: str

    @classmethod
    def from_json(cls, text: str) -> JobConfig:
        """Parse a JSON object with ``start_date``, ``stop_date``, ``daily``, ``monthly`` and ``folder``."""
        values = json.loads(text)
        expected_types = {
            "start_date": str,
            "stop_date": str,
            "daily": bool,
            "monthly": bool,
            "folder": str,
        }
        for key, expected_type in expected_types.items():
            if not isinstance(values, dict) or not isinstance(
                values.get(key), expected_type
            ):
                raise ValueError(
                    f"the job config needs {key!r} of type {expected_type.__name__}"
                )
        dates = DateRange(
            parse_day(values["start_date"]), parse_day(values["stop_date"])
        )
        return cls(dates, values["daily"], values["monthly"], values["folder"])
