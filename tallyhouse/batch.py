"""Run metadata: batch number, business date and start time."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

DEFAULT_ETL_NR = 0


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Batch:
    """Run metadata for audit rows. The timestamp is captured once, so all rows share it."""

    etl_nr: int = DEFAULT_ETL_NR
    run_date: date = field(default_factory=lambda: _utc_now().date())
    recorded_at: datetime = field(default_factory=_utc_now)

    @property
    def load_nr(self) -> int | None:
        """The idempotency key for table loads, or None for unnumbered runs, which always load."""
        return None if self.etl_nr == DEFAULT_ETL_NR else self.etl_nr


# The batch for the initial full load from the source systems.
INITIAL_LOAD_BATCH = Batch(20250916001, date(2025, 9, 16), datetime(2025, 9, 16))
