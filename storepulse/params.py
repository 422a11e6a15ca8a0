"""Report parameters, their defaults and validation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

# Name terms that mark outlets the scorecard does not cover (temporary, promotion,
# display, sample, group-buy, discount, closed, special-sale, central warehouse,
# turnover stock, store room, small store room, virtual, e-commerce, official site).
DEFAULT_BLOCKED_TERMS: tuple[str, ...] = (
    "临时", "促销", "展示", "样品", "团购", "折扣", "关店", "特卖", "大仓", "周转",
    "库房", "小库", "虚拟", "电商", "官网",
)

DEFAULT_EXCLUDED_DEALERS: tuple[str, ...] = ("600003",)

DEFAULT_FROM_DATE = dt.date(2024, 6, 1)
DEFAULT_TO_DATE = dt.date(2024, 6, 30)
DEFAULT_AS_OF = dt.datetime(2025, 1, 15, 12, 0, 0)

# Days after check at which a pending document counts as overdue.
PURCHASE_LIMIT = 15
TRANSFER_LIMIT = 7

PENDING_PROGRESS = ("DD", "RG")
RECEIVABLE_PROGRESS = ("DD", "RG", "RD")

ACTIVE_LABEL = "活动"
INACTIVE_LABEL = "非活动"
NOT_LIVE_LABEL = "该时段未上线"
RENOVATING_LABEL = "装修全满"
NOT_LIVE_SENTINEL = "-0.01439323"


def _as_date(value: dt.date | str | None, name: str) -> dt.date:
    if value is None:
        raise ValueError(f"{name} is required")
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value))
    except ValueError as exc:
        raise ValueError(f"{name} is not a date: {value!r}") from exc


def _as_timestamp(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def check_window(from_date, to_date) -> tuple[dt.date, dt.date]:
    """Both ends are required dates and the window may not be reversed."""
    a = _as_date(from_date, "from_date")
    b = _as_date(to_date, "to_date")
    if a > b:
        raise ValueError(f"reversed window: {a} is after {b}")
    return a, b


@dataclass(frozen=True)
class ReportParams:
    """Parameters of the store scorecard.

    ``brand_ids`` and ``store_codes``: None means no filter, an empty list
    keeps nothing. The window is validated on construction.
    """

    from_date: dt.date = DEFAULT_FROM_DATE
    to_date: dt.date = DEFAULT_TO_DATE
    as_of: dt.datetime = DEFAULT_AS_OF
    brand_ids: Sequence[int] | None = None
    store_codes: Sequence[str] | None = None
    blocked_terms: Sequence[str] = field(default=DEFAULT_BLOCKED_TERMS)
    excluded_dealers: Sequence[str] = field(default=DEFAULT_EXCLUDED_DEALERS)
    purchase_limit: int = PURCHASE_LIMIT
    transfer_limit: int = TRANSFER_LIMIT

    def __post_init__(self) -> None:
        a, b = check_window(self.from_date, self.to_date)
        object.__setattr__(self, "from_date", a)
        object.__setattr__(self, "to_date", b)
        object.__setattr__(self, "as_of", _as_timestamp(self.as_of))
        for name in ("brand_ids", "store_codes"):
            v = getattr(self, name)
            if v is not None:
                object.__setattr__(self, name, tuple(v))
        object.__setattr__(self, "blocked_terms", tuple(self.blocked_terms))
        object.__setattr__(self, "excluded_dealers", tuple(self.excluded_dealers))

    def with_window(self, from_date, to_date) -> ReportParams:
        return replace(self, from_date=from_date, to_date=to_date)
