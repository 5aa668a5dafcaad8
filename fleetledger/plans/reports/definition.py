"""Report definitions, used for both landed tables and the response pages of a single run."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetledger.plans.reports.template import apply_template
from fleetledger.sources.tables import Tables

# Every report requires this field.
REQUIRED_BASE_FIELD = "hardware.serial_number"


@dataclass(frozen=True)
class Lookup:
    """A lookup that enriches hardware rows, and the conditions for applying it.

    A condition is either ``feed`` (the feed is non-empty) or ``feed.column`` (its records contain
    that field). The lookup is skipped unless all ``used_if`` conditions are met and the
    ``derived_rows`` table, if given, is non-empty. If the lookup applies but a ``needs`` condition
    fails, the report cannot be built.
    """

    feed: str
    columns: tuple[str, ...]
    used_if: tuple[str, ...]
    needs: tuple[str, ...] = ()
    derived_rows: Callable[[Tables], DataFrame] | None = None


@dataclass(frozen=True)
class ReportDefinition:
    """The feeds, joins and column mapping of an asset report.

    ``join`` takes the feeds and whether to use null-safe joins, and returns hardware enriched with
    the lookup columns. The product id comes from the first of ``product_columns``; the second is a
    fallback only when the first column is missing from hardware, never for individual nulls.
    ``tie_breakers`` distinguish report rows that come from the same hardware row.
    """

    label: str
    feeds: tuple[str, ...]
    lookups: tuple[Lookup, ...]
    join: Callable[[Tables, bool], DataFrame]
    product_columns: tuple[str, str]
    sources: Mapping[str, str]
    tie_breakers: tuple[str, ...] = ()

    def build(self, feeds: Tables, nulls_match: bool = True) -> DataFrame:
        """Build the report from landed feeds, keeping ``arrival_no`` and ``customer_id``."""
        passthrough_columns = ["arrival_no", *self.tie_breakers, "customer_id"]
        return apply_template(
            self.join(feeds, nulls_match), self.sources, passthrough_columns
        )
