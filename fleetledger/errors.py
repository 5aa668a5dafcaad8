"""Exceptions raised by fleetledger jobs."""


class FleetLedgerError(Exception):
    """Base class for all errors raised by this package."""


class ConfigurationError(FleetLedgerError):
    """A required setting is missing."""


class EmptyFeedError(FleetLedgerError):
    """A feed required by a report has no rows."""

    def __init__(self, feed: str):
        super().__init__(f"feed {feed} has no rows")
        self.feed = feed


class MissingFieldError(FleetLedgerError):
    """A feed is missing a field required by a report."""

    def __init__(self, feed: str, field: str):
        super().__init__(f"feed {feed} lacks the field {field}")
        self.feed = feed
        self.field = field


class OutputExistsError(FleetLedgerError):
    """The target snapshot or table version already exists."""


class LoginError(FleetLedgerError):
    """A database or the paginated API was unreachable or rejected the credentials."""


class IncompleteDownloadError(FleetLedgerError):
    """Some feeds could not be fully downloaded from the API."""


class TableReadError(FleetLedgerError):
    """A table could not be read."""

    def __init__(self, table: str, reason: str):
        super().__init__(f"cannot read table {table}: {reason}")
        self.table = table


class ModelError(FleetLedgerError):
    """A model cannot be fitted to the data."""
