"""Exceptions that callers can handle."""


class RoadlensError(Exception):
    """Base class for all errors explicitly raised by this library."""


class MissingInputError(RoadlensError, FileNotFoundError):
    """A required feed, folder or stored table is missing or only partially written."""


class MissingColumnError(RoadlensError):
    """The files of an input or stored table are missing a column declared in its schema."""


class DeliveryConflictError(RoadlensError):
    """A delivery number is already in use for different content."""


class BuildError(RoadlensError):
    """A table failed to build. The original exception is chained as the cause."""


class TooFewPointsError(RoadlensError, ValueError):
    """There are fewer distinct points than requested clusters."""
