"""Custom exceptions for expected job failures."""


class RoadtollError(Exception):
    """Base class for errors raised when a job cannot run with the given inputs or configuration."""


class MissingInputError(RoadtollError):
    """An input folder or stored table is missing or only partially written."""


class MissingColumnError(RoadtollError):
    """A table is missing a required column."""


class UnreadableValueError(RoadtollError):
    """A table contains values that cannot be parsed as their declared types."""


class UnsafeOverwriteError(RoadtollError):
    """An output path contains something other than a previously written table and will not be overwritten."""


class WarehouseLockedError(RoadtollError):
    """Another job holds the warehouse's write lease."""
