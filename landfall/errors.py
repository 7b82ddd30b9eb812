"""Exceptions raised by jobs on invalid input or unsafe operations."""


class LandfallError(Exception):
    """Base class for all errors raised by this library."""


class MissingSourceError(LandfallError):
    """A source path, country folder or label sheet does not exist."""


class EmptySourceError(LandfallError):
    """A source has no rows, either before or after cleaning."""


class ColumnError(LandfallError):
    """A required column is missing, or an input column is not in the target schema."""


class UnsafeTargetError(LandfallError):
    """Writing to the target would destroy the input or unrelated files."""


class LoadError(LandfallError):
    """A load cannot be completed as requested; none of its data was committed."""


class SettingError(LandfallError):
    """The Spark session is missing a setting required to run on a cluster."""
