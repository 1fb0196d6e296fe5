"""Exceptions raised when a job cannot continue safely."""


class AdweaveError(Exception):
    """Base class for all adweave exceptions."""


class SettingsError(AdweaveError):
    """The settings are incomplete or conflict with each other."""


class NoSourcesError(AdweaveError):
    """No raw table matches a report's name pattern."""


class DuplicateKeyError(AdweaveError):
    """The rows to be written to a keyed table contain duplicate keys."""


class TableStateError(AdweaveError):
    """The stored data is not in a state that a job can safely use or overwrite."""
