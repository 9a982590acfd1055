"""Exceptions raised by shelfmark jobs."""


class ShelfmarkError(Exception):
    """Base class for all shelfmark exceptions."""


class SchemaMismatch(ShelfmarkError):
    """A DataFrame's columns or types don't match the table's declared schema."""


class KeyViolation(ShelfmarkError):
    """A key column contains null or duplicate values."""


class AmbiguousLookup(ShelfmarkError):
    """Multiple lookup rows match a single row in the target table."""


class MissingTable(ShelfmarkError, KeyError):
    """The requested table doesn't exist in the catalogue, namespace or export."""

    def __str__(self) -> str:
        return self.args[0]


class IncompleteExport(ShelfmarkError):
    """The record counts in an export's files don't match its manifest."""


class ConcurrentCommit(ShelfmarkError):
    """Another writer committed a version newer than this writer's base version."""


class SharedDirectoryNotConfigured(ShelfmarkError):
    """No shared directory accessible to all cluster nodes is configured."""
