"""Exceptions that abort a job. No new ledger version is committed when one is raised."""


class RollbookError(Exception):
    """Base class for all Rollbook errors."""


class InvalidInput(RollbookError):
    """An input is missing required columns or is invalid as a whole."""


class UntaggedFeed(InvalidInput):
    """The first feed file is missing the tag that the legacy rules require."""


class ReviewUnchanged(RollbookError):
    """An assessment was requested, but reviewers have not changed the ledger."""


class NoSuchVersion(RollbookError):
    """A table has no committed version, or the requested version does not exist."""


class VersionConflict(RollbookError):
    """A table has been modified since this job's base version."""
