"""Exceptions for expected job failures."""


class LakeError(Exception):
    """Base class for job failures caused by the input data or the state of the lake."""


class MissingDataError(LakeError):
    """A requested date partition, table or table version does not exist."""


class UnsafeOverwriteError(LakeError):
    """The directory to overwrite contains something other than previous job output."""


class InvalidFeedError(LakeError):
    """An event feed page, response or file contains no usable events."""


class InvalidExportError(LakeError):
    """The employee export has no files or contains a file with an invalid header."""


class VolumeAnomalyError(LakeError):
    """A source's row count deviates too far from that of the last published day."""


class NotConvergedError(LakeError):
    """A model's coefficients did not converge within the iteration limit."""


class VerificationError(LakeError):
    """The output failed post-write verification and was not published."""


class QueryRejectedError(LakeError):
    """The SQL is not a single read-only query on the allowed tables."""
