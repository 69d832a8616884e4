"""Errors that a job raises about its inputs, its target or its session."""


class OncostageError(Exception):
    """A problem that the person running the job can fix."""


class InputError(OncostageError):
    """An input or a parameter is missing or unusable."""


class TargetError(OncostageError):
    """The table to be written can't take the write."""
