"""Errors that a user can fix by changing a job's input or settings."""


class PiptideError(Exception):
    """Base class for errors that jobs raise explicitly."""


class InputError(PiptideError):
    """An input is missing, is empty, or lacks a required column."""


class ModelError(PiptideError):
    """A saved model is missing, has an unknown type, or is incompatible with the input data."""


class SettingError(PiptideError):
    """A job argument or a Spark setting has an invalid value."""
