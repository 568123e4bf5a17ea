"""Exceptions and validation helpers for invalid job input and incomplete output."""

from collections.abc import Collection, Iterable


class InputError(ValueError):
    """A setting, table, column, rule or parameter is missing or invalid."""


class MissingTableError(InputError):
    """A required table is missing from the source."""


class IncompleteRunError(RuntimeError):
    """A run's stored output does not match what it was expected to write."""


def require_positive(**parameters: float) -> None:
    """Raise :class:`InputError` if any keyword argument is zero or negative."""
    for name, value in parameters.items():
        if value <= 0:
            raise InputError(f"{name} must be above zero, not {value}")


def require_known(label: str, values: Iterable, allowed: Collection) -> None:
    """Raise :class:`InputError` for values not in ``allowed``, listing them and the choices."""
    unknown = [value for value in values if value not in allowed]
    if unknown:
        raise InputError(
            f"unknown {label} {unknown}; expected one of {sorted(allowed)}"
        )
