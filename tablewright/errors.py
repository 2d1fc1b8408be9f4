"""Exceptions that callers can catch and handle."""


class TablewrightError(Exception):
    """Base class for all tablewright exceptions."""


class ConfigurationError(TablewrightError):
    """Raised when the session is missing a setting that the job requires."""


class InputError(TablewrightError):
    """Raised when an input is missing or does not have the expected structure."""


class IntegrityError(TablewrightError):
    """Raised when tables violate their declared constraints. ``violations`` maps (table, rule) to a row count."""

    def __init__(self, violations: dict[tuple[str, str], int]):
        self.violations = violations
        details = "; ".join(
            f"{table}: {rule} ({count})"
            for (table, rule), count in sorted(violations.items())
        )
        super().__init__(f"constraints are broken: {details}")


class PublishError(TablewrightError):
    """Raised when a target cannot be written. The target is left unchanged."""
