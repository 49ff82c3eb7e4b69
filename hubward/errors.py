"""Errors for malformed input and invalid parameters."""


class MalformedLinesError(ValueError):
    """Raised when a line cannot be parsed in strict mode."""

    def __init__(self, file_name: str, line: str, reason: str):
        super().__init__(f"bad line in {file_name} ({reason}): {line!r}")


def require_at_least(minimum: float, **parameters: float) -> None:
    for name, value in parameters.items():
        if not value >= minimum:
            raise ValueError(f"{name} must be at least {minimum}, not {value}")
