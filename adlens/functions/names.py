"""Column names that do not clash with those of a caller's table."""

from __future__ import annotations

from collections.abc import Iterable


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores in front until no name in ``taken`` equals it; case does not matter."""
    lower = {t.lower() for t in taken}
    while name.lower() in lower:
        name = f"_{name}"
    return name
