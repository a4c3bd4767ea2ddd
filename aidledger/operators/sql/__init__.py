"""DuckDB statements of what some jobs return, written from the accounting rules.

Each ``<job>.sql`` file runs over the input tables registered as views under
their own names and returns the rows the job of the same name must return.
Steps several statements share (the deflator build) live in ``.inc`` files
that a statement pulls in with a ``-- @include <file>`` line.
The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


INCLUDE = "-- @include "


def _expand(text: str) -> str:
    """Replace ``-- @include <file>`` lines with that file's text (shared WITH steps)."""
    lines = []
    for line in text.splitlines():
        if line.startswith(INCLUDE):
            included = resources.files(__name__).joinpath(line[len(INCLUDE):].strip()).read_text(encoding="utf-8")
            lines.append(_expand(included))
        else:
            lines.append(line)
    return "\n".join(lines) + "\n"


def statements() -> dict[str, str]:
    """Job name -> SQL text, for every statement in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = _expand(entry.read_text(encoding="utf-8"))
    return dict(sorted(out.items()))
