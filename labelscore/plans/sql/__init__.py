"""Plain SQL statements of what some jobs return, over the named tables as
views.  They are written for DuckDB and serve as an independent statement
of each job's result in tests."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Job name -> SQL text, one ``<job>.sql`` file per job.

    A statement may use another job's result as ``{{name}}``, which is
    replaced by that job's statement as a parenthesised subquery."""
    raw = {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}

    def expand(name: str, seen: tuple[str, ...] = ()) -> str:
        text = raw[name]
        for other in raw:
            token = "{{" + other + "}}"
            if token in text:
                if other in seen:
                    raise ValueError(f"statements refer to each other: {seen + (other,)}")
                text = text.replace(token, "(" + expand(other, seen + (other,)) + ")")
        return text

    return {name: expand(name, (name,)) for name in raw}
