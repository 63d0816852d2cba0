"""Plain SQL statements of what several jobs return, used to test the jobs.

Each ``<name>.sql`` file states one job's result over the raw tables,
registered as views under their table names. A file may start with
``-- uses: a, b`` to prepend shared definitions (``_a.sql``, ``_b.sql``) as
common table expressions.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def statement(name: str) -> str:
    """The full statement for ``name``, shared definitions included."""
    body = _text(name)
    first = body.splitlines()[0] if body else ""
    if not first.startswith("-- uses:"):
        return body
    parts = [p.strip() for p in first[len("-- uses:"):].split(",") if p.strip()]
    ctes = ",\n".join(_text(f"_{p}").strip() for p in parts)
    rest = "\n".join(body.splitlines()[1:]).strip()
    if rest.upper().startswith("WITH "):
        rest = rest[5:]
        return f"WITH {ctes},\n{rest}"
    return f"WITH {ctes}\n{rest}"
