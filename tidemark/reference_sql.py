"""Reference SQL kept beside the code it checks.

Some queries ship a ``<name>.sql`` file next to their module: the same
result written as plain relational SQL (``DISTINCT ON``, semi joins) over
views named after the stored tables.  Tests run it in DuckDB and compare.
"""

from __future__ import annotations

from importlib.resources import files


def load(package: str, name: str) -> str:
    """Text of ``<name>.sql`` in ``package`` (e.g. ``tidemark.operators``)."""
    return files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
