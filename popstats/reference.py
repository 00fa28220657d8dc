"""Reference SQL texts that state what a query returns.

Some queries ship a ``<name>.sql`` file beside their code. The text is plain
SQL over the stored tables (registered under their table names) and is
used by the test suite, run in DuckDB, to check the Spark result.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("popstats.analyses", "popstats.plans", "popstats.streaming")


def _files():
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                yield entry.name[: -len(".sql")], entry


def reference_sql_names() -> list[str]:
    """Names of the queries that have a reference SQL text."""
    return sorted(name for name, _ in _files())


def reference_sql(name: str) -> str:
    """The reference SQL text of one query."""
    for found, entry in _files():
        if found == name:
            return entry.read_text()
    raise KeyError(name)
