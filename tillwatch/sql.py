"""Reference SQL of the jobs, for testing them against an independent engine.

Each ``<name>.sql`` file beside a job's code holds DuckDB SQL that states what
the job returns, over the raw tables ``shop_dimensions``, ``transactions`` and
``test_purchases``. The typing of the raw inputs is shared by all of them and
lives in ``operators/typed_inputs.sql``, a list of common table expressions
that each body continues.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("tillwatch.operators",)


def _read(name: str) -> str | None:
    for pkg in _PACKAGES:
        ref = resources.files(pkg).joinpath(f"{name}.sql")
        if ref.is_file():
            return ref.read_text()
    return None


def has_reference_sql(name: str) -> bool:
    return _read(name) is not None


def reference_sql(name: str) -> str:
    """Full DuckDB query for job ``name``: shared typed inputs, then the body."""
    body = _read(name)
    if body is None:
        raise KeyError(f"no reference SQL for {name!r}")
    prefix = _read("typed_inputs")
    return prefix.rstrip() + "\n" + body.strip() + "\n"
