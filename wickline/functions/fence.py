"""Block predicate pushdown so that expensive expressions are not evaluated twice."""

from __future__ import annotations

from collections.abc import Mapping


def pushdown_barrier(columns: Mapping[str, str]) -> str:
    """Return a select expression that produces the named columns and blocks pushdown of filters on them.

    Spark pushes a filter below a plain projection by duplicating the expressions it references,
    but does not push it below a generator.
    """
    return f"inline(array(struct({', '.join(f'{sql} AS {name}' for name, sql in columns.items())})))"
