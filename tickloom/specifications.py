"""What the jobs return, stated a second time as plain DuckDB SQL; the tests compare the two.

The statements lie in ``sql`` folders beside the jobs, each named for what it computes. A statement may select from
another one by that name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def get_statement_names() -> set[str]:
    """The names of all statements."""
    return set(_load_statements())


def build_specification_query(name: str, **replaced: str) -> str:
    """One self-contained query over the input tables, with the given statements in place of their namesakes."""
    statements = _load_statements() | replaced
    needs = {}
    pending = [name]
    while pending:
        current = pending.pop()
        needs[current] = sorted(
            set(re.findall(r"(?:FROM|JOIN)\s+(\w+)", statements[current]))
            & statements.keys()
        )
        pending += [used for used in needs[current] if used not in needs]
    parts = [
        f"{part} AS MATERIALIZED (\n{statements[part]})"
        for part in TopologicalSorter(needs).static_order()
    ]
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM {name}"
