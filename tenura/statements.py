"""Reference queries in DuckDB SQL, used to independently verify the Spark results.

Each package keeps its statements in a `sql` folder, one SELECT per file. A statement depends on
another by using that file's stem as a table name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_DIR = Path(__file__).parent


def build_statement(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained SELECT over the source tables, with all dependencies inlined as CTEs."""
    files = {
        path.stem: path
        for root in (SQL_DIR, *extra_dirs)
        for path in root.rglob("*.sql")
    }
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = files[current].read_text(encoding="utf-8").strip()
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])
        dependencies[current] = sorted(files.keys() & sources)
        pending += [
            source for source in dependencies[current] if source not in sql_by_name
        ]
    ctes = (
        f"{cte} AS (\n{sql_by_name[cte]}\n)"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
