"""What the queries return, stated in DuckDB SQL over the input tables. The tests compare the two.

A file is named after its query. One named `<query>.exact.sql` states only the columns that are
not left open, such as generated ids and prose. Files starting with an underscore hold table
expressions that several statements share. All assume a session in UTC.
"""

import re
from importlib.resources import files


def _read_sql_files() -> dict[str, str]:
    found = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in found
    }


def names() -> list[str]:
    return sorted(name for name in _read_sql_files() if not name.startswith("_"))


def get_statement(name: str) -> str:
    return prepend_shared_ctes(_read_sql_files()[name])


def prepend_shared_ctes(query: str) -> str:
    """A query, preceded by the shared table expressions that it uses."""
    shared = {
        name[1:]: text
        for name, text in sorted(_read_sql_files().items())
        if name.startswith("_")
    }

    def needed_by(text: str) -> list[str]:
        direct = (
            name for name in shared if re.search(rf"(?:FROM|JOIN|,) {name}\b", text)
        )
        return [name for used in direct for name in [*needed_by(shared[used]), used]]

    definitions = ",\n".join(
        f"{name} AS (\n{shared[name]})" for name in dict.fromkeys(needed_by(query))
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if definitions else query
