"""DuckDB reference queries for jobs with exact results, used to validate them on small tables.

Each query is a file in the `sql` directory next to its job. It reads the input tables as views of
the same name, and `{{name}}` includes another SQL file.
"""

import re
from importlib.resources import files

_SQL_FOLDERS = ("plans", "streaming")


def load_statement(name: str) -> str:
    """Load the named SQL file and recursively expand its includes."""
    for folder in _SQL_FOLDERS:
        sql_file = files("rare_events") / folder / "sql" / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return re.sub(r"\{\{(\w+)\}\}", lambda match: load_statement(match[1]), sql)
    raise KeyError(f"There is no statement named {name}.")
