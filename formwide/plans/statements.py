"""Load the plain SQL equivalent of a job.

A file may start with ``-- uses: a, b`` to declare dependencies on other files whose results it selects from.
"""

from collections.abc import Iterable
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def list_statement_files(extra_folders: Iterable[Path] = ()) -> dict[str, Path]:
    """Map statement names to the SQL files under this package and ``extra_folders``."""
    folders = [Path(__file__).parent, *extra_folders]
    return {
        path.stem: path for folder in folders for path in sorted(folder.rglob("*.sql"))
    }


def load_statement(name: str, extra_folders: Iterable[Path] = ()) -> str:
    """Return a self-contained query over the study's tables, with its dependencies inlined as CTEs."""
    paths = list_statement_files(extra_folders)
    cte_bodies: dict[str, str] = {}

    def add_cte(statement_name: str) -> None:
        body = paths[statement_name].read_text(encoding="utf-8")
        if body.startswith(_USES_DIRECTIVE):
            first_line, _, body = body.partition("\n")
            for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        cte_bodies.setdefault(statement_name, body)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
