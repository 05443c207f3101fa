"""The election results, one function per report, from DataFrames to a DataFrame."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(**params: str) -> dict[str, str]:
    """DuckDB SQL stating what each deterministic report returns, by report name.

    The statements read the election tables registered as views under their
    own names.  ``$name`` placeholders (``$photo``, ``$as_of``) are replaced
    by the keyword arguments of the same name.
    """
    out = {}
    for path in sorted(_SQL_DIR.glob("*.sql")):
        text = path.read_text(encoding="utf-8")
        for key, value in params.items():
            text = text.replace(f"${key}", value.replace("'", "''"))
        out[path.stem] = text
    return out
