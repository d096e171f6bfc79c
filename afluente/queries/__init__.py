"""Predefined jobs over a directory of Parquet tables, each with the signature ``(spark, data_dir)``.

See ``tables`` for the input tables. Jobs write to a new subdirectory of the session's shared
directory, and the path is logged. For jobs whose result can be expressed in plain SQL, ``sql/``
contains an equivalent DuckDB query for independent validation.
"""

from importlib import resources


def read_validation_sql(name: str) -> str:
    """Return the contents of ``sql/<name>.sql``."""
    return (resources.files(__name__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
