"""DataFrame-to-DataFrame operators.

Some operators ship a DuckDB statement of the same result (``<name>.sql`` beside the
module), written independently of the Spark plan; the tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement of operator ``name`` over tables registered under their names."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
