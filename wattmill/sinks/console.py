"""Iterate over or print rows on the driver, fetching one partition at a time."""

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.functions.json_text import to_json_with_nulls


def iter_dicts(df: DataFrame) -> Iterator[dict[str, Any]]:
    """Yield each row as a plain dictionary."""
    for row in df.toLocalIterator():
        yield row.asDict(recursive=True)


def print_rows(df: DataFrame) -> None:
    """Print each row as one line of JSON."""
    for row in iter_dicts(df.select(to_json_with_nulls(F.struct("*")).alias("line"))):
        print(row["line"])
