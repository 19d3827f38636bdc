"""Parse a CSV line with a variable number of fields.

Spark's ``from_csv`` requires a fixed number of fields and converts empty ones to null, but raw
lines must be published to the topic with their values unchanged.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma, an optional quoted part (group 1), and unquoted text up to the next comma (group 2).
# Possessive quantifiers keep Java's regex engine from recursing on long fields.
_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"?+)?+([^,]*+)'


def csv_fields(line: Column) -> Column:
    """Split ``line`` into an array of unquoted, untrimmed strings.

    A field that starts with a double quote is quoted up to the next unescaped quote or the end of
    the line; within it, a quote is escaped by doubling. Other quotes and backslashes are literal.
    An empty line yields an empty array.
    """
    prefixed_line = F.concat(F.lit(","), line)
    parsed_fields = F.zip_with(
        F.regexp_extract_all(prefixed_line, F.lit(_FIELD_PATTERN), 1),
        F.regexp_extract_all(prefixed_line, F.lit(_FIELD_PATTERN), 2),
        lambda quoted, unquoted: F.concat(
            F.replace(quoted, F.lit('""'), F.lit('"')), unquoted
        ),
    )
    return (
        F.when(line == "", F.array())
        .when(line.contains('"'), parsed_fields)
        .otherwise(F.split(line, ","))
    )
