"""Word count over lines of text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.session import new_output_path, materialize
from wattmill.sources.tables import read_raw_table


def split_into_lines(texts: DataFrame) -> DataFrame:
    """Split each ``text`` into one row per ``line``, treating LF, CRLF and CR as line endings."""
    line_feed = F.lit("\n")
    normalized = F.replace(
        F.replace("text", F.lit("\r\n"), line_feed), F.lit("\r"), line_feed
    )
    line_arrays = texts.select(F.split(normalized, "\n").alias("pieces"))
    # Drop the last element if it is empty, so a trailing newline does not add a line.
    n_lines = F.array_size("pieces") - (F.element_at("pieces", -1) == "").cast("int")
    return line_arrays.select(F.explode(F.slice("pieces", 1, n_lines)).alias("line"))


def count_words(lines: DataFrame) -> DataFrame:
    """Count occurrences of each ``word``. Lines are split on every space, so a word may be empty."""
    words = lines.select(F.explode(F.split("line", " ")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def write_word_counts(lines: DataFrame, output_path: str) -> DataFrame:
    """Write one ``word: count`` line per word, and return the counts."""
    counts = materialize(count_words(lines))
    counts.select(F.concat_ws(": ", "word", "n")).write.text(output_path)
    return counts


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the space-separated words in all documents, and write the counts as text."""
    lines = split_into_lines(read_raw_table(spark, data_dir, "documents"))
    return write_word_counts(lines, new_output_path(spark, "word-counts"))
