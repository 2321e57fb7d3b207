"""Text sources: line tables and raw text files as corpus lines.

A corpus line is identified by ``(path, byte_offset)``. Loaders may deliver a
line more than once; every copy is identical, so one row per key is kept.
The document of a line is the base name of its file, so equal base names in
different folders form one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.functions.tokenize import tokens


def base_name(path: str | Column) -> Column:
    """Everything after the last ``/`` of a path."""
    col = F.col(path) if isinstance(path, str) else path
    return F.substring_index(col, "/", -1)


def corpus_lines(text_lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct non-NULL lines of a line table as ``(path, byte_offset, doc, line)``.

    Rows repeating a ``(path, byte_offset)`` are exact copies in every column,
    so a plain ``distinct`` over the selected columns keeps one of each. It
    is deterministic, which lets Spark reuse the de-duplicated lines' shuffle
    wherever a job reads them twice, and it runs as a hash aggregation. The
    shuffle is on the full key, which spreads even a file holding a large
    share of all lines over every partition. Since it is on the key alone, results
    per line need no further shuffle.
    """
    cols = ["path", "byte_offset", "line", *extra]
    lines = text_lines.where(F.col("line").isNotNull()).select(*cols).repartition("path", "byte_offset").distinct()
    return lines.select("path", "byte_offset", base_name("path").alias("doc"), "line", *extra)


def corpus_line_sizes(text_lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Tokens of each distinct non-NULL line: ``(path, byte_offset, doc, n_tokens)``.

    Copies of a line are identical, so tokens are counted first and only the
    numbers are shuffled to drop the copies.
    """
    n = F.size(tokens("line", mode)).cast("long").alias("n_tokens")
    sizes = text_lines.where(F.col("line").isNotNull()).select("path", "byte_offset", n).distinct()
    return sizes.withColumn("doc", base_name("path"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, blank lines included: ``(line)``."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def read_lines_with_file(spark: SparkSession, path: str, in_parts: bool = False) -> DataFrame:
    """Lines with their file: ``(path, doc, line)``.

    ``doc`` is the URL-decoded base name of the file, so equal names in
    different folders are one document. With ``in_parts``, every document is a
    folder of part files, as Spark writes a large text, and ``doc`` is the
    folder's name; of ``doc=tale.txt`` only the value counts.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )
    name = _url_decoded(F.col("file_name"))
    if in_parts:  # Spark itself escapes some characters in the folders of partition values
        name = _url_decoded(_url_decoded(F.regexp_extract("file_path", "([^/=]*=)?([^/]*)/[^/]*$", 2)))
    return raw.select(_url_decoded(F.col("file_path")).alias("path"), name.alias("doc"), "line")


def _url_decoded(name: Column) -> Column:
    # File metadata names are URL-encoded; protect '+' so it is not read as a space.
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
