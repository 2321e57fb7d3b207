"""A positional word index, and phrase search on it.

The lines of a corpus are dealt into blocks of about ``BLOCK_LINES`` and numbered
within their block. The index has one row per word and block, so the places of a
frequent word span many rows. A place is the line's number in its upper half and
the token's position in its lower half; a row stores its first place and the
distances of all others from it. Tokens of one line always lie in one block, so a
phrase is found by intersecting the places of its words block by block.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkgraph.functions.tokenize import tokens

BLOCK_LINES = 8192


def write_position_index(lines: DataFrame, folder: str, mode: str = "space", block_lines: int = BLOCK_LINES) -> None:
    """Index corpus lines ``(path, byte_offset, line)`` in a new ``folder``.

    ``places`` holds ``(word, block, first, after)``, sorted by word so that a
    search reads only the parts with its words, and ``lines`` says which line a
    block's numbers stand for.
    """
    blocks = lines.count() // block_lines + 1
    by_block = Window.partitionBy("block").orderBy("path", "byte_offset")
    dealt = lines.withColumn("block", F.pmod(F.xxhash64("path", "byte_offset"), F.lit(blocks)))
    numbered = dealt.withColumn("number", F.row_number().over(by_block).cast("long"))
    numbered.select("block", "number", "path", "byte_offset").write.parquet(f"{folder}/lines")
    found = numbered.select("block", "number", F.posexplode(tokens("line", mode)).alias("pos", "word"))
    place = F.shiftleft("number", 32) + F.col("pos")
    rows = found.groupBy("word", "block").agg(F.sort_array(F.collect_list(place)).alias("places"))
    rows = rows.select("word", "block", F.col("places")[0].alias("first"), F.expr("transform(places, p -> p - places[0])").alias("after"))
    rows.repartitionByRange("word", "block").sortWithinPartitions("word", "block").write.parquet(f"{folder}/places")


def find_phrases(spark: SparkSession, folder: str, phrases: Iterable[str], mode: str = "space") -> DataFrame:
    """``(phrase, path, byte_offset, pos)`` of every place where one of ``phrases`` stands, from the index alone.

    Phrases are split like lines; one without tokens is found nowhere, and one
    given twice counts once. Overlapping occurrences all count.
    """
    asked = spark.createDataFrame([(p,) for p in sorted(set(phrases))], "phrase string").withColumn("words", tokens("phrase", mode))
    asked = asked.select("phrase", F.size("words").alias("n"), F.posexplode("words").alias("k", "word"))
    words = [r.word for r in asked.select("word").distinct().collect()]
    places = spark.read.parquet(f"{folder}/places").where(F.col("word").isin(words))
    # The list of phrases comes from the caller and is small beside any index.
    starts = places.join(F.broadcast(asked), "word").select("phrase", "n", "block", F.expr("transform(after, a -> first + a - k)").alias("starts"))
    met = starts.groupBy("phrase", "n", "block").agg(F.collect_list("starts").alias("all")).where(F.size("all") == F.col("n"))
    common = F.expr("aggregate(all, all[0], (found, more) -> array_intersect(found, more))")
    hits = met.select("phrase", "block", F.explode(common).alias("place"))
    hits = hits.select("phrase", "block", F.shiftright("place", 32).alias("number"), F.expr("cast(place & 4294967295 as int)").alias("pos"))
    return hits.join(spark.read.parquet(f"{folder}/lines"), ["block", "number"]).select("phrase", "path", "byte_offset", "pos")
