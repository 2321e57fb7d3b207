import datetime as dt
import os

from inkgraph.operators import counts
from inkgraph.sources import sinks
from inkgraph.sources.text import read_lines, read_lines_with_file


def test_text_files_round_trip(spark, scratch):
    texts = ["a b", "", "  lead", "tab\there", "last"]
    df = spark.createDataFrame([(t,) for t in texts], "value string").coalesce(1)
    folder = os.path.join(scratch, "shelf one", "book+1")
    sinks.write_lines(df, folder)
    back = [r.line for r in read_lines(spark, folder).collect()]
    assert back == texts
    with_file = read_lines_with_file(spark, folder).collect()
    assert {r.doc for r in with_file} == {os.path.basename(p) for p in os.listdir(folder) if p.startswith("part-")}
    assert all(r.path.endswith(r.doc) and "shelf one/book+1" in r.path for r in with_file)


def _ts(h, m=0, day=1):
    return dt.datetime(2026, 2, day, h, m)
