import glob
import os

import pytest

from inkgraph.plans import graph_jobs, text_jobs


def _read_text(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


@pytest.fixture()
def small(tables_root):
    return os.path.join(tables_root, "sf0.001")


def test_word_count_report_text(spark, small, scratch):
    result = text_jobs.word_count_report(spark, small, f"{scratch}/out")
    scratch = f"{scratch}/out"
    lines = _read_text(f"{scratch}/counts")
    words = [line.split("\t")[0] for line in lines]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert len(lines) == result.count()
    totals = dict(line.split("\t") for line in _read_text(f"{scratch}/totals"))
    assert int(totals["token_count"]) == sum(int(line.split("\t")[1]) for line in lines)


def test_descending_report_order(spark, small, scratch):
    text_jobs.word_count_descending_report(spark, small, f"{scratch}/out")
    words = [line.split("\t")[0] for line in _read_text(f"{scratch}/out")]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"), reverse=True)


def test_relative_frequency_shards(spark, small, scratch):
    text_jobs.relative_frequency_report(spark, small, f"{scratch}/out")
    parts = sorted(glob.glob(os.path.join(scratch, "out", "part-*")))
    seen = {}
    for i, part in enumerate(parts):
        with open(part, encoding="utf-8") as fh:
            keys = [line.split("\t")[0] for line in fh.read().split("\n")[:-1]]
        for k in keys:
            word = k[len("{word=["): k.index("] neighbor=[")]
            assert seen.setdefault(word, i) == i
    assert len([p for p in parts if os.path.getsize(p) > 0]) <= 3


def test_search_job_resume(spark, small, scratch):
    full = graph_jobs.shortest_paths_job(spark, small, f"{scratch}/full", iterations=4)
    resumed = graph_jobs.shortest_paths_job(
        spark, small, f"{scratch}/resumed", iterations=4, resume_dir=f"{scratch}/full/round_002", resume_round=2
    )
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, resumed.collect()))
    bfs_full = graph_jobs.bfs_search_job(spark, small, f"{scratch}/bfs", iterations=4)
    bfs_resumed = graph_jobs.bfs_search_job(
        spark, small, f"{scratch}/bfs2", iterations=4, resume_dir=f"{scratch}/bfs/round_001", resume_round=1
    )
    assert sorted(map(tuple, bfs_full.collect())) == sorted(map(tuple, bfs_resumed.collect()))


def test_convergence_jobs_agree(spark, small):
    bfs = {r.id: r.distance for r in graph_jobs.bfs_to_convergence(spark, small).collect()}
    hist = {r.distance: r.nodes for r in graph_jobs.hop_distance_histogram(spark, small).collect()}
    assert sum(hist.values()) == len(bfs)
    for d, n in hist.items():
        assert n == sum(1 for v in bfs.values() if v == d)
