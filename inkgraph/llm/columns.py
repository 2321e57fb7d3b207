"""Names for columns that an operator adds to a caller's rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no taken name equals it in any case."""
    used = {t.lower() for t in taken}
    while name.lower() in used:
        name += "_"
    return name


def make_room(df: DataFrame, *added: str) -> DataFrame:
    """``df`` with its columns of the ``added`` names renamed by :func:`free_name`."""
    names, wanted = list(df.columns), {a.lower() for a in added}
    for i, name in enumerate(names):
        if name.lower() in wanted:
            names[i] = free_name([*names, *added], name)
    return df.toDF(*names)


def filtered_aside(docs: DataFrame, used: Iterable[str], columns: Iterable[str], work: Callable[..., DataFrame]) -> DataFrame:
    """``work(docs, *columns)``, which keeps all columns, with those that clash with ``used`` under other names meanwhile."""
    named = make_room(docs, *used)
    return work(named, *[named.columns[docs.columns.index(c)] for c in columns]).toDF(*docs.columns)
