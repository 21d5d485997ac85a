"""Joins on keys of which one may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_facts(rows: DataFrame, facts: DataFrame, key: str, count: str, hot: int = 1000) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row per ``key``
    and in ``count`` how many rows share it; rows without a fact are left out.

    A key with at least one in ``hot`` of the counted rows is looked up where
    its rows are: there are no more than ``hot`` such keys, so sending them to
    every task is cheap at any size.  Only the rows of other keys are shuffled.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * hot >= total
    often, others = F.broadcast(facts.where(frequent)), facts.where(~frequent)
    return rows.join(often, key).unionByName(rows.join(often.select(key), key, "left_anti").join(others, key))
