"""As-of average cost: the sweep against a brute-force SQL lookup, and the ordem rule on small rows."""

from __future__ import annotations

import datetime as dt

import pytest

from comparing import duck, same_rows
from tessera.operators import reference_sql
from tessera.operators.costs import as_of_cost
from tessera.plans import ledger


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = ledger.receipt_average_cost(spark, root).select("move_id", "custo_medio").collect()
    same_rows(got, duck(root, reference_sql("receipt_average_cost")))


def test_highest_ordem_wins_not_latest_date(spark):
    d = dt.datetime(2024, 1, 10)
    history = spark.createDataFrame([
        ("P", d - dt.timedelta(5), 2, 20.0),
        ("P", d - dt.timedelta(1), 1, 10.0),    # later date, lower ordem: loses
        ("P", d, 3, 30.555),                     # same time as the fact: counts
        ("P", d + dt.timedelta(1), 9, 99.0),     # after the fact: ignored
    ], "codproduto string, data_custo timestamp_ntz, ordem bigint, custo_medio double")
    facts = spark.createDataFrame([
        (1, "P", d), (2, "P", d - dt.timedelta(2)), (3, "P", d - dt.timedelta(30)), (4, "Q", d), (5, "P", None),
    ], "move_id bigint, codproduto string, data_movimento timestamp_ntz")
    got = as_of_cost(facts, history).select("move_id", "custo_medio").collect()
    same_rows(got, [(1, 30.56), (2, 20.0), (3, 0.0), (4, 0.0), (5, 0.0)])
