"""Daily stock and the tracing of issues to lots, against plain computations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from comparing import duck, same_rows
from tessera.operators import reference_sql, stock
from tessera.plans import ledger, stock as jobs

MOVES = ("move_id long, data_origem string, tipo_operacao string, numfilial long, accountname string, nota string, codbarra string,"
         " codproduto string, produto string, codcor string, codtamanho string, quantidade double, preco decimal(18,2),"
         " valor_total decimal(18,2), data_movimento timestamp_ntz, data_nf timestamp_ntz")
BRANCHES = "numfilial long, codfilial string, conta_api string, conta_ativa string"


def move(spark, rows):
    """Movements given as (id, origin, operation, branch, account, invoice, barcode, quantity, price, day)."""
    day = lambda d: None if d is None else dt.datetime(2023, 1, 1) + dt.timedelta(d)
    return spark.createDataFrame([(i, o, t, b, a, n, c, None, None, None, None, q,
                                   None if p is None else Decimal(p), None, day(d), None)
                                  for i, o, t, b, a, n, c, q, p, d in rows], MOVES)


@pytest.fixture(scope="module")
def branches(spark):
    return spark.createDataFrame([(1, "CD1", "acc", "T"), (2, "CD2", "acc", "F"), (3, "CD3", None, "T")], BRANCHES)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_daily_stock_equals_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    same_rows(jobs.daily_stock_history(spark, root).collect(), duck(root, reference_sql("daily_stock_history")))


def test_balances_hold_until_they_change(spark, branches):
    m = move(spark, [
        (1, "erp", "E", 1, None, "n", "x", 5.0, 2, -3), (2, "erp", "S", 1, None, "n", "x", 2.0, None, 1),
        (3, "wms_api", "E", None, "acc", None, "y", 1.5, 10, 1), (4, "erp", "S", 1, None, "n", "x", 4.0, None, 2),
        (5, "erp", "E", 1, None, "n", "x", 3.0, None, 4), (6, "erp", "E", 9, None, "n", "x", 3.0, 1, 1),
        (7, "erp", "E", 3, None, "n", "z", 1.0, 1, 9), (8, "erp", "E", 1, None, "n", "x", 8.0, 1, None)])
    got = stock.daily_stock_history(m, branches, dt.date(2023, 1, 1), dt.date(2023, 1, 6)).collect()
    days = [(1, 5, 10), (2, 4.5, 21), (1, 1.5, 15), (1, 1.5, 15), (2, 3.5, 19), (2, 3.5, 19)]
    same_rows(got, [(1, dt.date(2023, 1, 1 + i), *d) for i, d in enumerate(days)])


def test_issues_take_lots_in_order(spark, branches, monkeypatch):
    rows = [(1, "erp", "E", 1, None, "a", "x", 5.0, 2, 1), (2, "erp", "E", 1, None, "b", "x", 4.0, None, 2),
            (3, "wms_api", "E", None, "acc", "c", "x", 2.5, 3, 2), (4, "erp", "S", 1, None, None, "x", 6.0, None, 0),
            (5, "wms_api", "S", None, "acc", None, "x", 1.0, None, None), (6, "erp", "S", 1, None, None, "x", 9.0, None, 3),
            (7, "erp", "S", 1, None, None, "x", -2.0, None, 0), (8, "erp", "S", 1, None, None, "y", 1.0, None, 0),
            (9, "erp", "E", 1, None, "d", "x", None, 3, 0)]
    day = lambda d: None if d is None else dt.datetime(2023, 1, 1) + dt.timedelta(d)
    want = [(1, "x", 5, 1, day(None), "a", 1.0, 2.0), (1, "x", 4, 1, day(0), "a", 4.0, 8.0), (1, "x", 4, 3, day(0), "c", 2.0, 6.0),
            (1, "x", 6, 3, day(3), "c", 0.5, 1.5), (1, "x", 6, 2, day(3), "b", 4.0, None)]
    for width in (4096, 1, 3):  # the line in one part, and in many
        monkeypatch.setattr(stock, "SWEEP_WIDTH", width)
        same_rows(stock.issue_lot_trace(move(spark, rows), branches).collect(), want)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_traced_quantities_add_up_to_the_ledgers(spark, request, folder):
    root = request.getfixturevalue(folder)
    trace = jobs.issue_lot_trace(spark, root).collect()
    assert len({(r.numfilial, r.codbarra, r.issue_id, r.lot_id) for r in trace}) == len(trace) > 100
    taken = defaultdict(float)
    for r in trace:
        taken[r.numfilial, r.codbarra, r.codnota] += r.quantity
    for r in ledger.stock_ledger(spark, root).collect():
        assert abs(taken.get((r.numfilial, r.codbarra, r.codnota), 0) - r.consumed_quantity) < 1e-4
