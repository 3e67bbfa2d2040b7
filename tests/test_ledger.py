"""Stock ledger: operators against plain-SQL statements and hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from tessera.operators import ledger as L
from tessera.operators import reference_sql
from tessera.plans import ledger as P

from comparing import duck, same_rows


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stock_ledger_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = P.stock_ledger(spark, root).collect()
    same_rows(got, duck(root, reference_sql("stock_ledger")))


def _moves(spark, rows):
    cols = ["move_id", "data_origem", "tipo_operacao", "numfilial", "accountname", "nota", "codbarra",
            "codproduto", "produto", "codcor", "codtamanho", "quantidade", "preco", "valor_total",
            "data_movimento", "data_nf"]
    full = [dict(zip(cols, [None] * len(cols))) | r for r in rows]
    schema = ("move_id long, data_origem string, tipo_operacao string, numfilial long, accountname string, "
              "nota string, codbarra string, codproduto string, produto string, codcor string, codtamanho string, "
              "quantidade double, preco decimal(18,2), valor_total decimal(18,2), data_movimento timestamp_ntz, "
              "data_nf timestamp_ntz")
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], schema)


def _branches(spark):
    return spark.createDataFrame(
        [(101, "CD0101", "A", "acc_a", "T"), (102, "CD0102", "B", "acc_b", "F"), (103, "CD0103", "C", "acc_b", "T")],
        "numfilial long, codfilial string, nomeprocesso string, conta_api string, conta_ativa string",
    )


def test_fifo_statuses_by_hand(spark):
    d = dt.datetime
    moves = _moves(spark, [
        # three receipts of one barcode, one without a time (it goes first)
        dict(move_id=1, data_origem="erp", tipo_operacao="E", numfilial=101, nota="n1", codbarra="X",
             quantidade=5.0, data_movimento=d(2023, 1, 2)),
        dict(move_id=2, data_origem="erp", tipo_operacao="E", numfilial=101, nota="n2", codbarra="X",
             quantidade=4.0, data_movimento=None),
        dict(move_id=3, data_origem="erp", tipo_operacao="E", numfilial=101, nota="n3", codbarra="X",
             quantidade=None, data_movimento=d(2023, 1, 3)),
        # a repeated invoice line: only the lowest move id counts
        dict(move_id=4, data_origem="erp", tipo_operacao="E", numfilial=101, nota="n1", codbarra="X",
             quantidade=50.0, data_movimento=d(2023, 1, 2)),
        # sales: 6 from the ERP, 1 through an account mapped to branch 101
        dict(move_id=10, data_origem="erp", tipo_operacao="S", numfilial=101, codbarra="X", quantidade=6.0),
        dict(move_id=11, data_origem="wms_api", tipo_operacao="S", accountname="acc_a", codbarra="X", quantidade=1.0),
        dict(move_id=12, data_origem="erp", tipo_operacao="S", numfilial=101, codbarra="X", quantidade=None),
        # a barcode with sales only gives no row
        dict(move_id=13, data_origem="erp", tipo_operacao="S", numfilial=101, codbarra="Y", quantidade=3.0),
    ])
    out = {r["codnota"]: r for r in L.stock_ledger(moves, _branches(spark)).collect()}
    assert set(out) == {"n1", "n2", "n3"}
    # order: n2 (no time), n1, n3; sold = 7
    assert (out["n2"]["status"], out["n2"]["consumed_quantity"], out["n2"]["outbound_quantity"]) == ("f", 4.0, 3.0)
    assert (out["n1"]["status"], out["n1"]["consumed_quantity"], out["n1"]["quantity"]) == ("p", 3.0, 5.0)
    assert (out["n3"]["status"], out["n3"]["consumed_quantity"], out["n3"]["quantity"]) == ("n", 0.0, 0.0)
    assert [out[n]["last_nota_status"] for n in ("n2", "n1", "n3")] == ["f", "f", "t"]
    assert all(r["total_sold_quantity"] == 7.0 for r in out.values())


def test_hot_barcode_spans_buckets(spark):
    """A barcode with lots in many hours still gets one consistent running total."""
    base = dt.datetime(2023, 5, 1)
    rows = [dict(move_id=i, data_origem="erp", tipo_operacao="E", numfilial=101, nota=f"n{i}", codbarra="HOT",
                 quantidade=1.0, data_movimento=base + dt.timedelta(minutes=37 * i)) for i in range(1, 301)]
    rows.append(dict(move_id=999, data_origem="erp", tipo_operacao="S", numfilial=101, codbarra="HOT",
                     quantidade=120.5))
    led = L.stock_ledger(_moves(spark, rows), _branches(spark))
    got = sorted((r["data_movimento"], r["outbound_quantity"], r["status"]) for r in led.collect())
    for k, (_, outbound, status) in enumerate(got):
        b = 120.5 - k
        assert outbound == b - 1.0
        assert status == ("f" if b >= 1 else "p" if b > 0 else "n")
    chk = L.ledger_conservation_check(led).collect()
    assert len(chk) == 1 and chk[0]["balanced"] and chk[0]["consumed_quantity"] == 120.5


def test_api_mapping_rules(spark):
    moves = _moves(spark, [
        dict(move_id=1, data_origem="wms_api", tipo_operacao="E", accountname="acc_b", nota="a1", codbarra="Z",
             quantidade=2.0),
        dict(move_id=2, data_origem="wms_api", tipo_operacao="E", accountname="acc_b", nota=None, codbarra="Z",
             quantidade=2.0),
        dict(move_id=3, data_origem="wms_api", tipo_operacao="E", accountname="ghost", nota="a3", codbarra="Z",
             quantidade=2.0),
        dict(move_id=4, data_origem="wms_api", tipo_operacao="S", accountname="acc_b", codbarra="Z", quantidade=1.0),
    ])
    b = _branches(spark)
    rec = L.api_receipts(moves, b).collect()
    assert [(r["move_id"], r["numfilial"]) for r in rec] == [(1, 103)]
    issues = sorted((r["numfilial"], r["quantidade"]) for r in L.api_issues(moves, b).collect())
    assert issues == [(102, 1.0), (103, 1.0)]
    un = sorted((r["accountname"], r["movimentos"]) for r in L.unmapped_accounts(moves, b).collect())
    assert un == [("ghost", 1)]


def test_receipt_hierarchy_nesting(spark):
    moves = _moves(spark, [
        dict(move_id=1, data_origem="erp", tipo_operacao="E", numfilial=101, codbarra="a", produto="P2", codcor="c1",
             codtamanho="M", quantidade=1.0),
        dict(move_id=2, data_origem="erp", tipo_operacao="E", numfilial=101, codbarra="a", produto="P2", codcor="c1",
             codtamanho="M", quantidade=2.0),
        dict(move_id=3, data_origem="erp", tipo_operacao="E", numfilial=101, codbarra="b", produto=None, codcor="c1",
             codtamanho=None, quantidade=None),
        dict(move_id=4, data_origem="erp", tipo_operacao="E", numfilial=101, codbarra="c", produto="P1", codcor=None,
             codtamanho="G", quantidade=5.0),
    ])
    (row,) = L.receipt_hierarchy(moves).collect()
    prods = row["produtos"]
    assert [p["produto"] for p in prods] == [None, "P1", "P2"]
    assert prods[0]["cores"][0]["tamanhos"][0]["quantidade"] is None
    assert prods[2]["cores"][0]["tamanhos"] == [Row(codtamanho="M", quantidade=3.0)]
