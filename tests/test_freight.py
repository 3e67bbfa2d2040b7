"""Freight and insurance charges against plain SQL and worked cases; freight and stock reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from comparing import duck, same_rows
from tessera.operators import billing as B
from tessera.operators import freight, reference_sql
from tessera.plans import billing, reports

D = Decimal


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_charges_equal_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    insured = billing.charge_stock_insurance(spark, root).select(
        "NUM_FILIAL", "datapico", "valortotal", "preco", "valorfinal", "valorfinalcomimposto").collect()
    assert insured
    want = duck(root, reference_sql("charge_stock_insurance"))
    same_rows([r[:5] for r in insured], [r[:5] for r in want])
    for name in ("charge_carrier_freight", "charge_postal_freight"):
        lines = getattr(billing, name)(spark, root).select("NUM_FILIAL", "descricao", "valortotal", "valorcommarkup").distinct().collect()
        sums = [(f, d, t, None if m is None else float(D(repr(m)).quantize(D("0.01"), "ROUND_HALF_UP"))) for f, d, t, m in
                duck(root, reference_sql(name))]
        got, want = ({(r[0], r[1]): r[2:] for r in rows} for rows in (lines, sums))
        assert got.keys() == want.keys() and len(got) == len(lines) > 10
        for key, (total, with_markup) in want.items():
            assert float(got[key][0]) == pytest.approx(total)
            assert (got[key][1] is None) == (with_markup is None)
            assert with_markup is None or float(got[key][1]) == pytest.approx(with_markup, abs=0.011)


@pytest.fixture(scope="module")
def branches(spark):
    return spark.createDataFrame([(1, "CD1", "Client A", None), (2, "CD2", "Client B", None)],
                                 "numfilial long, codfilial string, nomeprocesso string, nomefilialvtex string")


def frame(spark, schema, *rows):
    return spark.createDataFrame(list(rows), schema)


def tables(spark) -> freight.FreightTables:
    rule = "client string, mainrule string, subrule string, item string, criteria string, price decimal(12,6), unit string, obs string"
    day = dt.datetime(2023, 11, 5)
    return freight.FreightTables(
        carriers=frame(spark, "registro_id long, cnpj_transportadora string, aplicamarkup string", (1, "c1", "s "), (2, "c2", "N"), (3, "c3", None)),
        rules=frame(spark, rule, *[("client a ", "FRETE", s, "Frete", None, None, "%", None) for s in ("FRT_CTE", "FRT_CTE", "FRT_COR")]),
        markups=frame(spark, "registro_id long, num_filial long, markup_transportadora string, markup_correios string", (1, 1, "99", "x"), (2, 1, "10,5", "")),
        waybills=frame(spark, "registro_id long, cte long, chave_nfe string, cnpj_emitente string, valor_prestacao decimal(18,2), data timestamp_ntz",
                       (1, 1, "k1", "c1", D("100.99"), day), (2, 2, "k1", "c1", D(100), day), (3, 3, "k1", "c2", D(7), day),
                       (4, 4, "k1", "new", D(5), day), (5, 5, None, "c1", D(9), day), (6, 6, "k1", "c3", None, day)),
        shipments=frame(spark, "registro_id long, numero_objeto string, pedidov long, cod_pedidov string, num_filial long",
                        (1, "QB1", 10, "PV10", 1), (2, "QB1", 11, "PV11", 1), (3, None, 12, "PV12", 1), (4, "QB2", 13, "PV13", 1)),
        postal_bills=frame(spark, "registro_id long, numero_etiqueta string, data_postagem timestamp_ntz, valor_liquido string",
                           (1, "qb1 ", day, "R$ 1.000,10"), (2, "QB1", day, "R$ -0,10"), (3, "QB1", day, "R$ -"), (4, "QB9", day, "R$ 3,00"),
                           (5, "QB2", dt.datetime(2024, 1, 1), "R$ 3,00"), (6, None, day, "R$ 3,00")))


def test_worked_freight_lines(spark, branches):
    invoices = frame(spark, "chave_nfe string, num_filial long, data_nf timestamp_ntz, pedidov long, cod_pedidov string, nota string, valor_nota decimal(18,2)",
                     ("k1", 1, dt.datetime(2023, 11, 3), 10, "PV10", "n1", D(50)), (None, 1, dt.datetime(2023, 11, 3), 11, "PV11", "n2", D(60)),
                     ("k2", 1, dt.datetime(2024, 2, 3), None, None, "n3", D(70)))
    taxes = frame(spark, "numfilial long, grupo string, imposto decimal(12,6), unidadeimposto string", (1, "FRETE", D(10), "%"))
    t, params = tables(spark), billing.close_params()
    columns = ("descricao", "valorfinal", "markup", "valormarkup", "valorcommarkup", "valorimposto", "valorfinalcomimposto")
    same_rows(freight.charge_carrier_freight(t, invoices, branches, params, taxes).select(*columns).collect(), [
        ("Frete markup S", 200.99, 10.5, 21.10, 222.09, 22.21, 244.30), ("Frete markup N", 7, 0, 0, 7, 0.7, 7.7),
        ("Frete markup vazio", 5, 0, 0, 5, 0.5, 5.5)])
    same_rows(freight.charge_postal_freight(t, branches, params, taxes).select(*columns).collect(), [("Frete", 1000, 0, 0, 1000, 100, 1100)])
    report = freight.report_carrier_freight(t, invoices, branches, "2023-11-01", "2023-12-01")
    assert sorted(r.FRTCTE_VALOR_FRETE or 0 for r in report.collect()) == [0, 5, 7, 100, 100]
    posted = freight.report_postal_freight(t, invoices, branches, "2023-11-01", "2023-12-01").collect()
    assert sorted((r.FRTCOR_PEDIDO, r.FRTCOR_NUM_NF, float(r.FRTCOR_VALOR_FRETE or 0)) for r in posted) == [
        (order, note, v) for order, note in (("PV10", "n1"), ("PV11", "n2")) for v in (-0.1, 0, 1000.1)]


def test_a_branch_without_markup_has_no_total_for_marked_carriers(spark, branches):
    t = tables(spark)
    t = freight.FreightTables(**{**vars(t), "markups": t.markups.limit(0)})
    invoices = frame(spark, "chave_nfe string, num_filial long, data_nf timestamp_ntz", ("k1", 1, dt.datetime(2023, 11, 3)))
    taxes = frame(spark, "numfilial long, grupo string, imposto decimal(12,6), unidadeimposto string", (1, "FRETE", D(10), "%"))
    got = {r.descricao: r.valorfinalcomimposto for r in freight.charge_carrier_freight(t, invoices, branches, billing.close_params(), taxes).collect()}
    assert got["Frete markup S"] is None and got["Frete markup N"] == D("7.70")


def test_reports_stack_into_one_table(spark, small):
    stacked = reports.report_all(spark, small)
    assert len(stacked.columns) == 66 and stacked.columns[:4] == ["REGRA", "NUM_FILIAL", "dataperiodoinicio", "dataperiodofim"]
    parts = {"GMV": "gmv", "ARMZ": "storage", "MOV": "handling", "ESTDIA": "daily_stock", "FRTCTE": "carrier_freight", "FRTCOR": "postal_freight"}
    counts = {r.REGRA: r["count"] for r in stacked.groupBy("REGRA").count().collect()}
    assert counts == {rule: getattr(reports, f"report_{name}")(spark, small).count() for rule, name in parts.items()}
    for r in stacked.filter("REGRA = 'FRTCTE'").collect():
        assert all(v is None for c, v in r.asDict().items() if c.split("_")[0] in parts and c.split("_")[0] != "FRTCTE")


def test_texts_that_differ_in_case_or_trailing_blanks_are_the_same(spark, branches):
    day = dt.datetime(2023, 11, 5)
    orders = frame(spark, "invoiceddate timestamp_ntz, accounthostname string, totalvalue decimal(18,2), marketingdatacoupon string, sellersname string, status string",
                   *[(day, "a", D(1), None, seller, "invoiced") for seller in ("Loja A", "LOJA A ", "Loja B", None)])
    params = billing.close_params()
    assert B.live_order_totals(orders, params.periods, params.live_statuses).first().sellers == 2
    rules = frame(spark, "client string, mainrule string, subrule string, item string, criteria string, price decimal(12,6), unit string, obs string",
                  *[("Client A", "SAC", "SAC_FX", item, None, D(5), "R$", None) for item in ("Chat", "CHAT ", "Voz")])
    taxes = frame(spark, "numfilial long, grupo string, imposto decimal(12,6), unidadeimposto string", (1, "SAC", D(0), "%"))
    lines = B.charge_support_fixed(B.CloseInputs(branches, rules), params, taxes).collect()
    assert sorted(r.valorfinal for r in lines) == [5, 10]
    tiers = frame(spark, "client string, mainidentifier string, subidentifier string, descricao string, lowerrange decimal(18,2), upperrange decimal(18,2), takerate decimal(12,6)",
                  ("Client A", "VNF", "SP", "all", D(0), D(1000), D("0.1")))
    invoices = frame(spark, "num_filial long, data_nf timestamp_ntz, nota string, pedidov long, valor_nota decimal(18,2), quantidade long, evento string, origem_pedido string",
                     *[(1, day, "n1", 3, D(100), 1, event, "vtex") for event in ("Venda", "VENDA ", "venda")])
    line = B.charge_gmv_per_invoice(B.CloseInputs(branches, rules, tiers, erp_invoices=invoices), params).collect()
    assert [r.valortotal for r in line] == [100]
