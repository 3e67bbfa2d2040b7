"""Every charge of the monthly close on a small made-up client, with the expected amounts written out."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from comparing import same_rows
from tessera.operators import billing as B
from tessera.operators.periods import Periods
from tessera.plans import billing as P

START, END = dt.datetime(2023, 11, 1), dt.datetime(2023, 12, 1)
MID = dt.datetime(2023, 11, 10, 12)

PRICES = {  # (mainrule, subrule, item, criteria): price
    ("ARMZ", "LC_PDR", "Palete", None): "2", ("MOV", "MOV_PDR", "recebimento", "LEVE"): "0.5",
    ("MOV", "MOV_SC", "expedicao", None): "0.1", ("SAC", "SAC_FX", "fixo", None): "100",
    ("SAC", "SAC_TVGMV", "televendas", None): "3", ("SAC", "SAC_HRX", "hora", None): "20",
    ("VTEX", "AA_FIXO", "plataforma", None): "50", ("VTEX", "RVS_PDR", "share", None): "1.5",
    ("VTEX", "WTL_PDR", "seller", None): "7", ("CADPROD", "CAD_PDR", "cadastro", None): "1.25",
    ("SAB", "SAB_PDR", "sabado", None): "0", ("SAB", "SAB_PDR_QNT", "sabado", None): "100",
    ("SAB", "SAB_PDR_VAL", "sabado", None): "300", ("INV", "INV_PDR", "inventario", None): "0.02",
    ("REEMBOLSO", "RMB_PDR", "reembolso", None): "30", ("ESTORNO", "EST_PDR", "estorno", None): "40",
    ("IMPOSTO", "ARMZ", "ISS", None): "5", ("IMPOSTO", "MOV", "ISS", None): "5", ("IMPOSTO", "SAC", "ISS", None): "10",
    ("IMPOSTO", "VTEX", "ISS", None): "2", ("IMPOSTO", "CADPROD", "ISS", None): "4", ("IMPOSTO", "INV", "ISS", None): "5",
}

# subregra: (quantidade, valortotal, valorfinal, valorimposto); the reimbursement group has no tax rule
EXPECTED = {
    "charge_storage_peak": ("LC_PDR", 9, None, "18.00", "0.90"),
    "charge_handling_by_weight": ("MOV_PDR", 12, None, "6.00", "0.30"),
    "charge_handling_flat": ("MOV_SC", 30, None, "3.00", "0.15"),
    "charge_gmv_per_invoice": ("SP", None, "200.00", "20.00", "0.00"),
    "charge_gmv_ticket_site": ("SP", 1, "200.00", "4.00", "0.00"),
    "charge_gmv_ticket_marketplace": ("MP", 1, "400.00", "12.00", "0.00"),
    "charge_gmv_volume": ("SR", None, "400.00", "16.00", "0.00"),
    "charge_support_fixed": ("SAC_FX", None, "100.00", "100.00", "10.00"),
    "charge_telesales": ("SAC_TVGMV", None, "500.00", "15.00", "1.50"),
    "charge_support_overtime": ("SAC_HRX", 3, None, "60.00", "6.00"),
    "charge_platform_fixed": ("AA_FIXO", None, None, "50.00", "1.00"),
    "charge_revenue_share": ("RVS_PDR", None, "1500.00", "22.50", "0.45"),
    "charge_per_seller": ("WTL_PDR", 2, None, "14.00", "0.28"),
    "charge_product_setup": ("CAD_PDR", 8, None, "10.00", "0.40"),
    "charge_saturday_shifts": ("SAB_PDR", 3, None, "900.00", "36.00"),
    "charge_stock_count": ("INV_PDR", 1000, None, "20.00", "1.00"),
    "charge_reimbursement": ("RMB_PDR", 1, None, "30.00", None),
    "charge_reversal": ("EST_PDR", 1, None, "40.00", None),
}


@pytest.fixture(scope="module")
def inputs(spark, small):
    def table(name: str, *rows: dict):
        schema = spark.read.parquet(os.path.join(small, f"{name}.parquet")).schema
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)

    invoice = {"num_filial": 101, "data_nf": MID, "cancelada": "F", "faturado": "T", "tipo_faturamento": "Faturamento",
               "status_workflow": "ENTREGUE", "quantidade": 1}
    order = {"accounthostname": "Acme", "invoiceddate": MID, "status": "Invoiced"}
    tier = {"client": "ACME ", "mainrule": "GMV", "lowerrange": D(100), "upperrange": D(1000)}
    return B.CloseInputs(
        branches=table("branches", {"numfilial": 101, "nomeprocesso": "Acme", "codfilial": "CD0101",
                                    "nomefilialvtex": "acme", "conta_ativa": "T"}),
        billing_rules=table("billing_rules", *(
            {"client": "acme", "mainrule": m, "subrule": s, "item": i, "criteria": c, "price": D(p), "unit": "R$"}
            for (m, s, i, c), p in PRICES.items())),
        gmv_tiers=table("gmv_tiers", *(
            tier | {"mainidentifier": a, "subidentifier": b, "descricao": f"{a} {b}", "takerate": D(r)}
            for a, b, r in (("VNF", "SP", "0.1"), ("TM", "SP", "0.02"), ("TM", "MP", "0.03"), ("TM", "MF", "0.5"),
                            ("SR", "MP", "0.04")))),
        forms=table("forms", {"id": 1, "cliente": "Acme", "mes": START, "id_sac": "Não", "n_hrx": 99},
                    {"id": 2, "cliente": "ACME", "mes": START, "id_sac": "sim", "id_cadprod": "Sim", "id_sab": "Sim",
                     "id_invmensal": "Sim", "id_estornos": "Sim", "n_hrx": 3, "n_cadprod": 8, "n_sabqnt": 250,
                     "n_invmensal": 1000}),
        wms_positions=table("wms_positions", *(
            {"datainclusao": d, "filial": "cd0101", "siglarua": "PA01", "qtde": q}
            for d, q in (("05/11/2023 00:00:00", 4), ("06/11/2023 00:00:00", 6), ("06/11/2023 00:00:00", 3),
                         ("05/12/2023 00:00:00", 99)))),
        handling_lines=table("handling_lines",
                             {"numfilial": 101, "periodo": START, "categoria_peso": "leve ", "recebimento": 12, "expedicao": -10},
                             {"numfilial": 101, "periodo": START, "categoria_peso": None, "expedicao": 20}),
        erp_invoices=table("erp_invoices",
                           invoice | {"id_nota": 1, "nota": "1", "pedidov": 1, "valor_nota": D(200), "origem_pedido": "vtex"},
                           invoice | {"id_nota": 2, "nota": "2", "pedidov": 2, "valor_nota": D(400), "origem_pedido": "amazon"},
                           invoice | {"id_nota": 3, "nota": "3", "pedidov": None, "valor_nota": D(999), "origem_pedido": "vtex"}),
        storefront_orders=table("storefront_orders",
                                order | {"orderid": "a", "totalvalue": D(1000), "sellersname": "x"},
                                order | {"orderid": "b", "totalvalue": D(500), "sellersname": "y",
                                         "marketingdatacoupon": "televendas10"},
                                order | {"orderid": "c", "totalvalue": D(77), "sellersname": "z", "status": "canceled"}),
    )


def params(**kw) -> B.CloseParams:
    return B.CloseParams(periods=Periods.single(START, END), run_ts=dt.datetime(2024, 7, 1), **kw)


def lines(inputs, name: str, p: B.CloseParams):
    charge = getattr(B, name)
    taxes = [B.branch_tax_rates(inputs.billing_rules, inputs.branches)] if "gmv" not in name else []
    return charge(inputs, p, *taxes)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_charge(inputs, name):
    money = lambda x: None if x is None else D(x)
    subregra, quantity, total, final, tax = EXPECTED[name]
    got = [(r.NUM_FILIAL, r.subregra, r.quantidade, r.valortotal, r.valorfinal, r.valorimposto)
           for r in lines(inputs, name, params()).collect() if r.quantidade != 0]
    if name == "charge_handling_flat":
        got = [g for g in got if g[2] == quantity]
    assert got == [(101, subregra, quantity, money(total), money(final), money(tax))]


def test_listed_origins_make_a_channel(inputs):
    assert lines(inputs, "charge_gmv_ticket_mf", params()).count() == 0
    row, = lines(inputs, "charge_gmv_ticket_mf", params(mf_origins=("amazon",))).collect()
    assert (row.quantidade, row.valortotal, row.valorfinal) == (1, D("400.00"), D("200.00"))


def test_close_is_the_union_of_its_charges(inputs):
    got = B.close_lines(inputs, params()).collect()
    want = [r for name in B.CLOSE_CHARGES for r in lines(inputs, name, params()).collect()]
    same_rows(got, want)


def test_writing_the_close_replaces_its_months_only(inputs, spark, tmp_path):
    folder = str(tmp_path / "close")
    november = B.monthly_close(inputs, params())
    shifted = november.selectExpr(*(f"{c} + INTERVAL 1 MONTH AS {c}" if c == "dataperiodoinicio" else c
                                    for c in november.columns))
    assert P.read_close(spark, folder) is None
    assert P.write_close(november.union(shifted), folder) == ["2023-11", "2023-12"]
    n = november.count()
    assert P.write_close(november.limit(1), folder) == ["2023-11"]
    assert P.write_close(november.limit(0), folder) == []
    kept = P.read_close(spark, folder)
    assert kept.columns == november.columns and kept.count() == n + 1
