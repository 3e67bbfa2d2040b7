"""Positions snapshot load: typing, quarantine, the attention log and the file stream."""

from __future__ import annotations

import datetime as dt
import os

from comparing import same_rows
from tessera.plans.rules import load_rule_tables
from tessera.sources import sinks
from tessera.streaming import snapshots as stream

SCHEMA = "datainclusao string, filial string, siglarua string, qtde bigint, dataconsulta timestamp_ntz"
RUN = dt.datetime(2024, 7, 1)
LANDED = dt.datetime(2023, 11, 2, 6)


def _rows():
    return [
        ("01/11/2023 00:00:00", "CD0101", "PA01", 5, LANDED),
        ("1/11/2023 0:0:0", "CD0101", "PR01", None, LANDED),
        ("30/02/2023 00:00:00", "CD0102", "BI01", 1, LANDED),   # impossible date
        ("30/02/2023 00:00:00", "CD0102", "BI01", 1, LANDED),   # the same failed row landed twice
        ("2023-11-01", "CD0102", "AV01", 2, LANDED),            # ISO date: fails the d/M/yyyy reader
        ("", "CD0103", "PA02", 3, LANDED),                      # empty: NULL, not quarantined
        (None, None, "PA03", 4, LANDED),                        # NULL: NULL, not quarantined
    ]


def unreadable(text: str | None, pattern: str) -> bool:
    try:
        return bool(text) and not dt.datetime.strptime(text, pattern)
    except ValueError:
        return True


def test_rule_sheets_become_typed_tables(spark, tmp_path):
    rows = [(1, "RegrasOther", [("client", "A"), ("price", " 1.234 "), ("unit", None)]), (2, "RegrasOther", [("price", "10,5"), ("extra", "x")]),
            (3, "RegrasOther", [("client", "B"), ("price", "a combinar")]), (4, "RegrasOther", [("client", "B"), ("price", "a combinar")]),
            (5, "rascunho", [("nota", "draft")]), (6, "faturaCorreios", [("Valor Liquido (R$)", "R$ 1.000,50"), ("Data da Postagem", "30/2/2024")])]
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame(rows, "linha_id long, planilha string, celulas array<struct<coluna: string, valor: string>>").write.parquet(f"{root}/rule_sheets.parquet")
    counts = {r.sheet: (r.rows, r.failed_rows) for r in load_rule_tables(spark, root, out).collect()}
    assert len(counts) == 8 and counts["RegrasOther"] == (4, 1) and counts["faturaCorreios"] == (1, 1) and counts["filiais"] == (0, 0)
    prices = sinks.read_table_at(spark, os.path.join(out, "RegrasOther")).select("client", "price", "unit").collect()
    same_rows(prices, [("A", 1.234, ""), ("", 10.5, ""), ("B", 0, ""), ("B", 0, "")])
    bill = sinks.read_table_at(spark, os.path.join(out, "faturaCorreios")).first()
    assert float(bill.valor_liquido) == 1000.5 and bill.data_da_postagem is None
