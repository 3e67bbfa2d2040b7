"""The billing workbook's sheets, landed as text cells, into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of each sheet in order, with the reader that types them; "text" stays as it is.
SHEETS = {
    "RegraGMV": {
        "client": "text", "mainrule": "text", "mainidentifier": "text", "subidentifier": "text", "descricao": "text",
        "lowerRange": "number", "upperRange": "number", "takeRate": "number"},
    "RegrasOther": {
        "client": "text", "mainrule": "text", "subrule": "text", "item": "text", "criteria": "text", "price": "number",
        "unit": "text", "obs": "text"},
    "filiais": {"numFilial": "long", "nomeProcesso": "text", "codFilial": "text", "nomeFilialVtex": "text"},
    "nomenclaturaARMZ": {"Sigla": "text", "significado": "text"},
    "valoresFormulario": {
        "id": "long", "Cliente": "text", "mes": "dmy_date", "ID_SAC": "text", "N_HRX": "long", "ID_CADPROD": "text",
        "N_CADPROD": "long", "ID_SAB": "text", "N_SABQNT": "long", "ID_INVMENSAL": "text", "N_INVMENSAL": "long",
        "ID_ESTORNOS": "text"},
    "regraMarkupTransportadoras": {"CNPJTransportadora": "text", "aplicaMarkup": "text"},
    "regraMarkupFRTClientes": {"num_filial": "long", "markup_transportadora": "number", "markup_correios": "number"},
    "faturaCorreios": {"Numero da Etiqueta": "text", "Data da Postagem": "dmy_date", "Valor Liquido (R$)": "currency"},
}


def column_name(title: str) -> str:
    """A sheet's column title as a column name: ``Valor Liquido (R$)`` becomes ``valor_liquido``."""
    return "_".join("".join(c if c.isalnum() or c == "_" else " " for c in title.replace("R$", "")).lower().split())


def sheet_rows(cells: DataFrame, sheet: str) -> DataFrame:
    """The rows of one sheet with a text column for each of its titles; missing cells are NULL, other cells ignored."""
    value = lambda title: F.get(F.filter("celulas", lambda c: c["coluna"] == title), 0)["valor"]
    return cells.filter(F.col("planilha") == sheet).select(*(value(t).alias(column_name(t)) for t in SHEETS[sheet]))


def sheet_spec(sheet: str) -> dict[str, str]:
    """How the columns of a sheet are typed."""
    return {column_name(title): reader for title, reader in SHEETS[sheet].items() if reader != "text"}
