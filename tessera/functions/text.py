"""Text comparison and classification helpers.

Business text from the source systems differs in case and trailing blanks, so
every comparison of names, codes and flags goes through :func:`norm`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order origins that count as the client's own site (spelled as the source
# systems write them; note the leading blank in ' Shopify').
OWN_SITE_ORIGINS = (
    "vtex", "Netsuite", "Magento", "WEB_SITE", " Shopify", "WEB SITE", "tray", "FTP", "SHOPPIFY",
)

# Storefront order statuses that count as a live (billable) order.
LIVE_ORDER_STATUSES = (
    "invoiced", "handling", "ready-for-handling", "payment-approved", "window-to-cancel", "start-handling",
)

# ERP workflow statuses whose invoice value enters the average ticket.
TICKET_WORKFLOW_STATUSES = (
    "AG. EMBARQUE", "AG. ENTREGA", "AG. TRANSPORTADORA", "ENTREGUE", "EXTRAVIADO", "FINALIZADO",
    "INSUCESSO", "EM DEVOLUÇÃO",
)

# Long-form channel labels of the GMV detail report, by channel code.
CHANNEL_REPORT_LABELS = {
    "MANUAL": "GMV manual",
    "COPIADO": "GMV copiado",
    "MP": "GMV market place",
    "SP": "GMV site proprio",
}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Upper-case with trailing blanks removed (leading blanks are kept)."""
    return F.upper(F.rtrim(_c(c)))


def norm_values(values: Iterable[str]) -> list[str]:
    """Python-side twin of :func:`norm` for literal lists."""
    return [v.rstrip(" ").upper() for v in values]


def text_eq(a: Column | str, b: Column | str) -> Column:
    return norm(a) == norm(b)


def is_in(c: Column | str, values: Iterable[str]) -> Column:
    """Case- and trailing-blank-insensitive IN over a literal list."""
    vals = norm_values(values)
    if not vals:
        return F.lit(False)
    return norm(c).isin(vals)


def classify_channel(
    origin: Column | str,
    own_site: Iterable[str] = OWN_SITE_ORIGINS,
    mf_origins: Iterable[str] = (),
) -> Column:
    """Sales channel of an order origin: MANUAL, COPIADO, MF, SP or MP.

    A NULL origin is the own site; an empty or unknown origin is marketplace.
    MF origins are supplied by the caller and are empty by default.
    """
    o = _c(origin)
    n = norm(o)
    mf = list(mf_origins)
    expr = F.when(n == "MANUAL", F.lit("MANUAL")).when(n == "COPIADO", F.lit("COPIADO"))
    if mf:
        expr = expr.when(is_in(o, mf), F.lit("MF"))
    return expr.when(o.isNull() | is_in(o, own_site), F.lit("SP")).otherwise(F.lit("MP"))


def channel_report_label(channel: Column | str) -> Column:
    ch = _c(channel)
    expr = None
    for code, label in CHANNEL_REPORT_LABELS.items():
        expr = (F.when(ch == code, F.lit(label)) if expr is None else expr.when(ch == code, F.lit(label)))
    return expr
