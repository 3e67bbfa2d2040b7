"""Schema-driven reshaping of nested documents: flatten, drop lists, pick versions.

All of these work from the DataFrame's schema alone, so they add projections
or one aggregation to the plan and never scan the data to decide a column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ColumnCollision(ValueError):
    """Two nested fields flatten to the same column name."""


def _flat_fields(dtype: T.StructType, prefix: Sequence[str]) -> list[tuple[list[str], T.DataType]]:
    out = []
    for f in dtype.fields:
        path = [*prefix, f.name]
        if isinstance(f.dataType, T.StructType):
            out.extend(_flat_fields(f.dataType, path))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType)):
            continue  # list fields are dropped
        else:
            out.append((path, f.dataType))
    return out


def flatten(df: DataFrame, sep: str = "_", drop: Iterable[str] = ()) -> DataFrame:
    """Flatten nested struct fields into top-level columns named by joining the path with ``sep``.

    Array and map fields are dropped at every depth, as are top-level columns
    named in ``drop``.  Two paths that flatten to the same name (``a.b_c`` and
    ``a_b.c``) raise :class:`ColumnCollision` instead of silently shadowing.
    """
    dropped = set(drop)
    fields = [(p, t) for p, t in _flat_fields(df.schema, []) if p[0] not in dropped]
    seen: dict[str, str] = {}
    cols = []
    for path, _ in fields:
        name = sep.join(path)
        dotted = ".".join(path)
        if name in seen:
            raise ColumnCollision(f"{dotted!r} and {seen[name]!r} both flatten to {name!r}")
        seen[name] = dotted
        cols.append(F.col(".".join(f"`{p}`" for p in path)).alias(name))
    return df.select(*cols)


def newest(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest (NULL sorts lowest).

    Built as a hash aggregation of ``max_by`` so that partial aggregation runs
    before the shuffle and no sort is needed; the key may be hot without one
    task holding the group, because partial results are one row per key.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [k if isinstance(k, str) else f"_k{i}" for i, k in enumerate(keys)]
    rank = F.struct(*[(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)])
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    g = df.groupBy(*[c.alias(n) for c, n in zip(key_cols, key_names)]).agg(F.max_by(row, rank).alias("_row"))
    return g.select("_row.*")
