"""Column-set helpers: conform a table to a declared column list, prefix a table's
columns with its role before a join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType


def conform(
    df: DataFrame,
    columns: Sequence[tuple[str, DataType]],
    alternatives: Mapping[str, Sequence[str]] | None = None,
    keep_extra: bool = False,
) -> DataFrame:
    """Project ``df`` onto ``columns`` (name, type) in that order, in one ``select``.

    A column is taken from its own name, else from the first alternative name present;
    an absent column becomes a typed null. Text is converted with ``try_cast``, so a value
    that does not fit the type becomes null instead of failing the job. With
    ``keep_extra`` the remaining columns follow, unchanged.
    """
    alternatives = alternatives or {}
    present = set(df.columns)
    used: set[str] = set()
    out = []
    for name, dtype in columns:
        source = next((c for c in (name, *alternatives.get(name, ())) if c in present), None)
        if source is None:
            out.append(F.lit(None).cast(dtype).alias(name))
            continue
        used.add(source)
        col = F.col(f"`{source}`")
        actual = df.schema[source].dataType
        if actual == dtype:
            out.append(col.alias(name))
        elif isinstance(actual, StringType) and isinstance(dtype, IntegralType):
            whole = F.regexp_replace(col, r"^(\s*[+-]?\d+)\.0*\s*$", "$1")  # some exports write 1 as 1.0
            out.append(whole.try_cast(dtype).alias(name))
        elif isinstance(actual, StringType):
            out.append(col.try_cast(dtype).alias(name))
        else:
            out.append(col.cast(dtype).alias(name))
    if keep_extra:
        declared = {n for n, _ in columns}
        out += [F.col(f"`{c}`") for c in df.columns if c not in used and c not in declared]
    return df.select(*out)


def prefix_columns(
    df: DataFrame, prefix: str, renames: Mapping[str, str] | None = None, taken: Sequence[str] = ()
) -> DataFrame:
    """Rename ``renames`` explicitly and prefix every other column with ``prefix``.

    Raises ``ValueError`` when a resulting name collides with one in ``taken`` (the
    columns of the table it will be joined to), instead of letting the join produce
    ambiguous duplicates.
    """
    renames = renames or {}
    names = {c: renames.get(c, f"{prefix}{c}") for c in df.columns}
    clash = sorted(set(names.values()) & set(taken))
    if clash:
        raise ValueError(f"prefixed columns collide with existing columns: {clash}")
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()])
