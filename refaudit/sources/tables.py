"""Reading the source tables with declared schemas, and the typed views over them."""

from __future__ import annotations

import functools
import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from refaudit.functions.text import parse_flag, parse_number, strip_ws, upper_trim, whole_days
from refaudit.functions.times import parse_instant, parse_iso_date
from refaudit.operators.columns import conform
from refaudit.sources.schemas import RAW_SCHEMAS, SOURCE_TABLES


# Field texts that mean "missing" in CSV exports: the common spreadsheet and dataframe
# missing-value tokens, matched exactly.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Other file names a source table may be exported under.
FILE_NAME_ALTERNATIVES = {"lead_logs": ("lead_log",)}


def _missing_path(exc: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


def read_csv_source(spark: SparkSession, path: str, table: str, keep_extra: bool = True, line_breaks: bool = True) -> DataFrame:
    """Read a headed CSV export of a source table.

    Fields may hold line breaks. A file then goes to a single task, since only its start tells
    where rows begin. Without ``line_breaks`` Spark reads a large file in many parts, which is
    right only if no field has any.

    Every field is read as text, missing-value tokens become null, and the table is
    conformed to its declared schema by column name (absent columns become typed nulls,
    unparseable numbers null). Extra columns the export carries are kept as text.
    """
    raw = spark.read.csv(path, header=True, escape='"', multiLine=line_breaks, inferSchema=False, nullValue=None)
    nulled = raw.select(
        *[F.when(F.col(f"`{c}`").isin(MISSING_TOKENS), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns]
    )
    schema = RAW_SCHEMAS[table]
    return conform(nulled, [(f.name, f.dataType) for f in schema.fields], keep_extra=keep_extra)


def find_source(spark: SparkSession, folder: str, table: str, fmt: str = "parquet", line_breaks: bool = True) -> DataFrame | None:
    """A source table with its declared schema (never inferred), or None if the folder has none.

    CSV exports go through :func:`read_csv_source`.
    """
    schema = RAW_SCHEMAS[table]
    for name in (table, *FILE_NAME_ALTERNATIVES.get(table, ())):
        path = os.path.join(folder, f"{name}.{fmt}")
        try:
            if fmt == "csv":
                return read_csv_source(spark, path, table, keep_extra=False, line_breaks=line_breaks)
            df = spark.read.schema(schema).format(fmt).load(path)
            return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        except AnalysisException as exc:
            if not _missing_path(exc):
                raise
    return None


def read_source(spark: SparkSession, folder: str, table: str, fmt: str = "parquet", line_breaks: bool = True) -> DataFrame:
    """As :func:`find_source`, but a missing table gives a warning and an empty DataFrame with
    the declared schema, so every downstream join and projection keeps a stable shape."""
    found = find_source(spark, folder, table, fmt, line_breaks)
    if found is None:
        warnings.warn(f"no {table} in {folder}: it is read as an empty table", stacklevel=2)
        return spark.createDataFrame([], RAW_SCHEMAS[table])
    return found


def source_load_report(spark: SparkSession, folder: str, fmt: str = "parquet", line_breaks: bool = True) -> DataFrame:
    """Whether each of the seven sources is there, with its numbers of rows and columns.

    A missing one gives a warning and counts as an empty table with its declared columns, so a
    wrong folder never passes for a clean audit.
    """
    counts = []
    for table in SOURCE_TABLES:
        found = find_source(spark, folder, table, fmt, line_breaks)
        if found is None:
            warnings.warn(f"no {table} in {folder}", stacklevel=2)
            n_rows, n_columns = spark.range(1).select(F.lit(0).cast("long").alias("rows")), len(RAW_SCHEMAS[table])
        else:
            n_rows, n_columns = found.agg(F.count(F.lit(1)).alias("rows")), len(found.columns)
        counts.append(n_rows.select(F.lit(table).alias("table"), F.lit(found is not None).alias("found"), "rows", F.lit(n_columns).cast("long").alias("columns")))
    return functools.reduce(DataFrame.unionAll, counts)


def load_catalog(spark: SparkSession, folder: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All seven source tables by name."""
    return {t: read_source(spark, folder, t, fmt) for t in SOURCE_TABLES}


class Sources:
    """Lazily read source tables of one folder, each read at most once per plan."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet", line_breaks: bool = True):
        self.spark, self.folder, self.fmt, self.line_breaks = spark, folder, fmt, line_breaks
        self._cache: dict[str, DataFrame] = {}

    def with_table(self, table: str, df: DataFrame) -> "Sources":
        """The same sources with one table replaced, e.g. by the state of a stream."""
        other = Sources(self.spark, self.folder, self.fmt, self.line_breaks)
        other._cache = {**self._cache, table: df.select(*RAW_SCHEMAS[table].fieldNames())}
        return other

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_source(self.spark, self.folder, table, self.fmt, self.line_breaks)
        return self._cache[table]


# Typed views: parse the text the source system exports into the types later jobs use.


def typed_referrals(raw: DataFrame) -> DataFrame:
    """Referral rows with ``referral_at``/``updated_at`` as instants; other columns as stored."""
    times = [c for c in ("referral_at", "updated_at") if c in raw.columns]
    return raw.withColumns({c: parse_instant(c) for c in times})


def typed_referral_logs(raw: DataFrame) -> DataFrame:
    """Log rows with a parsed time and a boolean grant flag (true/1/yes)."""
    return raw.withColumns(
        {"created_at": parse_instant("created_at"), "is_reward_granted": parse_flag("is_reward_granted")}
    )


def typed_user_logs(raw: DataFrame) -> DataFrame:
    """Member history with a calendar expiry date, a boolean deleted flag and a trimmed club."""
    return raw.withColumns(
        {
            "homeclub": strip_ws("homeclub"),
            "membership_expired_date": parse_iso_date("membership_expired_date"),
            "is_deleted": parse_flag("is_deleted"),
        }
    )


def typed_lead_logs(raw: DataFrame) -> DataFrame:
    """Lead history rows with ``created_at`` as an instant; other columns as stored."""
    return raw.withColumn("created_at", parse_instant("created_at"))


def typed_transactions(raw: DataFrame) -> DataFrame:
    """Payment rows: instant time, upper-cased status and type, trimmed place and zone."""
    return raw.withColumns(
        {
            "transaction_status": upper_trim("transaction_status"),
            "transaction_at": parse_instant("transaction_at"),
            "transaction_location": strip_ws("transaction_location"),
            "timezone_transaction": strip_ws("timezone_transaction"),
            "transaction_type": upper_trim("transaction_type"),
        }
    )


def typed_rewards(raw: DataFrame) -> DataFrame:
    """Reward lookup with a numeric ``reward_value`` and whole ``num_reward_days``."""
    value = parse_number("reward_value")
    return raw.select(
        "id",
        value.alias("reward_value"),
        whole_days(value).alias("num_reward_days"),
        "reward_type",
        parse_instant("created_at").alias("created_at"),
    )


def typed_statuses(raw: DataFrame) -> DataFrame:
    return raw.withColumn("created_at", parse_instant("created_at"))


def job(fn):
    """Let a plan taking :class:`Sources` also be called as ``fn(spark, folder, ...)``."""

    @functools.wraps(fn)
    def run(first, *args, **kwargs):
        from refaudit.session import ensure_checkpoint_dir

        if isinstance(first, SparkSession):
            ensure_checkpoint_dir(first)
            folder, *rest = args
            return fn(Sources(first, folder), *rest, **kwargs)
        ensure_checkpoint_dir(first.spark)
        return fn(first, *args, **kwargs)

    return run
