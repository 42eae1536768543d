"""Structured Streaming jobs over the referral sources.

Every job reads its source folder as a file stream with the declared schema, keeps its
state in Spark's checkpointed state store, and writes each micro-batch to a target
table with ``foreachBatch``. Writes are keyed by the batch id, so a batch replayed after
a failure rewrites the same output: a restart resumes without loss or double counting.

Targets are change logs: every micro-batch appends the current rows of the keys it
changed under its own ``batch_id`` partition (update output mode), and readers take the
newest row per key. A batch costs its own size, never the size of the whole state. Now and then
the verdict stream writes the current rows as a whole, so that readers need only later batches.

No watermark is set by default: late rows must still count, so state is kept for every
key. Pass ``watermark`` to bound state when a lateness limit is acceptable.

Each ``*_stream`` function runs its query until the available input is consumed
(``availableNow``) and returns the target table as a batch DataFrame.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from refaudit.functions.text import parse_flag, upper_trim
from refaudit.functions.times import parse_instant
from refaudit.operators.latest import REFERRAL_TIE_BREAK, current_referrals, latest_per_key, number_of_nulls
from refaudit.plans import sql_common as Q
from refaudit.plans.enrich import for_referrals
from refaudit.plans.verdicts import referral_verdicts
from refaudit.session import new_work_dir, saved
from refaudit.sources.schemas import RAW_SCHEMAS
from refaudit.sources.tables import Sources

SEVEN_DAYS_MICROS = 7 * 24 * 3600 * 1_000_000


def stream_path(path: str) -> str:
    """A file-stream path for a table stored as a folder or as one file.

    The file source watches folders; a single local file is addressed through a glob
    that matches exactly that file.
    """
    if os.path.isfile(path):
        head, name = os.path.split(path)
        return os.path.join(head, f"[{name[0]}]{name[1:]}")
    return path


def read_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader: DataStreamReader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(os.path.join(folder, f"{table}.parquet")))


def _run(query_df: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    q = (
        query_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _dirs(spark: SparkSession, name: str, target: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = None if (target and checkpoint) else new_work_dir(spark, name)
    return target or os.path.join(base, "target"), checkpoint or os.path.join(base, "checkpoint")


def _changes_sink(target: str) -> Callable[[DataFrame, int], None]:
    """Append the batch's rows under ``batch_id=<epoch>``.

    A batch replayed after a failure overwrites only its own partition, and nothing is
    ever deleted, so the target survives a crash at any point.
    """

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(target, f"batch_id={epoch}"))

    return sink


def read_changes(spark: SparkSession, target: str, schema) -> DataFrame:
    """All rows appended to a change log, with their ``batch_id``; empty when none yet."""
    try:
        return spark.read.parquet(target)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            # The filter lets the optimizer drop every join with the empty log.
            return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0)).where("false")
        raise


#: Batches of the verdict stream after which its logs are compacted.
COMPACT_EVERY = 20


def _last_compaction(spark: SparkSession, target: str, before_batch: int | None = None) -> tuple[int, str] | None:
    """Last batch and folder of the newest compaction, if it has only earlier batches."""
    done = read_changes(spark, f"{target}-compacted/list", "upto bigint, folder string").select("upto", "folder")
    if before_batch is not None:
        done = done.where(F.col("upto") < before_batch)
    last = done.orderBy(F.desc("upto"), "folder").first()
    return last and tuple(last)


def compact(spark: SparkSession, target: str, keys: list[str], schema, upto: int) -> None:
    """Write the current row per key after batch ``upto`` as a whole.

    The list of compactions gets its entry afterwards, as a single file, so readers never see an
    unfinished one. The log itself stays as it is.
    """
    folder = f"{target}-compacted/{uuid.uuid4().hex}"
    read_current(spark, target, keys, schema, before_batch=upto + 1).write.parquet(folder)
    spark.createDataFrame([(upto, folder)], "upto bigint, folder string").coalesce(1).write.mode("append").parquet(f"{target}-compacted/list")


def read_current(spark: SparkSession, target: str, keys: list[str], schema, before_batch: int | None = None) -> DataFrame:
    """The current row per key of a change log: the row from the newest batch.

    Each batch writes the full current row of every key it changed, so the newest row is
    the current one (merge on read). ``before_batch`` reads the state as it was before a
    batch, which makes replaying that batch idempotent.
    """
    changes = read_changes(spark, target, schema)
    if before_batch is not None:
        changes = changes.where(F.col("batch_id") < before_batch)
    if compacted := _last_compaction(spark, target, before_batch):
        upto, folder = compacted
        changes = changes.where(F.col("batch_id") > upto).unionByName(spark.read.parquet(folder).withColumn("batch_id", F.lit(upto)))
    if len(changes.select("batch_id").distinct().take(2)) < 2:
        return changes.drop("batch_id")  # a batch has each key once
    return latest_per_key(changes, keys, [F.col("batch_id").desc()], ties=()).drop("batch_id")


# --- current referral state --------------------------------------------------------------

REFERRAL_STATE_COLUMNS = [
    "referral_id", "updated_at", "user_referral_status_id", "referral_reward_id", "transaction_id", "referrer_id",
]


def current_state_aggregate(versions: DataFrame) -> DataFrame:
    """Streaming-safe current version per referral: the least of an ordered struct.

    The order is that of ``current_referrals``: latest ``updated_at``, larger status id, has
    a transaction id, has a reward id, fewer nulls, then its tie-break columns ascending, nulls last.
    The raw columns follow, so exact repeats collapse.
    """
    raw_cols = [c for c in versions.columns if c != "referral_id"]
    values = {c: F.col(c) for c in REFERRAL_TIE_BREAK} | {"referral_at": parse_instant("referral_at")}
    newest_first = [-F.unix_micros(parse_instant("updated_at")), -F.col("user_referral_status_id").cast("long")]
    order = [x for c in newest_first for x in (c.isNull(), c)]
    order += [F.col("transaction_id").isNull(), F.col("referral_reward_id").isNull()]
    order += [number_of_nulls([*REFERRAL_TIE_BREAK])] + [x for c in values.values() for x in (c.isNull(), c)]
    ordered = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)], *map(F.col, raw_cols))
    agg = versions.groupBy("referral_id").agg(F.min(ordered).alias("v"))
    return agg.select("referral_id", *[F.col(f"v.{c}").alias(c) for c in raw_cols])


def referral_state_stream(
    spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Current row per referral kept from a stream of referral versions.

    The state store holds the current version per referral; each batch appends only the
    referrals it changed (update mode), so a batch costs its own size, not the table's.
    """
    target, checkpoint = _dirs(spark, "referral-state", target, checkpoint)
    query = current_state_aggregate(read_stream(spark, folder, "user_referrals", max_files_per_trigger))
    _run(query, "update", _changes_sink(target), checkpoint)
    state = read_current(spark, target, ["referral_id"], query.schema)
    return state.select(
        "referral_id",
        parse_instant("updated_at").alias("updated_at"),
        "user_referral_status_id",
        "referral_reward_id",
        "transaction_id",
        "referrer_id",
    )


# --- latest log per referral -----------------------------------------------------------


def latest_log_aggregate(logs: DataFrame) -> DataFrame:
    """Latest log row per referral: a null time counts latest, then time, then id."""
    t = parse_instant("created_at")
    ordered = F.struct(
        t.isNull().alias("_null_time"),
        t.alias("created_at"),
        F.col("id").alias("log_id"),
        F.col("is_reward_granted"),
        F.col("source_transaction_id"),
    )
    agg = logs.where(F.col("user_referral_id").isNotNull()).groupBy("user_referral_id").agg(F.max(ordered).alias("v"))
    return agg.select(
        "user_referral_id", F.col("v.log_id").alias("log_id"), F.col("v.created_at").alias("created_at"),
        parse_flag(F.col("v.is_reward_granted")).alias("granted"),
    )


def latest_log_stream(
    spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Latest log row per referral, kept current as log rows stream in."""
    target, checkpoint = _dirs(spark, "latest-log", target, checkpoint)
    query = latest_log_aggregate(read_stream(spark, folder, "user_referral_logs", max_files_per_trigger))
    _run(query, "update", _changes_sink(target), checkpoint)
    return read_current(spark, target, ["user_referral_id"], query.schema)


# --- referrals per referrer and hour -------------------------------------------------------


def hourly_counts(versions: DataFrame, watermark: str | None = None) -> DataFrame:
    """Distinct referrals per (referrer, UTC hour), every version's (referrer, hour) counted."""
    hour_micros = F.lit(3_600_000_000)
    start = F.timestamp_micros(F.floor(F.unix_micros(parse_instant("referral_at")) / hour_micros) * hour_micros)
    v = versions.select("referrer_id", "referral_id", start.alias("hour_start")).where(
        F.col("referrer_id").isNotNull() & F.col("hour_start").isNotNull()
    )
    if watermark:
        v = v.withWatermark("hour_start", watermark)
    distinct = v.dropDuplicates(["referrer_id", "hour_start", "referral_id"])
    return distinct.groupBy("referrer_id", "hour_start").agg(F.count(F.lit(1)).alias("referrals"))


def referrer_hourly_stream(
    spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, watermark: str | None = None,
) -> DataFrame:
    """Referrals per referrer and hour; each batch appends the counts it changed."""
    target, checkpoint = _dirs(spark, "referrer-hourly", target, checkpoint)
    query = hourly_counts(read_stream(spark, folder, "user_referrals", max_files_per_trigger), watermark)
    _run(query, "update", _changes_sink(target), checkpoint)
    return read_current(spark, target, ["referrer_id", "hour_start"], query.schema)


# --- referral and payment matching -------------------------------------------------------


def payment_matches(referrals: DataFrame, payments: DataFrame) -> DataFrame:
    """Stream-stream join: payments of a referral's transaction within seven days after it."""
    r = referrals.select(
        "referral_id", F.col("transaction_id").alias("r_tx"), parse_instant("referral_at").alias("referral_at")
    ).where(F.col("r_tx").isNotNull() & F.col("referral_at").isNotNull())
    p = payments.select(
        F.col("transaction_id").alias("p_tx"),
        parse_instant("transaction_at").alias("transaction_at"),
        upper_trim("transaction_status").alias("status"),
    ).where(F.col("p_tx").isNotNull() & F.col("transaction_at").isNotNull())
    cond = (
        (F.col("r_tx") == F.col("p_tx"))
        & (F.col("transaction_at") >= F.col("referral_at"))
        & (F.unix_micros("transaction_at") <= F.unix_micros("referral_at") + SEVEN_DAYS_MICROS)
    )
    return r.join(p, cond).select(
        "referral_id", F.col("r_tx").alias("transaction_id"), "transaction_at", "status"
    )


def payment_match_stream(
    spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Referral-payment pairs found as both tables stream in (no watermark: late rows match)."""
    target, checkpoint = _dirs(spark, "payment-match", target, checkpoint)
    refs = read_stream(spark, folder, "user_referrals", max_files_per_trigger)
    pays = read_stream(spark, folder, "paid_transactions", max_files_per_trigger)
    query = payment_matches(refs, pays)
    _run(query, "append", _changes_sink(target), checkpoint)
    found = read_changes(spark, target, query.schema)
    return found.groupBy("referral_id", "transaction_id", "transaction_at").agg(F.min("status").alias("status"))


# --- verdicts recomputed when referrals, logs or payments change -----------------------------

_TOUCH_SCHEMA = "kind string, referral_id string, transaction_id string"


def source_exists(spark: SparkSession, folder: str, table: str) -> bool:
    """Whether a source table is present (checked through Spark, on any file system)."""
    try:
        spark.read.schema(RAW_SCHEMAS[table]).parquet(os.path.join(folder, f"{table}.parquet")).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise


def _touches(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    """One stream of changes: referral versions, log rows and payment rows (tables that
    are absent contribute nothing)."""
    refs = read_stream(spark, folder, "user_referrals", max_files_per_trigger)
    raw_cols = RAW_SCHEMAS["user_referrals"].fieldNames()
    versions = refs.select(
        F.lit("referral").alias("kind"), F.struct(*raw_cols).alias("payload"),
        F.col("referral_id"), F.col("transaction_id"),
    )
    out = versions
    if source_exists(spark, folder, "user_referral_logs"):
        out = out.unionByName(read_stream(spark, folder, "user_referral_logs", max_files_per_trigger).select(
            F.lit("log").alias("kind"), F.lit(None).cast(RAW_SCHEMAS["user_referrals"]).alias("payload"),
            F.col("user_referral_id").alias("referral_id"), F.lit(None).cast("string").alias("transaction_id"),
        ))
    if source_exists(spark, folder, "paid_transactions"):
        out = out.unionByName(read_stream(spark, folder, "paid_transactions", max_files_per_trigger).select(
            F.lit("payment").alias("kind"), F.lit(None).cast(RAW_SCHEMAS["user_referrals"]).alias("payload"),
            F.lit(None).cast("string").alias("referral_id"), F.col("transaction_id"),
        ))
    return out


def _verdict_sink(folder: str, target: str, compact_every: int) -> Callable[[DataFrame, int], None]:
    """Per batch: merge the new referral versions into the referral state, find every
    referral the batch touches (its versions, logs, or payments of its transaction), and
    append fresh verdicts for exactly those referrals, with what they change in the counts."""
    schema = RAW_SCHEMAS["user_referrals"]
    state_dir, verdict_dir, count_dir = (os.path.join(target, name) for name in ("state", "verdicts", "counts"))

    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch = saved(batch, "batch")
        versions = batch.where(F.col("kind") == "referral").select("payload.*")
        before = read_current(spark, state_dir, ["referral_id"], schema, before_batch=epoch)
        touched_state = before.join(versions.select("referral_id").distinct(), "referral_id", "left_semi")
        merged = current_referrals(touched_state.unionByName(versions))
        merged.write.mode("overwrite").parquet(os.path.join(state_dir, f"batch_id={epoch}"))

        state = read_current(spark, state_dir, ["referral_id"], schema, before_batch=epoch + 1)
        src = Sources(spark, folder).with_table("user_referrals", state)
        new_dir = os.path.join(verdict_dir, f"batch_id={epoch}")
        new = lambda: spark.read.schema(VERDICT_SCHEMA).parquet(new_dir).select(*VERDICT, F.lit(1).alias("change"))
        if before.isEmpty():  # all referrals are new, so all are judged and none has an old verdict
            referral_verdicts(src).write.mode("overwrite").parquet(new_dir)
            changes = new()
        else:
            by_id = batch.where(F.col("referral_id").isNotNull()).select("referral_id")
            by_tx = state.join(
                batch.where(F.col("kind") == "payment").select("transaction_id").distinct(), "transaction_id", "left_semi"
            ).select("referral_id")
            touched = by_id.unionByName(by_tx).distinct().checkpoint()
            referral_verdicts(for_referrals(src, touched)).write.mode("overwrite").parquet(new_dir)
            old = read_current(spark, verdict_dir, ["referral_id"], VERDICT_SCHEMA, before_batch=epoch).join(touched, "referral_id", "left_semi")
            changes = old.select(*VERDICT, F.lit(-1).alias("change")).unionAll(new())
        changes.groupBy(*VERDICT).agg(F.sum("change").alias("change")).where("change != 0").write.mode("overwrite").parquet(os.path.join(count_dir, f"batch_id={epoch}"))
        if (epoch + 1) % compact_every == 0:
            compact(spark, state_dir, ["referral_id"], schema, epoch)
            compact(spark, verdict_dir, ["referral_id"], VERDICT_SCHEMA, epoch)

    return sink


VERDICT = ["is_business_logic_valid", "business_logic_reason"]


def run_verdict_stream(
    spark: SparkSession, folder: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY
) -> None:
    _run(_touches(spark, folder, max_files_per_trigger), "append", _verdict_sink(folder, target, compact_every), checkpoint)


VERDICT_SCHEMA = (
    "referral_id string, referrer_id string, transaction_id string, referral_status string, reward_value double, "
    "is_business_logic_valid boolean, business_logic_reason string"
)


def verdict_upsert(
    spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Verdict table keyed by referral, recomputed for the referrals each change touches."""
    target, checkpoint = _dirs(spark, "verdicts", target, checkpoint)
    run_verdict_stream(spark, folder, target, checkpoint, max_files_per_trigger)
    return read_current(spark, os.path.join(target, "verdicts"), ["referral_id"], VERDICT_SCHEMA)


def running_reason_counts(spark: SparkSession, target: str, after_batch: int | None = None) -> DataFrame:
    """Referrals per verdict reason after the last batch, or after an earlier one."""
    changes = read_changes(spark, os.path.join(target, "counts"), "is_business_logic_valid boolean, business_logic_reason string, change bigint")
    if after_batch is not None:
        changes = changes.where(F.col("batch_id") <= after_batch)
    return changes.groupBy(*VERDICT).agg(F.sum("change").alias("referrals")).where("referrals != 0")


def reason_counts_stream(
    spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running referrals per verdict reason as referral versions, logs and payments stream in.

    Each batch takes the old verdicts of the referrals it touches out of the counts and adds the
    new ones.
    """
    target, checkpoint = _dirs(spark, "verdicts", target, checkpoint)
    run_verdict_stream(spark, folder, target, checkpoint, max_files_per_trigger)
    return running_reason_counts(spark, target)


# --- reference SQL (DuckDB) for the final state of each stream ---------------------------

REFERRAL_STATE_STREAM_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE) + f"""
SELECT referral_id, {Q.instant('updated_at')} AS updated_at, user_referral_status_id, referral_reward_id,
       transaction_id, referrer_id
FROM cur"""

LATEST_LOG_STREAM_SQL = Q.with_ctes(Q.LATEST_LOGS_CTE) + f"""
SELECT user_referral_id, id AS log_id, {Q.instant('created_at')} AS created_at,
       {Q.flag('is_reward_granted')} AS granted
FROM lg"""

REFERRER_HOURLY_STREAM_SQL = f"""
SELECT referrer_id, date_trunc('hour', {Q.instant('referral_at')}) AS hour_start,
       count(DISTINCT referral_id) AS referrals
FROM user_referrals
WHERE referrer_id IS NOT NULL AND {Q.instant('referral_at')} IS NOT NULL GROUP BY ALL"""

PAYMENT_MATCH_STREAM_SQL = f"""
SELECT DISTINCT r.referral_id, r.transaction_id, {Q.instant('p.transaction_at')} AS transaction_at,
       upper(trim(p.transaction_status)) AS status
FROM user_referrals r JOIN paid_transactions p ON r.transaction_id = p.transaction_id
WHERE {Q.instant('p.transaction_at')} >= {Q.instant('r.referral_at')}
  AND {Q.instant('p.transaction_at')} <= {Q.instant('r.referral_at')} + INTERVAL 7 DAYS"""
