"""Tokens against Python's own HMAC, links between exported tables, and a secret that plans don't show."""

from __future__ import annotations

import hashlib
import hmac
import os
from collections import Counter

import pytest

from refaudit.plans.privacy import keyed_tokens, pseudonymised_export
from refaudit.sources.schemas import RAW_SCHEMAS

#: Made up for these tests.
SECRET = b"not a real secret"


def token(text: str | None, kind: str = "person") -> str | None:
    return text and hmac.new(SECRET, f"{kind}:{text}".encode(), hashlib.sha256).hexdigest()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_referrals_keep_their_rows_and_links(spark, data_root, scratch, sample):
    folder, out = os.path.join(data_root, sample), os.path.join(scratch, "export")
    rows = pseudonymised_export(spark, folder, out_dir=out, secret=SECRET).collect()
    digits = lambda phone: "".join(c for c in phone or "" if c in "0123456789")
    local = lambda phone: "0" + digits(phone)[2:] if digits(phone).startswith("62") else digits(phone)
    raw = spark.read.parquet(f"{folder}/user_referrals.parquet").collect()
    assert Counter(map(tuple, rows)) == Counter(
        (r.referral_id, r.referral_at, token(r.referrer_id), token(r.referee_id), token(local(r.referee_phone) or None, "phone"), r.referral_reward_id, r.referral_source, r.transaction_id, r.updated_at, r.user_referral_status_id)
        for r in raw
    )
    users = spark.read.option("header", True).csv(f"{out}/user_logs").select("user_token").distinct().collect()
    assert {r.user_token for r in users} == {token(r.user_id) for r in spark.read.parquet(f"{folder}/user_logs.parquet").select("user_id").collect()}


def test_no_name_phone_or_id_is_written(spark, sf001, scratch):
    out = os.path.join(scratch, "export")
    pseudonymised_export(spark, sf001, out_dir=out)
    text = "".join(open(os.path.join(d, f), encoding="utf8").read() for d, _, files in os.walk(out) for f in files if f.endswith(".csv"))
    for table, columns in {"user_referrals": ["referrer_id", "referee_id", "referee_phone", "referee_name"], "user_logs": ["user_id", "phone_number", "name"], "lead_logs": ["lead_id"]}.items():
        for row in spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{sf001}/{table}.parquet").select(*columns).limit(300).collect():
            assert not [v for v in row if v and len(v) > 8 and v in text]


def test_secret_is_not_in_the_plan(spark):
    df = spark.createDataFrame([("x",), (None,)], "id string")
    tokens = df.select(keyed_tokens(spark, SECRET)(df["id"], "person").alias("token"))
    assert [r.token for r in tokens.collect()] == [token("x"), None]
    plan = tokens._jdf.queryExecution()
    padded = bytes(b ^ 0x36 for b in SECRET)
    for shown in (plan.toString(), plan.executedPlan().toString(), tokens._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))):
        for key in (SECRET, padded):
            assert key.hex() not in shown.lower() and key.decode() not in shown and str(list(key))[1:-1] not in shown
    with pytest.raises(ValueError):
        keyed_tokens(spark, b"x" * 65)
