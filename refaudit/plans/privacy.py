"""Tables without names, phones and real person ids, for people outside the programme."""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refaudit.functions.text import phone_key
from refaudit.plans.quality import read_csv, write_csv
from refaudit.session import new_work_dir
from refaudit.sources.tables import Sources, job

#: Environment variable with the secret that tokens depend on.
SECRET_VARIABLE = "PSEUDONYM_SECRET"
#: Bytes that SHA-256 takes at once, to which HMAC pads its key.
_BLOCK = 64


def keyed_tokens(spark: SparkSession, secret: bytes) -> Callable[[Column, str], Column]:
    """A function that gives a text its token: HMAC-SHA-256 of its kind and itself.

    Equal texts of a kind have equal tokens. The secret reaches the tasks as data and not as a
    literal, since plans and event logs show literals.
    """
    if len(secret) > _BLOCK:
        raise ValueError(f"the secret may have {_BLOCK} bytes at most")
    key = secret.ljust(_BLOCK, b"\0")
    inner, outer = (bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C))
    keys = spark.createDataFrame([(inner, outer)], "inner binary, outer binary")

    def token(text: Column, kind: str) -> Column:
        message = F.concat(F.lit(f"{kind}:"), text).cast("binary")
        first = F.unhex(F.sha2(F.concat(keys.select("inner").scalar(), message), 256))
        return F.sha2(F.concat(keys.select("outer").scalar(), first), 256)

    return token


@job
def pseudonymised_export(src: Sources, out_dir: str | None = None, secret: bytes | None = None) -> DataFrame:
    """Write referrals, members and leads for outside auditors, and return the referrals.

    Tokens take the place of person ids and phones, and names are left out; all else stays as
    stored. A person has the same token in all three tables, so they join as the originals do.
    Two phones share a token if their digits agree, a leading 62 read as 0; one without digits
    has none. The secret is ``secret`` or the environment variable ``PSEUDONYM_SECRET``. The same
    one gives the same tokens again; without either, each run draws its own.
    """
    named = os.environ.get(SECRET_VARIABLE, "").encode()
    token = keyed_tokens(src.spark, secret or named or secrets.token_bytes(_BLOCK))
    person = lambda c, name: token(F.col(c), "person").alias(name)
    phone = lambda c: token(phone_key(c), "phone").alias("phone_token")
    exports = {
        "user_referrals": [
            "referral_id", "referral_at", person("referrer_id", "referrer_token"), person("referee_id", "referee_token"), phone("referee_phone"),
            "referral_reward_id", "referral_source", "transaction_id", "updated_at", "user_referral_status_id",
        ],
        "user_logs": ["id", person("user_id", "user_token"), phone("phone_number"), "homeclub", "timezone_homeclub", "membership_expired_date", "is_deleted"],
        "lead_logs": ["id", person("lead_id", "lead_token"), "source_category", "created_at", "preferred_location", "timezone_location", "current_status"],
    }
    out = out_dir or new_work_dir(src.spark, "pseudonymised")
    for table, columns in exports.items():
        write_csv(src[table].select(*columns), os.path.join(out, table))
    return read_csv(src.spark, os.path.join(out, "user_referrals"), src["user_referrals"].select(*exports["user_referrals"]).schema)
