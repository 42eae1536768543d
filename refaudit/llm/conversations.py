"""Conversation repair: the cheapest edits that give a conversation its regular form.

Regular conversations may open with a system turn; then user and assistant take turns, and the
assistant has the last word. Empty and repeated turns must go. Turns can also get another role,
and missing ones are put in without text. Iterative deepening finds the cheapest edits: a
depth-first search in the alphabetical order of the edits, under a bound on their cost that
rises until a path is accepted. States that failed with some cost left are not searched again
with less. Long conversations are searched a stretch at a time, from their end.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
UNFINISHED_COST = 3
#: What may follow in each state: at the start, after the system, the user and the assistant.
NEXT_ROLE = ["user", "user", "assistant", "user"]
AFTER = {"user": 2, "assistant": 3}
#: Cost and edits that end a conversation in each state.
ENDINGS = [(0, ""), (6, INSERT * 2), (3, INSERT), (0, "")]
#: Turns searched at once.
STRETCH = 32

#: Spaces of any kind, at which a text may end.
SPACES = " \t\n\x0b\f\r"


def _steps(turn: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edit, its cost, the next state and the turns used up, in the order of the edits.

    ``turn`` is the initial of the role, in upper case if the turn is unfinished, or "-" if it
    must go.
    """
    role = NEXT_ROLE[state]
    yield DELETE, COSTS[DELETE], state, 1
    yield INSERT, COSTS[INSERT], AFTER[role], 0
    if turn != "-":
        more = UNFINISHED_COST if turn.isupper() else 0
        if turn.lower() == "s" and state == 0:
            yield KEEP, COSTS[KEEP] + more, 1, 1
        elif turn.lower() == role[0]:
            yield KEEP, COSTS[KEEP] + more, AFTER[role], 1
        yield REROLE, COSTS[REROLE] + more, AFTER[role], 1


@lru_cache(1 << 16)
def _stretch(turns: str, start: int, ends: tuple[int, ...]) -> tuple[int, str, int]:
    """Cheapest cost, edits and last state for a stretch, if ``ends`` is what each last state
    costs later on."""
    least = [min(ends)]
    for turn in reversed(turns):  # no path is cheaper than this
        least.append(least[-1] + (COSTS[DELETE] if turn == "-" else UNFINISHED_COST if turn.isupper() else 0))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def search(at: int, state: int, left: int) -> tuple[str, int] | None:
        if at == len(turns):
            return ("", state) if ends[state] <= left else None
        if failed.get((at, state), -1) >= left:
            return None
        for edit, cost, after, used in _steps(turns[at], state):
            if cost + least[at + used] <= left and (found := search(at + used, after, left - cost)):
                return edit + found[0], found[1]
        failed[at, state] = left
        return None

    bound = least[0]
    while not (found := search(0, start, bound)):
        bound += 1
    return bound, *found


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits (the first in the alphabet among the cheapest) of a whole conversation."""
    starts = range(0, len(turns), STRETCH)
    ends, later = tuple(cost for cost, _ in ENDINGS), []
    for start in reversed(starts):
        later.append(ends)
        ends = tuple(_relative(turns[start : start + STRETCH], state, ends)[0] for state in range(4))
    cost, state, edits = ends[0], 0, []
    for start in starts:
        _, found, state = _relative(turns[start : start + STRETCH], state, later.pop())
        edits.append(found)
    return cost, "".join([*edits, ENDINGS[state][1]])


def _relative(turns: str, state: int, ends: tuple[int, ...]) -> tuple[int, str, int]:
    """As ``_stretch``, which then meets the same few values of ``ends`` again and again."""
    base = min(ends)
    cost, edits, last = _stretch(turns, state, tuple(x - base for x in ends))
    return cost + base, edits, last


def _ordered_turns(turns: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The columns in use, with a space for null roles and texts, and the order of turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), digest.alias("digest")), [F.asc_nulls_first("turn"), F.asc("role"), F.asc("digest")]


def _streamed(turns: DataFrame, each: Callable[[Iterator[tuple]], Iterator[tuple]], fields: str) -> DataFrame:
    """What ``each`` makes of the rows of one conversation after the other, after its conv_id.

    Rows come sorted, conv_id first, and one at a time, so a conversation of any length fits.
    """
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = ((name, *values) for name, group in groupby(rows, key=itemgetter(0)) for values in each(group))
        for some in batched(found, 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), arrow.types, strict=True)], arrow.names)

    return turns.mapInArrow(run, schema)


def _audit(rows: Iterator[tuple]) -> Iterator[tuple]:
    faults, turns, illegal, distinct = Counter(), [], 0, 0
    first = last = before = None
    for _, turn, initial, fault in rows:
        if turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        faults[fault] += 1
        turns.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    gaps = last - first + 1 - distinct if distinct else 0
    yield gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *cheapest_edits("".join(turns))


def conversation_audits(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``turns`` (conv_id, turn, role, text).

    A turn is blank, or else a duplicate if role and text came before, or else truncated if its
    last visible character is none of ``.!?``; a null text is blank. gaps are the numbers
    missing between the first and the last turn, illegal the neighbours whose roles can't follow
    each other. The initials of the edits are in ``audit``: delete, insert, keep, rerole. Turns
    go by number, null first; those with the same number by role and text. Other columns are
    ignored.
    """
    rows, order = _ordered_turns(turns)
    seen, initial = F.rtrim(F.col("text"), F.lit(SPACES)), F.substring("role", 1, 1)
    narrow = rows.select(
        "conv_id",
        "turn",
        "role",
        "digest",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(seen == "", "blank").when(~F.substring(seen, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"),
    ).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("copy") & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    judged = narrow.withColumn("copy", copy).sortWithinPartitions("conv_id", *order).select("conv_id", "turn", "initial", fault.alias("fault"))
    return _streamed(judged, _audit, "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn that a repaired conversation has."""
    state, (_, edits, *_) = 0, next(rows)
    for edit in edits:
        role, text = (NEXT_ROLE[state], "") if edit == INSERT else next(rows)[2:]
        if edit == DELETE:
            continue
        if edit == REROLE:
            role = NEXT_ROLE[state]
        state = 1 if edit == KEEP and state == 0 and role[0] == "s" else AFTER[NEXT_ROLE[state]]
        yield edit, role, text


def _edits_then_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Sorted rows for each conversation: one with its edits, then its turns."""
    rows, order = _ordered_turns(turns)
    edits = audits.select("conv_id", "audit", *(F.lit(None).cast(t).alias(c) for c, t in rows.dtypes[1:]))
    both = edits.unionByName(rows.withColumn("audit", F.lit(None).cast("string"))).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", F.desc_nulls_last("audit"), *order).select("conv_id", "audit", "role", "text")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation after the edits that ``conversation_audits`` found:
    conv_id, turn (from 0), edit, role and text."""
    return _streamed(_edits_then_turns(turns, audits), lambda rows: ((i, *turn) for i, turn in enumerate(_repaired(rows))), "turn bigint, edit string, role string, text string")


def _digest(rows: Iterator[tuple]) -> Iterator[tuple[str]]:
    digest = hashlib.sha256()
    for i, (_, role, text) in enumerate(_repaired(rows)):
        digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
    yield (digest.hexdigest(),)


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation: its lines ``role:text``, joined by newlines."""
    return _streamed(_edits_then_turns(turns, audits), _digest, "repaired_sha256 string")
