"""Conversations brought back to alternating turns by the cheapest edits.

A repaired conversation has an optional system turn, then user and assistant
turns in pairs, or no turns at all.  Every turn is kept, given another role or
deleted, and turns may be inserted before it.  Each choice is an edge between
what came last before and after the turn.  The edge's weight is one whole
number: its high digits are the cost, and every turn has two digits further
down for the letters of its edits, filled up with zeros.  The smallest sum
along a path is therefore the cheapest repair, and among equally cheap ones
that whose letters come first in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from labelbench.llm.near_duplicates import groups_of
from labelbench.llm.ordered import numbered
from labelbench.llm.staging import if_small, stage

#: What came last: nothing yet, or a turn of this role.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = [None, "system", "user", "assistant"]
#: The role that may follow, apart from a system turn at the start.
NEXT = [USER, USER, ASSISTANT, USER]
#: Letters of the edits, by digit; 0 fills up.
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
EDITS = [None, "delete", "insert", "keep", "rerole"]
#: Turns, or runs of turns, that one path search covers.
SPAN = 512
#: Costs of the end of a conversation by what came last, with the letters of turns inserted there.
ENDS = [(START, START, 0, 0), (SYSTEM, START, 4, INSERT << 3 | INSERT), (USER, START, 2, INSERT << 3), (ASSISTANT, START, 0, 0)]

Edge = tuple[int, int, int, int]


@cache
def turn_edges(initial: str, fault: str | None) -> list[Edge]:
    """Choices for one turn: what came last before and after it, cost, letters of the edits.

    One inserted turn before another is enough: two are a pair that can be left out.
    """
    edges = []
    for before in range(4):
        for last, cost, letters in ((before, 0, 0), (NEXT[before], 2, INSERT)):
            def add(after: int, more: int, letter: int, cost=cost, letters=letters, before=before) -> None:
                edges.append((before, after, cost + more, letters << 3 | letter if letters else letter << 3))
            add(last, 3, DELETE)
            if fault in (None, "truncated"):
                cut = int(fault is not None)
                add(NEXT[last], 2 + cut, REROLE)
                if initial == ROLES[NEXT[last]][0]:
                    add(NEXT[last], cut, KEEP)
                elif initial == "s" and last == START:
                    add(SYSTEM, cut, KEEP)
    return edges


def paths(steps: list[list[Edge]], enter: int) -> dict[int, tuple[int, int, bytes]]:
    """The least path from ``enter`` to every end: cost, letters as one number, letters and ends of each step."""
    n = len(steps)
    least = {enter: 0}
    for i, edges in enumerate(steps):
        found: dict[int, int] = {}
        letter, state = 2 * n + 6 * (n - 1 - i), 2 * (n - 1 - i)
        for before, after, cost, letters in edges:
            if before in least:
                weight = least[before] + (cost << 8 * n) + (letters << letter) + (after << state)
                if after not in found or weight < found[after]:
                    found[after] = weight
        least = found
    out = {}
    for leave, weight in least.items():
        letters = weight >> 2 * n & (1 << 6 * n) - 1
        steps_taken = bytes((letters >> 6 * k & 63) << 2 | weight >> 2 * k & 3 for k in range(n - 1, -1, -1))
        out[leave] = weight >> 8 * n, letters, steps_taken
    return out


def joined(found: dict[tuple[int, int], tuple[int, int, bytes]]) -> list[Edge]:
    """Paths over a run of steps as edges of one step; letters are compared by their rank.

    Letters of the same turns are never the beginning of one another, so their
    order is not changed by what follows.
    """
    rank = {letters: i for i, letters in enumerate(sorted({f[1] for f in found.values()}))}
    return [(enter, leave, cost, rank[letters]) for (enter, leave), (cost, letters, _) in found.items()]


def every_path(steps: list[list[Edge]], enters=range(4)) -> dict[tuple[int, int], tuple[int, int, bytes]]:
    return {(enter, leave): p for enter in enters for leave, p in paths(steps, enter).items()}


def cheapest(steps: list[list[Edge]], enter: int, leave: int) -> list[int]:
    """What came last after each step on the least path; long ways are searched run by run."""
    if len(steps) <= SPAN:
        return [x & 3 for x in paths(steps, enter)[leave][2]]
    runs = [steps[i:i + SPAN] for i in range(0, len(steps), SPAN)]
    out = []
    for run, after in zip(runs, cheapest([joined(every_path(r)) for r in runs], enter, leave), strict=True):
        out += cheapest(run, enter, after)
        enter = after
    return out


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per run of turns: its rows, and every way through it."""
    for run in groups_of(batches, ["key", "run"]):
        key, number = run.column("key")[0], run.column("run")[0]
        steps = [turn_edges(*x) for x in zip(run.column("initial").to_pylist(), run.column("fault").to_pylist(), strict=True)]
        found = every_path(steps, range(4) if number.as_py() else [START])
        ways = [{"enter": a, "leave": b, "cost": c, "letters": d, "steps": found[a, b][2]} for a, b, c, d in joined(found)]
        yield pa.RecordBatch.from_pylist([{"key": key.as_py(), "run": number.as_py(), "rows": run.column("row").to_pylist(), "ways": ways}],
                                         RUNS)


WAYS = [("enter", pa.int64()), ("leave", pa.int64()), ("cost", pa.int64()), ("letters", pa.int64()), ("steps", pa.binary())]
RUNS = pa.schema([("key", pa.string()), ("run", pa.int64()), ("rows", pa.list_(pa.int64())), ("ways", pa.list_(pa.struct(WAYS)))])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What comes last before and after each run of a conversation, and whether it is the last one."""
    for runs in groups_of(batches, ["key"]):
        steps = [[tuple(w.values()) for w in ways] for ways in runs.column("ways").to_pylist()]
        after = cheapest([*steps, ENDS], START, START)[:-1]
        yield pa.RecordBatch.from_arrays(
            [runs.column("key").combine_chunks(), runs.column("run").combine_chunks(), pa.array([START, *after[:-1]], pa.int64()),
             pa.array(after, pa.int64()), pa.array([False] * (len(after) - 1) + [True])], ["key", "run", "enter", "leave", "closes"])


def _spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per edit, in order: ``place`` leaves room for turns inserted before and after."""
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            last, place = r["enter"], 4 * SPAN * r["run"]
            for row, step in zip(r["rows"], r["steps"], strict=True):
                first, second = step >> 5, step >> 2 & 7
                if second:
                    last = NEXT[last]
                    out.append((r["key"], place, None, EDITS[INSERT], ROLES[last]))
                out.append((r["key"], place + 1, row, EDITS[second or first], ROLES[step & 3]))
                last, place = step & 3, place + 4
            while r["closes"] and last in (SYSTEM, USER):
                last = NEXT[last]
                out.append((r["key"], place, None, EDITS[INSERT], ROLES[last]))
                place += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)],
                                         ["key", "place", "row", "edit", "new_role"])


def repair_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation alternate: ``conv_id, place, turn, edit, fault, given_role, role, text``.

    Rows are taken by ``turn``, nulls first, then by role and text.  A turn's
    ``fault`` is ``blank`` (null text too), ``duplicate`` (its role and text
    came earlier) or ``truncated`` (it does not end in ``.``, ``!`` or ``?``),
    the first that applies.  ``edit`` is ``keep`` (cost 0), ``rerole`` to user
    or assistant (2), ``delete`` (3, always for blank and duplicate turns) or
    ``insert`` of an empty turn (2); a truncated turn that stays costs 1.
    Roles count by their first letter, so only an unknown or missing role must
    change.  Deleted turns are listed with the rest; rows without a
    conversation id form one conversation.  ``place`` gives the order.

    Texts stay out of the search.  A conversation is searched in runs of turns
    that know every way through them, so its length is not bounded.
    """
    kind = turns.schema[conv_id].dataType
    rows = stage(turns.select(F.coalesce(F.concat(F.lit("c"), F.col(conv_id).cast("string")), F.lit("")).alias("key"),
                              F.col(turn).alias("turn"), F.col(role).alias("given_role"), F.col(text).alias("text"))
                 .withColumn("row", F.monotonically_increasing_id()), "turns")
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    narrow = rows.select("key", "turn", "row", F.coalesce("given_role", F.lit("")).alias("role"), last.alias("last"),
                         F.xxhash64("given_role", "text").alias("h1"), F.xxhash64("text", "given_role").alias("h2"))
    same = ["key", "h1", "h2"]
    firsts = stage(narrow.groupBy(*same).agg(F.count("*").alias("n"), F.min(F.struct("turn", "row")).alias("first"))
                   .where("n > 1").select(*same, F.col("first.row").alias("first")), "repeated-turns")
    fault = F.expr("case when coalesce(last, '') = '' then 'blank' when first != row then 'duplicate' when last not in ('.', '!', '?') then 'truncated' end")
    faults = (narrow.join(if_small(firsts), same, "left")
              .select("key", "turn", "role", "h1", "row", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")))
    ordered = stage(numbered(faults, "key", "turn", "role", "h1", "row").withColumn("run", F.floor(F.col("at") / SPAN)), "faults")
    runs = stage(ordered.repartition("key", "run").sortWithinPartitions("key", "run", "at").select("key", "run", "row", "initial", "fault")
                 .mapInArrow(_search, "key string, run long, rows array<long>, ways array<struct<enter:long,leave:long,cost:long,letters:long,steps:binary>>"), "runs")
    summary = F.transform("ways", lambda w: F.struct(w["enter"].alias("enter"), w["leave"].alias("leave"), w["cost"].alias("cost"), w["letters"].alias("letters")))
    chosen = (runs.select("key", "run", summary.alias("ways")).repartition("key").sortWithinPartitions("key", "run")
              .mapInArrow(_choose, "key string, run long, enter long, leave long, closes boolean"))
    way = F.filter("ways", lambda w: (w["enter"] == F.col("enter")) & (w["leave"] == F.col("leave")))[0]["steps"]
    edits = (runs.join(chosen, ["key", "run"]).select("key", "run", "rows", "enter", "closes", way.alias("steps"))
             .mapInArrow(_spell_out, "key string, place long, row long, edit string, new_role string"))
    kept = F.expr("case edit when 'keep' then given_role when 'delete' then null else new_role end")
    return (edits.join(rows.drop("key"), "row", "left").join(ordered.select("row", "fault"), "row", "left")
            .select(F.expr("nullif(key, '')").substr(F.lit(2), F.length("key")).cast(kind).alias("conv_id"), "place", "turn", "edit", "fault",
                    "given_role", kept.alias("role"), F.when(F.col("edit") == "insert", "").otherwise(F.col("text")).alias("text")))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, read turn by turn."""
    def start(key):
        return {"key": key, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}, [], sha256(), None, None, None

    def end():
        return now | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    now = None
    for batch in batches:
        done = []
        for r in batch.to_pylist():
            if now is None or r["key"] != now["key"]:
                if now:
                    done.append(end())
                now, audit, digest, last, before, sep = start(r["key"])
            audit.append(r["edit"][0].upper())
            now["cost"] += {"keep": 0, "delete": 3}.get(r["edit"], 2) + (r["fault"] == "truncated" and r["edit"] != "delete")
            if r["edit"] != "insert":
                if r["fault"]:
                    now[r["fault"]] += 1
                initial = (r["given_role"] or "")[:1]
                now["illegal"] += last is not None and last + initial not in ("su", "ua", "au")
                last = initial
                if r["turn"] is not None:
                    now["gaps"] += max(0, r["turn"] - before - 1) if before is not None else 0
                    before = r["turn"]
            if r["edit"] != "delete":
                digest.update(f"{sep or ''}{r['role']}:{r['text']}".encode())
                sep = "\n"
        if done:
            yield pa.RecordBatch.from_pylist(done, REPORT)
    if now:
        yield pa.RecordBatch.from_pylist([end()], REPORT)


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPORT = pa.schema([("key", pa.string()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def report_repairs(edits: DataFrame) -> DataFrame:
    """A row per conversation of :func:`repair_turns`.

    Columns: ``conv_id``; ``gaps`` in its turn numbers; turns by fault;
    ``illegal`` neighbours among the given roles; ``cost``; ``audit``, the
    first letters of its edits; ``repaired_sha256`` of its repaired turns as
    ``role:text`` lines.  A digest reads its text in order, so one task reads
    a conversation, turn by turn, without holding it.
    """
    kind = edits.schema["conv_id"].dataType
    return (edits.withColumn("key", F.coalesce(F.concat(F.lit("c"), F.col("conv_id").cast("string")), F.lit("")))
            .select("key", "place", "turn", "edit", "fault", "given_role", "role", "text")
            .repartition("key").sortWithinPartitions("key", "place")
            .mapInArrow(_report, "key string, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string, repaired_sha256 string")
            .select(F.expr("nullif(key, '')").substr(F.lit(2), F.length("key")).cast(kind).alias("conv_id"), *COUNTS, "audit", "repaired_sha256"))
