"""Repairing the turns of conversations with the fewest edits.

A conversation is an optional system turn followed by pairs of a user and an
assistant turn, or nothing.  Turns that break this, are blank, repeat an earlier
turn or end in the middle of a sentence are kept, given another role or deleted,
and missing turns are inserted, at the least cost.

The first letters of the roles are aligned with every target string of a feasible
length (Wagner-Fischer).  The cost of the best alignment so far bounds the lengths
that are tried and the band of cells that is filled (Ukkonen).  Long conversations
are cut into blocks, whose alignments from each state of the target are found
apart from each other and then joined, so no task aligns more than a block.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.tables import written
from tallyrank.operators.ordering import with_group_position

#: Turns aligned at once.
BLOCK = 16

DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5  # costs; keeping a turn is free
OK, BLANK, REPEATED, TRUNCATED = ".", "b", "d", "t"

_WHITE = " \t\n\v\f\r"
_NEW, _SYSTEM, _USER, _ASSISTANT = "", "s", "u", "a"  # what the repaired conversation ends with so far
_FOLLOWS = {_NEW: "user", _SYSTEM: "user", _ASSISTANT: "user", _USER: "assistant"}


def _distance_cost(more: int) -> int:
    """The least cost of a target that has ``more`` turns than there are."""
    return INSERT * more if more > 0 else -DELETE * more


def _align(roles: str, faults: str, target: str, limit: int) -> tuple[int, str] | None:
    """The least cost of turning ``roles`` into ``target`` and the first audit in
    ASCII order that has it; None if it costs more than ``limit``.

    ``rest[i][j]`` is the cost of the turns from ``i`` for the target from ``j``.  It
    is filled where the edits that a cell's distance from the corners takes stay
    within ``limit``.
    """
    n, m = len(roles), len(target)
    far = limit + 1
    rest = [[far] * (m + 2) for _ in range(n + 2)]
    rest[n][m] = 0

    def matching(i: int, j: int) -> int:
        """The cost of keeping turn ``i`` or giving it another role, as the target has it at ``j``."""
        if i == n or j == m or faults[i] in (BLANK, REPEATED) or (target[j] == _SYSTEM != roles[i]):
            return far
        return (roles[i] != target[j]) * REROLE + (faults[i] == TRUNCATED) * UNFINISHED

    def inserting(j: int) -> int:
        return INSERT if j < m and target[j] != _SYSTEM else far

    for i in range(n, -1, -1):
        low, high = max(0, i - limit // DELETE), min(m, i + limit // INSERT)
        for j in range(high, low - 1, -1):
            if (i, j) != (n, m) and _distance_cost(j - i) + _distance_cost(m - n - j + i) <= limit:
                rest[i][j] = min(DELETE + rest[i + 1][j], inserting(j) + rest[i][j + 1],
                                 matching(i, j) + rest[i + 1][j + 1])
    if rest[0][0] > limit:
        return None
    i = j = 0
    audit = []
    while i < n or j < m:
        cost = rest[i][j]
        if DELETE + rest[i + 1][j] == cost:
            audit.append("D")
            i += 1
        elif inserting(j) + rest[i][j + 1] == cost:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if roles[i] == target[j] else "R")
            i, j = i + 1, j + 1
    return rest[0][0], "".join(audit)


def _targets(before: str, length: int) -> list[str]:
    """What may follow ``before`` in a repaired conversation, in ``length`` turns."""
    start = 1 if before == _USER else 0
    plain = ("ua" * (length // 2 + 1))[start:start + length]
    return [plain, _SYSTEM + plain[:-1]] if before == _NEW and length else [plain]


@lru_cache(maxsize=100_000)
def _block_ways(roles: str, faults: str, before: str) -> list[tuple[str, int, str]]:
    """The cheapest way through a block for each end that it can leave: end, cost, audit.

    Most blocks repeat a pattern of roles and faults, so they are looked up.
    """
    n = len(roles)
    best: dict[str, tuple[int, str]] = {}
    for length in sorted(range(n + 3), key=lambda m: _distance_cost(m - n)):
        for target in _targets(before, length):
            end = target[-1:] or before
            bound = best[end][0] if end in best else DELETE * n + INSERT * length
            limit = min(bound, 2 * _distance_cost(length - n) + 8)
            while (found := _align(roles, faults, target, limit)) is None and limit < bound:
                limit = min(bound, 2 * limit)
            if found is not None:
                best[end] = min(best.get(end, found), found)
    return [(end, *way) for end, way in best.items()]


def _joined(blocks: list[list[dict]]) -> tuple[int, str]:
    """Cost and audit of a whole conversation from the ways through its blocks.

    What all open ways have in common is settled, so that only their ends are compared.
    """
    settled, open_ways = [], {_NEW: (0, "")}
    for ways in blocks:
        after: dict[str, tuple[int, str]] = {}
        for way in ways:
            if way["before"] in open_ways:
                cost, audit = open_ways[way["before"]]
                found = (cost + way["cost"], audit + way["audit"])
                after[way["end"]] = min(after.get(way["end"], found), found)
        common = os.path.commonprefix([audit for _, audit in after.values()])
        settled.append(common)
        open_ways = {end: (cost, audit[len(common):]) for end, (cost, audit) in after.items()}
    cost, audit = min(open_ways[end] for end in (_NEW, _ASSISTANT) if end in open_ways)
    return cost, "".join(settled) + audit


def _marked(turns: DataFrame) -> DataFrame:
    """``turns`` with what their order and their faults depend on, which is short for texts of any length."""
    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    own = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return turns.select(F.struct(F.col("conv_id")).alias("conv"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"), F.substring(text, 1, 32).alias("start"),
                        F.unhex(F.sha2(own, 256)).alias("digest"))


ORDER = ["turn", "role", "start", "digest"]


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns(conv_id, turn, role, text)``.

    Turns follow each other by ``turn``, nulls first, and then by role and text.
    ``conv``: struct of the ``conv_id``; ``gaps``: numbers that are missing between
    the smallest and the largest turn; ``blank, duplicate, truncated``: turns by
    their first fault (nothing but white space; role and text seen earlier; last
    character not one of ``.!?``); ``illegal``: neighbours whose roles may not
    follow each other; ``cost`` and ``audit``: the cheapest edits, one letter each
    (Keep, Rerole, Delete, Insert), the first in ASCII order of those that cost the
    same.  Null roles and texts count as empty.
    """
    marked = _marked(turns)
    body = F.rtrim(F.col("text"), F.lit(_WHITE))
    fault = (F.when(F.length(body) == 0, BLANK).when(~F.right(body, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(OK))
    light = marked.select("conv", *ORDER, F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"), fault.alias("fault"))
    placed = written(with_group_position(light, ["conv"], ORDER), "turn-positions")
    seen = placed.groupBy("conv", "digest").agg(F.min("position").alias("first"), F.max("position").alias("_last"))
    repeated = seen.where("_last > first").drop("_last")
    checked = placed.join(repeated, ["conv", "digest"], "left").select(
        "conv", "position", "initial",
        F.when((F.col("fault") != BLANK) & (F.col("position") > F.col("first")), REPEATED).otherwise(F.col("fault"))
        .alias("fault"))
    codes = F.array_sort(F.collect_list(F.struct("position", "initial", "fault")))
    blocks = checked.groupBy("conv", F.expr(f"position div {BLOCK}").alias("block")).agg(codes.alias("codes")).select(
        "conv", "block", F.array_join("codes.initial", "").alias("roles"), F.array_join("codes.fault", "").alias("faults"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = [[{"before": before, "end": end, "cost": cost, "audit": audit}
                     for before in (_FOLLOWS if block else [_NEW])
                     for end, cost, audit in _block_ways(roles, faults, before)]
                    for block, roles, faults in zip(*(batch.column(c).to_pylist() for c in ("block", "roles", "faults")))]
            yield pa.record_batch([*batch.columns, pa.array(ways, _WAYS)], [*batch.schema.names, "ways"])

    aligned = blocks.mapInArrow(
        align, f"conv {blocks.schema['conv'].dataType.simpleString()}, block long, roles string, faults string, "
               "ways array<struct<before: string, end: string, cost: long, audit: string>>")
    together = aligned.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("block", "roles", "faults", "ways"))).alias("blocks"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for blocks in batch.column("blocks").to_pylist():
                roles, faults = ("".join(b[name] for b in blocks) for name in ("roles", "faults"))
                illegal = sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
                found.append((*(faults.count(f) for f in (BLANK, REPEATED, TRUNCATED)), illegal,
                              *_joined([b["ways"] for b in blocks])))
            columns = [pa.array(c, pa.string() if i == 5 else pa.int64()) for i, c in enumerate(zip(*found))]
            if found:
                yield pa.record_batch([batch.column("conv"), *columns], ["conv", *_AUDIT_COLUMNS])

    audits = together.mapInArrow(join, f"conv {blocks.schema['conv'].dataType.simpleString()}, " + ", ".join(
        f"{name} {'string' if name == 'audit' else 'long'}" for name in _AUDIT_COLUMNS))
    numbers = placed.where("turn is not null").groupBy("conv", "turn").agg(F.lit(1)).groupBy("conv").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count(F.lit(1))).alias("gaps"))
    return audits.join(numbers, "conv", "left").withColumn("gaps", F.coalesce("gaps", F.lit(0)).cast("long"))


_AUDIT_COLUMNS = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
_WAYS = pa.list_(pa.struct([("before", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of ``turns`` after the edits of ``audits``, as ``audit_conversations`` found them.

    Returns ``conv, place, role, text, edit``: ``place`` counts a conversation's
    turns from 0, ``edit`` is K, R or I.  Inserted turns have an empty text.  The
    turns of a conversation lie in one partition, in order, and pass through it one
    by one, however many they are.
    """
    turn_rows = _marked(turns).withColumn("audit", F.lit(None).cast("string"))
    audit_rows = audits.select("conv", "audit")
    both = turn_rows.withColumn("kind", F.lit(1)).unionByName(
        audit_rows.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    ordered = both.repartition("conv").sortWithinPartitions("conv", "kind", *ORDER).select("conv", "role", "text", "audit")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, last, place, kind = None, "", 0, _NEW, 0, None
        out: list[tuple] = []

        def put(role: str, text: str, edit: str) -> None:
            nonlocal last, place
            out.append((conv, place, role, text, edit))
            last, place = role[:1], place + 1

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                put(_FOLLOWS[last], "", "I")
                at += 1

        for batch in batches:
            kind = batch.schema.field("conv").type
            for own, role, text, new_audit in zip(*(c.to_pylist() for c in batch.columns)):
                if new_audit is not None:
                    insert()  # at the end of the conversation before
                    conv, audit, at, last, place = own, new_audit, 0, _NEW, 0
                    continue
                insert()
                edit, at = audit[at], at + 1
                if edit != "D":
                    put(_FOLLOWS[last] if edit == "R" else role, text, edit)
            yield _repaired(out, kind)
            out.clear()
        insert()
        if out:
            yield _repaired(out, kind)

    return ordered.mapInArrow(
        repair, f"conv {ordered.schema['conv'].dataType.simpleString()}, place long, role string, text string, edit string")


def _repaired(rows: list[tuple], conv: pa.DataType) -> pa.RecordBatch:
    types = [conv, pa.int64(), pa.string(), pa.string(), pa.string()]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["conv", "place", "role", "text", "edit"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv, sha256`` of the lines ``role:text`` of each conversation, joined by newlines.

    ``repaired`` comes straight from ``repair_conversations``, in whose order the
    turns are hashed one after another.  Conversations without a turn are not in it.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = digest = kind = None
        for batch in batches:
            done = []
            kind = batch.schema.field("conv").type
            for own, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest is not None:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = own, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                yield pa.record_batch([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done])],
                                      ["conv", "sha256"])
        if digest is not None:
            yield pa.record_batch([pa.array([conv], kind), pa.array([digest.hexdigest()])], ["conv", "sha256"])

    rows = repaired.select("conv", "place", "role", "text")
    return rows.mapInArrow(digest, f"conv {rows.schema['conv'].dataType.simpleString()}, sha256 string")
