"""Repair of conversations whose turns don't alternate between user and assistant.

A sound conversation is empty, or an optional system turn followed by one or
more pairs of a user's and an assistant's turn. The turns are aligned to that
alternating string at each feasible length by the Wagner-Fischer table of edit
costs. The cost of a plain repair bounds how far an alignment can stray from
the diagonal (Ukkonen's band), and of the cheapest alignments the one with the
least audit string wins. All lengths share their endings, so a single table
filled from the end serves them all.

Where turns alternate without a fault for a while, every cheapest alignment
keeps them. Long conversations are cut in the middle of such runs and repaired
piece by piece, so a task holds one piece and not a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
SPACE = " \t\n\x0b\x0c\r"
NAMES = {"u": "user", "a": "assistant"}
OTHER = {"u": "a", "a": "u"}
# A piece ends in the middle of the first CLEAN faultless alternating turns after it has PIECE turns.
PIECE, CLEAN = 64, 8
FAR = 1 << 40
BATCH = 4 << 20


def fault(text: Column, repeated: Column) -> Column:
    """A turn's first fault: ``blank`` (white space only), ``duplicate``, ``truncated`` (its last visible
    character ends no sentence), or null."""
    end = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    return F.when(end == "", "blank").when(repeated, "duplicate").when(~end.isin(".", "!", "?"), "truncated")


def plain_cost(roles: str, faults: str, start: str, end: str, first: bool) -> int:
    """Cost of deleting what must go, keeping user and assistant turns and inserting what is missing between them."""
    cost, due, begun, paired = 0, start, not first, not first
    for role, wrong in zip(roles, faults):
        if wrong in "bd":
            cost += DELETE
            continue
        cost += TRUNCATED * (wrong == "t")
        if role == "s" and not begun:
            begun = True
            continue
        begun = paired = True
        if role in OTHER:
            cost += INSERT * (role != due)
            due = OTHER[role]
        else:
            cost += REROLE
            due = OTHER[due]
    if begun and not paired:
        return cost + (INSERT if end == "u" else 2 * INSERT)
    return cost + INSERT * (due == end)


def align(roles: str, faults: str, start: str = "u", end: str = "a", first: bool = True) -> str:
    """The cheapest edits, one letter each: Delete, Insert, Keep or Rerole; of equally cheap ones the least string.

    ``roles`` holds a letter for each turn, ``faults`` b, d, t or a space. The repaired turns begin with role
    ``start`` and end with ``end``; a ``first`` piece may begin with a system turn or be empty.
    """
    n = len(roles)
    if not faults.strip() and roles == ((start + OTHER[start]) * (n // 2 + 1))[:n] and (roles[-1:] or OTHER[start]) == end:
        return "K" * n
    gone = [wrong in "bd" for wrong in faults]
    left = np.append(np.cumsum([not g for g in gone][::-1])[::-1], 0)  # turns from each on that may stay
    slack = plain_cost(roles, faults, start, end, first) - DELETE * sum(gone)
    above, below = slack // INSERT, slack // DELETE
    steps = np.arange(above + below + 1)

    # costs[i][c]: turns from i on against the last left[i] - below + c roles of the string.
    size = steps - below
    costs = [np.where(size >= 0, INSERT * size, FAR)]
    for i in range(n - 1, -1, -1):
        after = costs[-1]
        if gone[i]:
            best = after + DELETE
        else:
            size = left[i] - below + steps
            own = np.where(size % 2 == (roles[i] == end), 0, REROLE) if roles[i] in OTHER else REROLE
            best = np.minimum(np.append(after[1:], FAR) + DELETE, after + own + TRUNCATED * (faults[i] == "t"))
        best = np.minimum.accumulate(best - INSERT * steps) + INSERT * steps
        costs.append(np.where(left[i] - below + steps >= 0, best, FAR))
    costs.reverse()

    def cost(i: int, size: int) -> int:
        at = size - left[i] + below
        return int(costs[i][at]) if 0 <= at < len(steps) else FAR

    def audit(i: int, size: int) -> str:
        edits = []
        while i < n or size:
            now = cost(i, size)
            if i < n and cost(i + 1, size) + DELETE == now:
                edits.append("D")
                i += 1
            elif size and cost(i, size - 1) + INSERT == now:
                edits.append("I")
                size -= 1
            else:
                edits.append("K" if roles[i] == (end if size % 2 else OTHER[end]) else "R")
                i, size = i + 1, size - 1
        return "".join(edits)

    def sizes(i: int) -> range:
        """Lengths within the band that begin with the right role."""
        low = max(int(left[i]) - below, 0)
        return range(low + ((low % 2 == 1) != (start == end)), int(left[i]) + above + 1, 2)

    found = [(cost(0, size), 0, 0, size) for size in sizes(0)]
    if first:
        for i in range(n):
            if roles[i] == "s" and not gone[i]:
                found += [(DELETE * i + TRUNCATED * (faults[i] == "t") + cost(i + 1, size), i + 1, 1, size) for size in sizes(i + 1) if size]
    least = min(found)[0]
    return min("D" * (i - kept) + "K" * kept + audit(i, size) for total, i, kept, size in found if total == least)


def repaired_turns(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of one conversation, given its (turn, role, text, fault) in order: place, edit, turn, role,
    new role, text and fault."""
    start, first, place, clean = "u", True, 0, 0
    held: list[tuple] = []

    def finish(piece: list[tuple], end: str) -> Iterator[tuple]:
        nonlocal start, place
        roles = "".join((role or " ")[:1] for _, role, _, _ in piece)
        edits = align(roles, "".join((wrong or " ")[0] for *_, wrong in piece), start, end, first)
        turns, due, begun = iter(piece), start, not first
        for edit in edits:
            turn, role, text, wrong = next(turns) if edit != "I" else (None, None, "", None)
            new = None if edit == "D" else role if edit == "K" else NAMES[due]
            yield place, edit, turn, role, new, text, wrong
            place += 1
            if edit != "D":
                due = "u" if not begun and edit == "K" and role[0] == "s" else OTHER[due]
                begun = True
        start = due

    for row in rows:
        _, role, _, wrong = row
        before = held[-1][1] if held else None
        held.append(row)
        known = wrong is None and (role or " ")[0] in OTHER
        clean = (clean + 1 if clean and role[0] == OTHER[before[0]] else 1) if known else 0
        if len(held) >= PIECE and clean >= CLEAN:
            cut = len(held) - CLEAN // 2
            yield from finish(held[:cut], held[cut - 1][1][0])
            held, first, clean = held[cut:], False, CLEAN // 2
    yield from finish(held, "a")


def _ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded text."""
    made, size = [], 0
    for row in rows:
        made.append(row)
        size += 200 + (len(row[text] or "") if text is not None else 0)
        if size > BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), schema)], schema=schema)
            made, size = [], 0
    if made:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), schema)], schema=schema)


def repair(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation of ``turns`` (``conv_id`` long, ``turn`` long, ``role``, ``text``) sound.

    One row per edit, in order within partitions: ``conv_id``, ``place`` (from 0), ``edit`` (Keep, Rerole, Delete
    or Insert by initial), ``turn``, ``role``, ``new_role`` (null: deleted), ``text``, ``fault``. A role counts by its first letter.

    Turns are taken by number, missing numbers first; equal numbers by role and text. Null roles and texts count
    as empty: such a turn is blank, or gets a role. A turn with the role and text of an earlier one is a
    duplicate, so repeated rows are deleted. A null ``conv_id`` is a conversation of its own. Other columns are left out.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = rows.repartition("conv_id").withColumn("_copy", F.row_number().over(earlier))
    ordered = marked.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "_copy").select(
        "conv_id", "turn", "role", "text", fault(F.col("text"), F.col("_copy") > 1).alias("fault"))
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()),
                        ("new_role", pa.string()), ("text", pa.string()), ("fault", pa.string())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = ((key, *edit) for key, rows in groupby(_ordered(batches), lambda r: r[0]) for edit in repaired_turns(r[1:] for r in rows))
        return _batches(edits, schema, text=6)

    return ordered.mapInArrow(work, "conv_id long, place long, edit string, turn long, role string, new_role string, text string, fault string")


def summarise(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``'s result, which must come straight from it, in its order.

    ``gaps``: turn numbers missing between the first and the last; ``blank``, ``duplicate``, ``truncated``: turns with that
    fault; ``illegal``: neighbours whose roles may not follow each other; ``cost`` and ``audit``: the edits'
    total and initials; ``repaired_sha256``: digest of the repaired turns as ``role:text`` lines.
    """
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    price = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

    def total(key: int | None, rows: Iterator[tuple]) -> tuple:
        count = {"blank": 0, "duplicate": 0, "truncated": 0}
        low = high = before = None
        distinct = illegal = cost = 0
        audit, digest = [], hashlib.sha256()
        fresh = True
        for _, _, edit, turn, role, new, text, wrong in rows:
            audit.append(edit)
            cost += price[edit] + TRUNCATED * (wrong == "truncated" and edit != "D")
            if wrong:
                count[wrong] += 1
            if edit != "I":
                illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
            if turn is not None:
                distinct += turn != high
                low, high = turn if low is None else low, turn
            if new is not None:
                digest.update(f"{'' if fresh else chr(10)}{new}:{text}".encode())
                fresh = False
        gaps = high - low + 1 - distinct if distinct else 0
        return key, gaps, *count.values(), illegal, cost, "".join(audit), digest.hexdigest()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((total(key, rows) for key, rows in groupby(_ordered(batches), lambda r: r[0])), schema)

    return edits.mapInArrow(work, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``summarise`` for every ``conv_id`` of ``conversations``; one without turns has zeros, no edits and the
    digest of an empty text."""
    found = summarise(repair(turns))
    known = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    none = {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    joined = known.alias("k").join(found.alias("f"), F.col("k.conv_id").eqNullSafe(F.col("f.conv_id")), "left")
    return joined.select("k.conv_id", *(F.coalesce(F.col(f"f.{c}"), none.get(c, F.lit(0).cast("long"))).alias(c) for c in found.columns[1:]))
