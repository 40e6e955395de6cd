"""Repairing conversations at the least cost, so that user and assistant take turns.

A repaired conversation is empty, or it has one system turn at most, then user and
assistant in turn, the assistant last. Turns can be kept, given the other role or
deleted, and missing ones inserted. Every way to bring the first turns into a
certain state is an item, and each edit deduces a new item from one before. Items
wait on an agenda and are popped by lowest (cost, edits); as no edit makes either
smaller, an item is final when it is popped first, and so is the goal.

Conversations are read in sections, so long ones pass through a task in pieces: a
turn is written as soon as every repair still possible treats it alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.session import ship_package

#: What an edit costs; a truncated turn that stays costs TRUNCATED more.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3
#: Whose turn it is after each role; '' is the start.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Turns that one agenda works on.
SECTION = 256
#: A repair that costs this much more than one awaiting user or assistant can't win any more:
#: the other needs one insertion and one deletion at most to go on alike.
HOPELESS = COSTS["I"] + COSTS["D"]
WHITE_SPACE = " \t\n\x0b\x0c\r"


@lru_cache(20_000)
def lightest(start: tuple[tuple[str, int], ...], turns: str, last: bool = False) -> tuple[tuple[str, int, int, str], ...]:
    """The cheapest edits of ``turns`` for every state they can end in: ``state, cost, origin, edits``.

    ``start`` lists the states to start from and their costs, in the order of the edits that
    led there; ``origin`` is a place in it, and the result is ordered likewise. A turn is
    the initial of its role, in upper case if truncated, or '-' if it has to go. With
    ``last``, only the cheapest complete conversation is returned. Equal costs are
    decided by the edits' letters.
    """
    # the origin's place comes before the letters, as the letters before it decide first
    agenda = [(cost, 0, chr(i), state) for i, (state, cost) in enumerate(start)]
    heapify(agenda)
    done: set[tuple[int, str]] = set()
    ends = []
    while agenda:
        cost, at, edits, state = heappop(agenda)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns):
            if not last:
                ends.append((edits, state, cost))
                continue
            if state in ("", "a"):
                return ((state, cost, ord(edits[0]), edits[1:]),)
        due = NEXT[state]
        heappush(agenda, (cost + COSTS["I"], at, edits + "I", due))
        if at == len(turns):
            continue
        heappush(agenda, (cost + COSTS["D"], at + 1, edits + "D", state))
        if turns[at] != "-":
            role = turns[at].lower()
            stays = cost + TRUNCATED * turns[at].isupper()
            heappush(agenda, (stays + COSTS["R"], at + 1, edits + "R", due))
            if role == due or (role == "s" and not state):
                heappush(agenda, (stays + COSTS["K"], at + 1, edits + "K", role))
    bar = min((cost for _, state, cost in ends if state in ("u", "a")), default=None)
    return tuple((state, cost, ord(edits[0]), edits[1:]) for edits, state, cost in sorted(ends)
                 if bar is None or cost <= bar + HOPELESS)


class Repair:
    """The repairs of one conversation that are still possible, section by section."""

    def __init__(self) -> None:
        self.open = (("", 0),)
        self.sections: list[list[tuple[int, str]]] = []

    def read(self, turns: str, last: bool = False) -> None:
        found = lightest(self.open, turns, last)
        least = min(cost for _, cost, _, _ in found)
        self.open = tuple((state, cost - least) for state, cost, _, _ in found)
        self.sections.append([(origin, edits) for _, _, origin, edits in found])

    def settled(self) -> str:
        """The edits, from where the last call ended, that all possible repairs share."""
        alive = set(range(len(self.open)))
        for n in range(len(self.sections) - 1, -1, -1):
            if len(alive) == 1:
                break
            alive = {self.sections[n][i][0] for i in alive}
        else:
            n = -1
        if len(alive) > 1 or n < 0:
            return ""
        path, at = [], alive.pop()
        for section in self.sections[n::-1]:
            at, edits = section[at]
            path.append(edits)
        kept = self.sections[n + 1:]
        if kept:
            kept[0] = [(0, edits) for _, edits in kept[0]]
        else:
            self.open = self.open[:1]
        self.sections = kept
        return "".join(reversed(path))


class _Writer:
    """Turns that wait for their edits, over all conversations of a task."""

    def __init__(self) -> None:
        self.waiting: list[pa.RecordBatch] = []
        self.read = 0  # waiting turns whose edits are known
        self.state = ""
        self.columns: tuple[list, ...] = ([], [], [], [])

    def edit(self, edits: str, turns: str) -> str:
        """Notes the edits of the conversation's next turns; returns the turns they leave."""
        source, owner, letters, roles = self.columns
        n = 0
        for e in edits:
            inserted = e == "I"
            source.append(None if inserted else self.read + n)
            # an insertion belongs to the conversation of the turn after it, or before it at the end
            owner.append(self.read + n - (inserted and n == len(turns)))
            letters.append(e)
            if e == "D":
                roles.append(None)
            else:
                self.state = turns[n].lower() if e == "K" else NEXT[self.state]
                roles.append(None if e == "K" else ROLES[self.state])
            n += not inserted
        self.read += n
        return turns[n:]

    def flush(self) -> Iterator[pa.RecordBatch]:
        source, owner, letters, roles = self.columns
        if not letters:
            return
        rows = pa.Table.from_batches(self.waiting).combine_chunks()
        at, letters = pa.array(source, pa.int64()), pa.array(letters)
        deleted, inserted, kept = (pc.equal(letters, e) for e in "DIK")
        old = rows["role"].take(at)
        text = pc.if_else(inserted, "", pc.if_else(deleted, pa.scalar(None, pa.string()), rows["text"].take(at)))
        out = pa.table({
            "conv_id": rows["conv_id"].take(pa.array(owner, pa.int64())), "turn": rows["turn"].take(at), "old_role": old,
            "fault": rows["fault"].take(at), "edit": letters,
            "role": pc.if_else(kept, old, pa.array(roles, pa.string())), "text": text})
        # the last turn stays, as an insertion after it may need its conversation
        self.waiting = [b for b in rows.slice(max(self.read - 1, 0)).to_batches() if b.num_rows]
        self.read = min(self.read, 1)
        self.columns = ([], [], [], [])
        yield from out.to_batches()


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    writer, repair, current, unwritten = _Writer(), Repair(), None, ""

    def end() -> None:
        repair.read("", last=True)
        writer.edit(repair.settled(), unwritten)
        writer.state = ""

    for batch in batches:
        if not batch.num_rows:
            continue
        writer.waiting.append(batch.drop_columns(["code"]))
        ids, codes = batch.column("conv_id"), "".join(batch.column("code").to_pylist())
        same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(~same) + 1).tolist()]
        for first, after in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            if first or current is None or ids[0] != current:
                if current is not None:
                    end()
                repair, current, unwritten = Repair(), ids[first], ""
            for at in range(first, after, SECTION):
                turns = codes[at:min(at + SECTION, after)]
                repair.read(turns)
                unwritten += turns
        unwritten = writer.edit(repair.settled(), unwritten)
        yield from writer.flush()
    if current is not None:
        end()
        yield from writer.flush()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``turns`` (conv_id, turn, role, text) at the least cost.

    Returns ``conv_id, turn, old_role, fault, edit, role, text``, one row per edit, each
    conversation's rows in order in one partition. ``edit`` is K (keep), R (give the role due),
    D (delete; ``role`` and ``text`` are null) or I (insert an empty turn; ``turn`` and ``old_role``
    are null). ``fault`` is the turn's first of: blank, duplicate (role and text occur
    earlier in the conversation), truncated (doesn't end in a full stop, exclamation
    or question mark). Blank and duplicate turns are deleted.

    Turns go by ``turn``, missing ones first, then by role and text. A missing role or text
    is an empty one; only roles starting with s, u or a can be kept. Rows without a
    conv_id are left out. Other columns are not read. A conversation passes through one
    task, because each repair rests on the one before; its turns wait in memory while
    several repairs of them are possible, as in an unbroken run of one speaker.
    """
    ship_package(turns.sparkSession)
    turn, conv_id = (turns.schema[c].dataType.simpleString() for c in ("turn", "conv_id"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.left("role", F.lit(1))
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(~initial.isin("s", "u", "a"), "x").otherwise(initial)
    rows = (turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
            .filter("conv_id IS NOT NULL").repartition("conv_id").withColumn("seen", seen)
            .withColumn("fault", F.when(end == "", "blank").when(F.col("seen"), "duplicate")
                        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
            .withColumn("code", F.when(F.col("fault") == "truncated", F.upper(code)).otherwise(code))
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen"))
    return rows.select("conv_id", "turn", "role", "text", "fault", "code").mapInArrow(
        _repair, f"conv_id {conv_id}, turn {turn}, old_role string, fault string, edit string, role string, text string")


class _Summary:
    def __init__(self, conv_id) -> None:
        self.conv_id, self.turns, self.first, self.last = conv_id, 0, None, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = 0
        self.before, self.audit, self.digest = None, [], None

    def add(self, turn, old_role, fault, edit, role, text) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            if turn is not None and turn != self.last:
                self.turns, self.last = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
            if fault:
                self.faults[fault] += 1
            initial = old_role[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        if edit != "D":
            line = f"{role}:{text}".encode()
            if self.digest is None:
                self.digest = sha256(line)
            else:
                self.digest.update(b"\n" + line)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                (self.digest or sha256()).hexdigest())


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of what ``repair_conversations`` returned, as it returned it.

    ``gaps`` counts the missing numbers between a conversation's first and last turn (whole
    numbers), ``blank``, ``duplicate`` and ``truncated`` its faults, ``illegal`` the neighbours in the
    original that may not follow each other. ``audit`` joins the letters of all edits, ``cost`` is
    what they cost, and ``repaired_sha256`` is the digest of the repaired lines ``role:text``.
    """
    conv_id = repaired.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    schema = f"conv_id {conv_id}, " + ", ".join(f"{n} long" for n in names[1:7]) + ", audit string, repaired_sha256 string"

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names)

        summary, types = None, None
        for batch in batches:
            types = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
            done = []
            for conv, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if summary is None or summary.conv_id != conv:
                    if summary is not None:
                        done.append(summary.row())
                    summary = _Summary(conv)
                summary.add(*edit)
            if done:
                yield finished(done)
        if summary is not None:
            yield finished([summary.row()])

    return repaired.mapInArrow(fold, schema)
