"""Repair of conversations whose turns are missing, repeated, cut short or misattributed.

A whole conversation may begin with a system message; then user and assistant take turns, and
the assistant has the last word. The cheapest edits that give this form are a lightest
derivation. An item says how many messages are used up and whose message came last; its weight
is its cost and, for ties, its edits so far as text. Items leave an agenda by weight, so the
first time one leaves is its best, and the search ends with the goal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What each edit costs; a message that stays although it is cut short costs one more.
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_SHORT_COST = 1
SPEAKERS = {"u": "user", "a": "assistant"}
#: By the last speaker ("" at the start), who may speak next.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Messages searched at once, so that the agenda of a very long conversation stays small.
BLOCK = 256

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
FAULTS = ("blank", "duplicate", "truncated")


class Repairs:
    """The cheapest edits of one conversation, found block by block.

    ``best`` holds, for each last speaker, the weight of the best edits so far. What all of
    them begin with can't change any more and moves to ``settled``.
    """

    def __init__(self) -> None:
        self.best = {"": (0, "")}
        self.settled: list[str] = []

    def extend(self, block: list[tuple[str, str | None]], last: bool = False) -> None:
        """Take the next messages, each as its role's initial and its fault."""
        size, finished, found = len(block), set(), {}
        agenda = [(cost, edits, 0, speaker) for speaker, (cost, edits) in self.best.items()]
        agenda.sort()
        while agenda:
            cost, edits, used, speaker = item = heappop(agenda)
            if item[2:] in finished:
                continue
            finished.add(item[2:])
            if used == size:
                found[speaker] = (cost, edits)
                if last and speaker in ("", "a") or len(found) == len(NEXT):
                    break
            turn = NEXT[speaker][-1]
            heappush(agenda, (cost + COST[INSERT], edits + INSERT, used, turn))
            if used == size:
                continue
            role, fault = block[used]
            heappush(agenda, (cost + COST[DELETE], edits + DELETE, used + 1, speaker))
            if fault not in ("blank", "duplicate"):
                cost += CUT_SHORT_COST if fault else 0
                heappush(agenda, (cost + COST[REROLE], edits + REROLE, used + 1, turn))
                if role and role in NEXT[speaker]:
                    heappush(agenda, (cost + COST[KEEP], edits + KEEP, used + 1, role))
        if last:
            found = {s: found[s] for s in ("", "a") if s in found}
        shared = len(commonprefix([edits for _, edits in found.values()]))
        self.settled.append(next(iter(found.values()))[1][:shared])
        self.best = {speaker: (cost, edits[shared:]) for speaker, (cost, edits) in found.items()}

    def finish(self, block: list[tuple[str, str | None]]) -> tuple[int, str]:
        """Cost and edits of the whole conversation, which ends with ``block``."""
        self.extend(block, last=True)
        cost, rest = min(self.best.values())
        return cost, "".join(self.settled) + rest


def _in_order(messages: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, by turn (null first), then role and text."""
    return messages.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def with_faults(messages: DataFrame) -> DataFrame:
    """``messages`` with ``fault``, the first that holds of ``FAULTS``, or null.

    Blank: nothing but white space. Duplicate: role and text came earlier in the conversation.
    Truncated: the text does not end with ``.``, ``!`` or ``?``. A null role or text counts as
    blank space.
    """
    filled = messages.withColumns({c: F.coalesce(c, F.lit(" ")) for c in ("role", "text")})
    said = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return filled.repartition("conv_id").withColumn("_copy", F.row_number().over(same)).withColumn(
        "fault", F.when(said == "", "blank").when(F.col("_copy") > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")).drop("_copy")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


PLAN_COUNTS = ("gaps", *FAULTS, "illegal", "cost")


def _plan(conversation: int, messages: Iterator[tuple]) -> tuple:
    """One conversation's counts and edits from its messages ``(id, turn, initial, fault)``."""
    repairs, block = Repairs(), []
    faults = dict.fromkeys(FAULTS, 0)
    first = latest = before = None
    turns = illegal = 0
    for _, turn, role, fault in messages:
        if turn is not None and turn != latest:
            first = turn if first is None else first
            latest, turns = turn, turns + 1
        if fault:
            faults[fault] += 1
        illegal += before is not None and before + role not in ("su", "ua", "au")
        before = role
        if len(block) == BLOCK:
            repairs.extend(block)
            block = []
        block.append((role, fault))
    cost, edits = repairs.finish(block)
    gaps = latest - first + 1 - turns if turns else 0
    return conversation, gaps, *faults.values(), illegal, cost, edits


def plan_repairs(messages: DataFrame) -> DataFrame:
    """Per conversation its faults and the cheapest edits that mend its structure.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returned are ``gaps`` (turn
    numbers missing between the first and the last), counts of each of ``FAULTS``, ``illegal``
    (neighbours whose roles can't follow each other), ``cost`` and ``audit``: one letter for
    each edit, K keep, R give the message to the other speaker, D delete, I insert an empty
    message. Blank and duplicate messages are always deleted. Of equally cheap edits the first
    in alphabetical order is taken. Roles count by their initial; a message without one can't
    be kept as it is. Messages of one turn are taken by role, then text. An empty table gives
    no rows. A conversation is read as a stream, by one task.
    """
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grouped = groupby(_rows(batches), key=lambda row: row[0])
        return _batches((_plan(*group) for group in grouped), schema)

    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in PLAN_COUNTS], ("audit", pa.string())])
    ordered = with_faults(messages).sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.left("role", F.lit(1)), "fault") \
        .mapInArrow(plan, "conv_id long, " + ", ".join(f"{c} long" for c in PLAN_COUNTS) + ", audit string")


def _edited(messages: Iterator[tuple]) -> Iterator[tuple[int | None, str, str, str]]:
    """``turn, role, text, edit`` of a repaired conversation; its first row holds the edits."""
    _, _, _, _, audit = next(messages)
    speaker = ""
    for edit in audit:
        turn, role, text = (None, None, "") if edit == INSERT else next(messages)[1:4]
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = SPEAKERS[NEXT[speaker][-1]]
        speaker = role[0]
        yield turn, role, text, edit


def _with_plans(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's edits, then its messages, in order."""
    said = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                           *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")], F.lit(None).cast("string").alias("audit"))
    nothing: dict[str, Column] = {"turn": F.lit(None).cast("long"), "role": F.lit(None).cast("string"), "text": F.lit(None).cast("string")}
    marked = plans.select("conv_id", *[v.alias(c) for c, v in nothing.items()], "audit").withColumn("_said", F.lit(0)) \
        .unionByName(said.withColumn("_said", F.lit(1)))
    return _in_order(marked, "_said").select("conv_id", "turn", "role", "text", "audit")


def repair(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, position, turn, role, text, edit``.

    ``plans`` comes from :func:`plan_repairs` over the same ``messages``. ``position`` counts
    from 0 within a conversation; inserted messages have no turn and an empty text.
    """
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conversation, i, *message) for conversation, group in groupby(_rows(batches), key=lambda row: row[0])
                for i, message in enumerate(_edited(group)))
        return _batches(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()),
                        ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
    return _with_plans(messages, plans).mapInArrow(
        edit, "conv_id long, position long, turn long, role string, text string, edit string")


def repair_report(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """``plans`` with ``repaired_sha256`` of each repaired conversation, written as
    ``role:text`` with a line end between messages. Only digests leave the workers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests():
            for conversation, group in groupby(_rows(batches), key=lambda row: row[0]):
                total = hashlib.sha256()
                for i, (_, role, text, _) in enumerate(_edited(group)):
                    total.update(f"{chr(10) if i else ''}{role}:{text}".encode())
                yield conversation, total.hexdigest()
        return _batches(digests(), pa.schema([("_id", pa.int64()), ("repaired_sha256", pa.string())]))

    digests = _with_plans(messages, plans).mapInArrow(digest, "_id long, repaired_sha256 string")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
