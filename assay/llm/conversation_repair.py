"""Repairs conversations to a regular order of speakers at the least cost.

A repaired conversation is empty, or an optional system turn and then pairs of a user's and an assistant's
turn. Each turn is reduced to a sign for its role and fault. All conversations' signatures are read from
their ends into one automaton, in which equal endings are the same nodes: sorted by their reversal,
neighbours share nodes. The least cost from a node to the end, and the first edit on the way there,
are worked out once per node and grammar state, whatever the number of conversations that pass it.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import batched, zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from assay.llm.stored import stored
from assay.operators.lookup import lookup_join

#: What edits cost; a turn that breaks off and stays costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WHITE_SPACE = " \t\n\v\f\r"
SPEAKERS = {2: "user", 3: "assistant"}
#: Signatures whose audits are handed back together.
AUDITED_TOGETHER = 1024

#: Grammar states: nothing said yet, and after a turn of the system, a user or an assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = {("s", _START): _SYSTEM, ("u", _START): _USER, ("u", _SYSTEM): _USER, ("u", _ASSISTANT): _USER, ("a", _USER): _ASSISTANT}
#: Where a new or renamed turn leads from each state.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
#: At the end of a conversation: the cost from each state, and the edit and state that come next.
_END = (0, (0, 2 * INSERT, INSERT, 0), (None, ("I", _USER), ("I", _ASSISTANT), None))


@lru_cache(maxsize=None)
def _node(sign: str, below: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple]:
    """The node that reads ``sign`` and leads to one with the costs ``below``: its least cost, and costs above that and edits by state.

    Edits are named by their initials: Delete, Insert, Keep, Rerole. Of equal costs the first letter wins, and
    as no state has two edits of one letter, the whole audit comes first among its equals.
    """
    best = []
    for state in range(4):
        ways = [(DELETE + below[state], "D", state)]
        if sign != "d":
            more = TRUNCATED if sign.isupper() else 0
            ways.append((REROLE + more + below[_NEXT[state]], "R", _NEXT[state]))
            if (kept := _KEPT.get((sign.lower(), state))) is not None:
                ways.append((more + below[kept], "K", kept))
        best.append(min(ways))
    for _ in range(3):
        best = [min(way, (INSERT + best[_NEXT[state]][0], "I", _NEXT[state])) for state, way in enumerate(best)]
    least = min(best)[0]
    return least, tuple(cost - least for cost, _, _ in best), tuple(way[1:] for way in best)


def audits(signatures: Iterator[str]) -> Iterator[tuple[str, int, str]]:
    """Each signature with its least cost and its edits; signatures come sorted by their reversal."""
    path, last = [_END], ""
    for signature in signatures:
        backwards = signature[::-1]
        del path[len(os.path.commonprefix([last, backwards])) + 1:]
        for sign in backwards[len(path) - 1:]:
            base, below, _ = path[-1]
            least, costs, edits = _node(sign, below)
            path.append((base + least, costs, edits))
        last, state, at, audit = backwards, _START, len(backwards), []
        while edit := path[at][2][state]:
            audit.append(edit[0])
            at, state = at - (edit[0] != "I"), edit[1]
        yield signature, path[-1][0] + path[-1][1][_START], "".join(audit)


def _batch(rows: Iterable[tuple], names: list[str], types: Iterable[pa.DataType] = ()) -> pa.RecordBatch:
    """Some rows as a batch; without rows it needs the columns' types."""
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip_longest(columns, types)], names=names)


def mark_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn with ``at``, its place in the conversation from 1, and ``fault``, the first that applies, or null.

    Turns are ordered by ``turn``, nulls first, then role and text. A fault is ``blank`` (only white space), ``duplicate``
    (role and text came before) or ``truncated`` (the text doesn't end in ``.``, ``!`` or ``?``). A null role or text
    counts as one space, and turns without a conversation's id are one conversation. ``sign`` stands for role and fault together, ``out_of_turn`` tells that the
    turn may not follow the one before it, and ``new_turn`` that the one before it has another number.
    """
    rows = turns.select(F.col(f"`{conv_id}`").alias("conv_id"), F.col(f"`{turn}`").alias("turn"),
                        *[F.coalesce(F.col(f"`{c}`"), F.lit(" ")).alias(name) for c, name in ((role, "role"), (text, "text"))])
    line = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initial, ending = F.substring("role", 1, 1), F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    placed = rows.select("*", F.row_number().over(line).alias("at"), initial.alias("initial"), F.lag(initial).over(line).alias("before"),
                         F.lag("turn").over(line).alias("turn_before"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("at")) > 1
    fault = F.when(ending == "", "blank").when(again, "duplicate").when(~ending.isin(".", "!", "?"), "truncated")
    speaker = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return placed.withColumn("fault", fault).select(
        "conv_id", "turn", "role", "text", "at", "fault",
        F.when(F.col("fault") == "truncated", F.upper(speaker)).when(F.col("fault").isNotNull(), "d").otherwise(speaker).alias("sign"),
        (F.col("before").isNotNull() & ~F.concat("before", "initial").isin("su", "ua", "au")).alias("out_of_turn"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("new_turn"))


def audit_conversations(marked: DataFrame) -> DataFrame:
    """One row per conversation of ``mark_turns``: its faults, and the cheapest edits that repair it.

    ``gaps`` counts the numbers that are missing between its first and last turn, ``blank``, ``duplicate``, ``truncated``
    and ``illegal`` (out of turn) its turns with that fault, ``cost`` and ``audit`` are of the edits, by their initials.
    """
    def count(condition: Column, name: str) -> Column:
        return F.count_if(condition).alias(name)

    signs = F.array_join(F.array_sort(F.collect_list(F.struct("at", "sign")))["sign"], "")
    conversations = stored(marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn").cast("long") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *[count(F.col("fault") == name, name) for name in ("blank", "duplicate", "truncated")],
        count(F.col("out_of_turn"), "illegal"), signs.alias("signature")), "signatures")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = (signature for batch in batches for signature in batch.column(0).to_pylist())
        for found in batched(audits(signatures), AUDITED_TOGETHER):
            yield _batch(found, ["signature", "cost", "audit"])

    backwards = F.reverse("signature")
    found = (conversations.select("signature").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards)
             .mapInArrow(walk, "signature string, cost long, audit string"))
    return lookup_join(conversations, stored(found, "audits"), "signature").drop("signature")


def repair(marked: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``at`` (from 1), ``edit``, ``role`` and ``text``.

    New turns have empty texts. A conversation's turns stream through one task, in their order; only its audit is held.
    """
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, done, at, state, conversation = "", 0, 0, _START, None

        def turns(letter: str, role: str, text: str) -> Iterator[tuple]:
            nonlocal at, state
            if letter != "D":
                state = _KEPT[role[0], state] if letter == "K" else _NEXT[state]
                at += 1
                yield conversation, at, letter, role if letter == "K" else SPEAKERS[state], text

        def inserted() -> Iterator[tuple]:
            nonlocal done
            while audit[done:done + 1] == "I":
                done += 1
                yield from turns("I", "", "")

        for batch in batches:
            out = []
            for conv_id, place, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                if not place:  # the audit, which comes before the conversation's turns
                    audit, done, at, state, conversation = text, 0, 0, _START, conv_id
                    out += inserted()
                    continue
                out += turns(audit[done], role, text)
                done += 1
                out += inserted()
            yield _batch(out, schema.names, [batch.column(0).type, pa.int64(), pa.string(), pa.string(), pa.string()])

    schema = StructType([marked.schema["conv_id"], StructField("at", LongType()),
                         *[StructField(name, StringType()) for name in ("edit", "role", "text")]])
    first = audited.select("conv_id", F.lit(0).alias("at"), F.lit("").alias("role"), F.col("audit").alias("text"))
    lines = first.unionByName(marked.select("conv_id", "at", "role", "text")).repartition("conv_id").sortWithinPartitions("conv_id", "at")
    return lines.mapInArrow(edit, schema)


def repaired_digests(marked: DataFrame, audited: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each repaired conversation, its turns written as ``role:text`` on lines of their own.

    An emptied conversation has no row.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, lines = None, None
        for batch in batches:
            out, types = [], [batch.column(0).type, pa.string()]
            for conv_id, at, _, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                if at == 1:
                    if lines:
                        out.append((conversation, lines.hexdigest()))
                    conversation, lines = conv_id, sha256()
                lines.update(f"{chr(10) * (at > 1)}{role}:{text}".encode())
            yield _batch(out, schema.names, types)
        if lines:
            yield _batch([(conversation, lines.hexdigest())], schema.names, types)

    schema = StructType([marked.schema["conv_id"], StructField("sha256", StringType())])
    # The rows of ``repair`` leave each task in order, one conversation after another.
    return repair(marked, audited).mapInArrow(digest, schema)
