"""Repair the structure of conversations with as few edits as possible.

Messages without text, repeated ones, wrong roles and missing turns break the
pattern of an optional system message and alternating user and assistant ones.
``turn_costs`` finds the cheapest repair from one sign per message. Here Spark
puts all messages in order, finds the repeated ones, and streams the signs of
each conversation backwards, then its messages forwards, through one task. A
conversation can be longer than memory: tasks hold a segment of signs and one
batch of messages at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from linkledger.llm import turn_costs
from linkledger.llm.storage import kept

SEGMENT = 4096            # messages whose signs travel together
INITIALS = ("su", "ua", "au")
EDITS = "conv_id long, position long, edit string, turn long, role string, text string"
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
           "cost long, audit string, repaired_sha256 string")


def in_order(messages: DataFrame) -> DataFrame:
    """The messages with ``place``, a number that follows conversation and turn.
    Messages of one turn are taken by role and text, nulls first everywhere."""
    order = ["conv_id", "turn", "role", "text"]
    rows = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                           F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                           F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"),
                           F.monotonically_increasing_id().alias("row"))    # parts equal rows
    return kept(rows.repartitionByRange(*order, "row").sortWithinPartitions(*order)
                .withColumn("place", F.monotonically_increasing_id()).drop("row"), "messages")


def signed_segments(ordered: DataFrame) -> DataFrame:
    """Up to ``SEGMENT`` neighbouring messages of a conversation as one row with a
    sign each; see ``turn_costs`` for the signs."""
    text = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    digest = F.md5(F.col("text").cast("binary"))
    firsts = (ordered.groupBy("conv_id", "role", digest.alias("digest")).agg(F.min("place").alias("place"))
              .select("place", F.lit(True).alias("is_first")))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    sign = (F.when(F.col("text") == "", "b").when(F.col("is_first").isNull(), "d")
            .when(F.col("text").isin(".", "!", "?"), initial).otherwise(F.upper(initial)))
    signs = (ordered.select("conv_id", "place", "role", F.right(text, F.lit(1)).alias("text"))
             .join(firsts, "place", "left").select("conv_id", "place", sign.alias("sign")))
    in_segment = F.sort_array(F.collect_list(F.struct("place", "sign")))
    return (signs.groupBy("conv_id", F.shiftright("place", SEGMENT.bit_length() - 1).alias("segment"))
            .agg(F.min("place").alias("place"),
                 F.array_join(F.transform(in_segment, lambda x: x["sign"]), "").alias("signs"))
            .drop("segment"))


def _add_costs(batches: Iterator[pa.RecordBatch]):
    """Segments from last to first: add the vector number behind each."""
    conversation, vector = (), 0
    for batch in batches:
        after = []
        for own, signs in zip(batch.column("conv_id").to_pylist(), batch.column("signs").to_pylist()):
            if own != conversation:
                conversation, vector = own, 0
            after.append(vector)
            vector = turn_costs.backwards(signs, vector)[0]
        yield batch.append_column("after", pa.array(after, pa.int32()))


def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edit one conversation: ``(edit, sign, turn, old role, role, text)``.

    ``rows`` are ``(signs, after, turn, role, text)`` in order, where each segment
    of signs stands before its messages, which have no signs. Every message gives
    one edit, ``K``, ``R`` or ``D``; an ``I`` is a message that was missing.
    """
    state, last = turn_costs.START, ""
    awaited = lambda: "assistant" if last == "u" else "user"
    for signs, after, turn, role, text in rows:
        if signs is not None:
            chosen, state = turn_costs.cheapest_edits(signs, after, state)
            waiting = zip(signs, chosen)
            continue
        sign, edits = next(waiting)
        for edit in edits:
            if edit == "I":
                result = edit, None, None, None, awaited(), ""
            else:
                result = edit, sign, turn, role, awaited() if edit == "R" else role, text
            last = last if edit == "D" else result[4][:1]
            yield result
    while state not in (turn_costs.START, turn_costs.ASSISTANT):
        state = turn_costs.NEXT[state]
        yield "I", None, None, None, awaited(), ""
        last = awaited()[:1]


def summarised(edits: Iterator[tuple]) -> tuple:
    """One row about a conversation from its edits; see ``summarise``."""
    first = last = before = None
    distinct = blank = duplicate = truncated = illegal = cost = 0
    audit, digest, joint = [], hashlib.sha256(), ""
    for edit, sign, turn, old_role, role, text in edits:
        audit.append(edit)
        cost += {"K": 0, "I": turn_costs.INSERT, "R": turn_costs.RENAME, "D": turn_costs.DELETE}[edit]
        if edit != "D":
            digest.update(f"{joint}{role}:{text}".encode())
            joint = "\n"
        if edit != "I":
            blank, duplicate = blank + (sign == "b"), duplicate + (sign == "d")
            truncated += sign.isupper()
            cost += turn_costs.CUT_OFF * (sign.isupper() and edit != "D")
            illegal += before is not None and before + old_role[:1] not in INITIALS
            before = old_role[:1]
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, blank, duplicate, truncated, illegal, cost, "".join(audit), digest.hexdigest()


def _edited(schema: str, result):
    """Apply ``result(conv_id, edits)``, which gives output rows, to each conversation."""
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    kinds = [pa.string() if k == "string" else pa.int64() for k in kinds]

    def run(batches: Iterator[pa.RecordBatch]):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = (out for conv_id, own in groupby(rows, key=itemgetter(0))
                 for out in result(conv_id, repair(row[1:] for row in own)))
        while part := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds)], list(names))
    return run


def _with_costs(messages: DataFrame) -> DataFrame:
    """Signs and messages of each conversation in one partition, in order."""
    ordered = in_order(messages)
    segments = (signed_segments(ordered).repartition("conv_id")
                .sortWithinPartitions("conv_id", F.desc("place"))
                .mapInArrow(_add_costs, "conv_id long, place long, signs string, after int"))
    return (ordered.unionByName(segments, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", "place", F.col("signs").isNull())
            .select("conv_id", "signs", "after", "turn", "role", "text"))


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Every message with what becomes of it, and the missing ones.

    ``messages`` has ``conv_id, turn, role, text``; other columns are ignored. The
    result has ``conv_id, position, edit, turn, role, text``: ``K`` keeps a
    message, ``R`` gives it the other role, ``D`` deletes it and ``I`` inserts one
    without text. Without the deleted ones, the rows of a conversation are its
    repaired form in order of ``position``.

    Null texts are blank, and a null role fits nowhere. Rows without a
    conversation form one together. Messages of the same turn are taken by role
    and text. No messages give no rows.
    """
    rows = lambda conv_id, edits: ((conv_id, i, edit, turn, role, text)
                                   for i, (edit, _, turn, _, role, text) in enumerate(edits))
    return _with_costs(messages).mapInArrow(_edited(EDITS, rows), EDITS)


def summarise(messages: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it and its cheapest repair.

    ``gaps`` counts turns missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count messages by their first fault, and
    ``illegal`` neighbours whose roles may not follow each other. ``cost`` and
    ``audit`` give the price and the edits of the repair, and ``repaired_sha256``
    is the digest of its ``role:text`` lines. Odd rows are treated as in
    ``repair_conversations``.
    """
    row = lambda conv_id, edits: [(conv_id, *summarised(edits))]
    return _with_costs(messages).mapInArrow(_edited(SUMMARY, row), SUMMARY)
