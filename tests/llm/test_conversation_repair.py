"""Repairing conversations. All messages are made up for these tests."""

import hashlib
import itertools

import pytest

from linkledger.llm import conversation_repair, turn_costs

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def searched(signs):
    """Cheapest edits by trying all of them, the first in the alphabet of equals."""
    best = {(0, turn_costs.START): (0, "")}
    for _ in range(3 * len(signs) + 4):
        for (i, state), (cost, audit) in list(best.items()):
            steps = [("I", turn_costs.INSERT, i, turn_costs.NEXT[state])]
            if i < len(signs):
                steps += [(e, c, i + 1, to) for e, (c, to) in turn_costs.edits(signs[i], state).items()]
            for edit, extra, j, to in steps:
                new = cost + extra, audit + edit
                best[j, to] = min(best.get((j, to), new), new)
    return min(best[len(signs), q] for q in (turn_costs.START, turn_costs.ASSISTANT)
               if (len(signs), q) in best)[1]


@pytest.mark.parametrize("length", range(4))
def test_block_tables_choose_the_cheapest_edits(length):
    for signs in map("".join, itertools.product("dsuxUA", repeat=length)):
        edits, state = turn_costs.cheapest_edits(signs + "ua" * (length % 2))
        missing = {turn_costs.SYSTEM: "II", turn_costs.USER: "I"}.get(state, "")
        assert "".join(edits) + missing == searched(signs + "ua" * (length % 2))


def test_repaired_messages(spark):
    rows = [(1, None, None, "Who?"), (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."),
            (1, 3, "user", "And you?"), (1, 4, "assistant", None), (2, 5, "user", " \n"), (None, 0, "user", "Yes.")]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = conversation_repair.repair_conversations(df).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.edit, r.role, r.text) for r in got] == [
        (None, "K", "user", "Yes."), (None, "I", "assistant", ""),
        (1, "D", " ", "Who?"), (1, "K", "system", "Be kind."), (1, "K", "user", "Hi."), (1, "D", "user", "Hi."),
        (1, "R", "assistant", "And you?"), (1, "D", "assistant", " "), (2, "D", "user", " \n")]
    told = {r.conv_id: r for r in conversation_repair.summarise(df).collect()}
    text = "system:Be kind.\nuser:Hi.\nassistant:And you?"
    assert told[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert tuple(told[1])[1:8] == (1, 1, 1, 0, 3, 11, "DKKDRD") and told[2].audit == "D"
    assert conversation_repair.summarise(df.filter("false")).collect() == []


def test_a_conversation_longer_than_a_segment(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SEGMENT", 8)
    roles = ["user", "assistant", "assistant", "system", "user"]
    rows = [(7, i, roles[i * i % 5], f"{i}" + "." * (i % 7 > 0), "") for i in range(300)]
    got = conversation_repair.summarise(spark.createDataFrame(rows, SCHEMA).repartition(5)).first()
    signs = "".join(r[2][0] if i % 7 else r[2][0].upper() for i, r in enumerate(rows))
    edits, state = turn_costs.cheapest_edits(signs)
    assert got.audit == "".join(edits) + "I" * (state == turn_costs.USER) and got.gaps == 0
