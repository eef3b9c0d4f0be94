"""Cheapest edits that turn a sequence of messages into a proper conversation.

A proper conversation is empty, or one optional system message and then pairs of
a user and an assistant message. Reading messages from the last to the first, the
cost of finishing from each place in that pattern forms a vector of four numbers.
Up to a constant only few vectors occur, so one table gives the effect of every
block of ``BLOCK`` messages on each of them, and a sequence is worked off block by
block. Edits are then chosen forwards, with the vectors inside a block recomputed
from its end, so that among equally cheap edits the first in the alphabet win.

A message is one sign: ``b`` or ``d`` must be deleted (blank, duplicate); ``s``,
``u``, ``a`` or ``x`` names the role, in upper case if the text is cut off.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SIGNS = "dsuaxSUAX"
BLOCK = 4
NEVER = 1 << 20
START, SYSTEM, USER, ASSISTANT = range(4)      # the last message kept so far
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT},
           ASSISTANT: {"u": USER}}
NEXT = (USER, USER, ASSISTANT, USER)           # what an inserted or renamed message becomes
INSERT = RENAME = 2
DELETE = 3
CUT_OFF = 1


def with_insertions(costs: list[int]) -> tuple[int, ...]:
    """Lower each cost to that of inserting messages first, where that is less."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


END = with_insertions([0, NEVER, NEVER, 0])


def edits(sign: str, state: int) -> dict[str, tuple[int, int]]:
    """Edits of a message itself in alphabetical order: ``edit -> (cost, next state)``."""
    out = {"D": (DELETE, state)}
    if sign not in "bd":
        extra = CUT_OFF if sign.isupper() else 0
        if sign.lower() in FOLLOWS[state]:
            out["K"] = (extra, FOLLOWS[state][sign.lower()])
        out["R"] = (RENAME + extra, NEXT[state])
    return out


def before(sign: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of finishing before a message, given those after it."""
    return with_insertions([min(cost + after[to] for cost, to in edits(sign, state).values())
                            for state in range(4)])


@lru_cache(maxsize=1)
def block_table() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All vectors less their minimum, ``END`` first; the number of the vector
    before each one for each sign; and the same for each block of signs."""
    vectors, number, steps = [END], {END: 0}, []
    for vector in vectors:
        row = []
        for sign in SIGNS:
            costs = before(sign, vector)
            costs = tuple(c - min(costs) for c in costs)
            if costs not in number:
                number[costs] = len(vectors)
                vectors.append(costs)
            row.append(number[costs])
        steps.append(row)
    single = np.array(steps, np.int32)
    blocks = single
    for _ in range(BLOCK - 1):                 # the sign read last is the first of the block
        blocks = single[blocks].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, single, blocks


def block_codes(signs: str) -> tuple[list[int], list[int]]:
    """The signs before the first whole block, and the blocks, as table columns."""
    codes = np.array([max(SIGNS.find(s), 0) for s in signs], np.int64)
    odd = len(codes) % BLOCK
    weights = len(SIGNS) ** np.arange(BLOCK - 1, -1, -1)
    return codes[:odd].tolist(), (codes[odd:].reshape(-1, BLOCK) @ weights).tolist()


def backwards(signs: str, after: int = 0) -> list[int]:
    """Vector numbers from before the first sign to after the last: one for the
    signs before the first whole block together, and one for each block."""
    _, single, blocks = block_table()
    odd, whole = block_codes(signs)
    seen = [after]
    for block in reversed(whole):
        seen.append(int(blocks[seen[-1], block]))
    if odd:
        vector = seen[-1]
        for code in reversed(odd):
            vector = int(single[vector, code])
        seen.append(vector)
    return seen[::-1]


@lru_cache(maxsize=100_000)
def expand(signs: str, after: int, state: int) -> tuple[tuple[str, ...], int]:
    """The edits of each message of a block, and the state after it."""
    costs = [block_table()[0][after]]
    for sign in reversed(signs):
        costs.append(before(sign, costs[-1]))
    costs.reverse()
    chosen = []
    for i, sign in enumerate(signs):
        own = ""
        while own[-1:] in ("", "I"):
            left = costs[i][state]
            options = {e: (cost, to, costs[i + 1]) for e, (cost, to) in edits(sign, state).items()}
            options["I"] = INSERT, NEXT[state], costs[i]
            edit = min(e for e, (cost, to, rest) in options.items() if cost + rest[to] == left)
            own, state = own + edit, options[edit][1]
        chosen.append(own)
    return tuple(chosen), state


def cheapest_edits(signs: str, after: int = 0, state: int = START) -> tuple[list[str], int]:
    """For each message its edits in order, and the state after the last one.

    ``I`` inserts a message before, ``K`` keeps, ``R`` renames the role and ``D``
    deletes. ``after`` is the vector number behind the last message.
    """
    vectors, chosen, at = backwards(signs, after)[1:], [], 0
    for k, vector in enumerate(vectors):
        size = len(signs) % BLOCK if k == 0 and len(signs) % BLOCK else BLOCK
        own, state = expand(signs[at:at + size], vector, state)
        chosen += own
        at += size
    return chosen, state
