"""Repair of chat transcripts against a search through all edits. All turns are made up for these tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from shopflow.llm import conversations

INITIALS = "suax"


def cheapest(roles, states):
    """Cheapest edits by a search over (turns used, pattern so far), letters in order."""
    heap = [(0, "", 0, "")]
    seen = set()
    while heap:
        cost, audit, i, made = heapq.heappop(heap)
        state = (i, len(made) % 2, made[:1] == "s", bool(made))
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", made):
            return cost, audit
        if (state, len(made)) in seen or len(made) > len(roles) + 3:
            continue
        seen.add((state, len(made)))
        after = "a" if made[-1:] == "u" else "u"
        heapq.heappush(heap, (cost + 5, audit + "I", i, made + after))
        if i < len(roles):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, made))
            extra = 5 * (states[i] == 1)
            if states[i] != 2:
                own = INITIALS[roles[i]]
                if own == after or (own == "s" and not made):
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, made + own))
                if own != after:
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", i + 1, made + after))


@pytest.mark.parametrize("seed", range(6))
def test_alignment_is_the_cheapest_and_first_in_order(seed):
    rng = random.Random(seed)
    for _ in range(400):
        n = rng.randint(0, 9)
        roles = [i % 2 + 1 if rng.random() < 0.6 else rng.randrange(4) for i in range(n)]
        states = rng.choices([0, 1, 2], [6, rng.random() * 4, rng.random() * 3], k=n)
        assert conversations.align(bytes(roles), bytes(states)) == cheapest(roles, states), (roles, states)


def test_long_conversations_are_aligned():
    rng = random.Random(9)
    roles = [i % 2 + 1 for i in range(3000) if rng.random() > 0.05]
    cost, audit = conversations.align(bytes(roles), bytes(len(roles)))
    assert len(audit) - audit.count("I") == len(roles) and 100 < cost < 600


def plain_audit(rows):
    """(turn, role, text) rows of one conversation, summed up one by one."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    seen, states = set(), []
    counts = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = ("blank" if not visible else "duplicate" if (role, text) in seen
                 else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        states.append({None: 0, "truncated": 1}.get(fault, 2))
    roles = [INITIALS.find(role[:1]) if role[:1] in ("s", "u", "a") else 3 for _, role, _ in rows]
    cost, audit = conversations.align(bytes(roles), bytes(states))
    turns = {t for t, _, _ in rows if t is not None}
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    result, left, at = [], len(audit) - audit.count("D"), 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else rows[at][1:]
        at += edit != "I"
        if edit != "D":
            result.append((role if edit == "K" else "assistant" if left % 2 else "user", text))
            left -= 1
    lines = "\n".join(f"{role}:{text}" for role, text in result)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts.values(), illegal, cost, audit,
            hashlib.sha256(lines.encode()).hexdigest()), result


def test_audits_match_reading_row_by_row(spark):
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why? ", "and then", "", " \n", None, "é🙂.", "Fine.\x0b", "a" * 50000 + "."]
    rows = [(rng.choice([1, 2, None]) if n < 20 else n // 6, rng.choice([None, *range(9), 10**15]),
             rng.choice(["user", "assistant", "system", "tool", "", None]), rng.choice(texts), "k") for n in range(400)]
    rows += [(900, t, ("user", "assistant")[t % 2], f"Turn {t}.", "k") for t in range(500) if t % 20]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    groups = defaultdict(list)
    for conv_id, *row, _ in rows:
        groups[conv_id].append(row)
    got = {r.conv_id: tuple(r)[1:] for r in conversations.conversation_audits(frame).collect()}
    assert got == {conv_id: plain_audit(group)[0] for conv_id, group in groups.items()}
    repaired = defaultdict(list)
    for r in sorted(conversations.repaired_turns(frame).collect(), key=lambda r: r.position):
        assert r.position == len(repaired[r.conv_id])
        repaired[r.conv_id].append((r.role, r.text))
    assert repaired == {c: plain_audit(g)[1] for c, g in groups.items() if plain_audit(g)[1]}


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.conversation_audits(turns).collect() == []
    assert conversations.repaired_turns(turns).collect() == []
