"""The repair of conversations against plain searches over all edits, on small made-up chats."""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import numpy as np

from reelhouse.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit int, said string"


def plain_edits(codes: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest edits of ``(initial, fault)`` turns, first in ASCII order, by search over roles so far."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, letters, place, last = heappop(heap)
        if (place, last) in seen:
            continue
        seen.add((place, last))
        if place == len(codes) and last in ("", "a"):
            return cost, letters
        new = "a" if last == "u" else "u"
        heappush(heap, (cost + 2, letters + "I", place, new))
        if place < len(codes):
            initial, fault = codes[place]
            heappush(heap, (cost + 3, letters + "D", place + 1, last))
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                if initial == new or (initial == "s" and last == ""):
                    heappush(heap, (more, letters + "K", place + 1, initial))
                heappush(heap, (more + 2, letters + "R", place + 1, new))


def test_edits_equal_a_plain_search():
    draw = np.random.default_rng(2)
    for size in [0, 1, 2, 3, 5, 9, 17, 40] * 40:
        roles, faults = draw.choice(4, size, p=[0.1, 0.1, 0.4, 0.4]), draw.choice(4, size, p=[0.7, 0.1, 0.1, 0.1])
        got = repair.cheapest_edits(bytes(int(r + 4 * f) for r, f in zip(roles, faults)))
        assert got == plain_edits([(repair.INITIALS[r], repair.FAULTS[f]) for r, f in zip(roles, faults)])


def test_work_grows_with_the_length():
    cost, letters = repair.cheapest_edits(bytes([2, 3, 7, 2] * 5_000))
    assert len(letters) >= 20_000 and cost > 0


def plain_report(rows: list[tuple]) -> tuple:
    """The report of one conversation, turns in order."""
    numbers = [r[1] for r in rows if r[1] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults, seen = [], set()
    for _, _, role, text, *_ in rows:
        end = (text or "").strip(" \t\n\v\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [(r[2] or "")[:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, letters = plain_edits(list(zip(initials, faults)))
    out, left, last = [], iter(rows), ""
    for letter in letters:
        row = next(left) if letter != "I" else (None, None, "", "")
        if letter != "D":
            new = "assistant" if last == "u" else "user"
            out.append((letter, row[2] if letter == "K" else new, row[3] or ""))
            last = out[-1][1][0]
    digest = sha256("\n".join(f"{role}:{text}" for _, role, text in out).encode()).hexdigest()
    return (gaps, *(faults.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest), out


def made_up_chats() -> dict[int | None, list[tuple]]:
    draw, chats = np.random.default_rng(4), {}
    texts = ["Hello.", "Why?", "no end", " ", "", None, "\n\t", "Ünï 😀!", "long " * 20_000 + "."]
    for conv in [None, *range(60)]:
        turns = [None, *np.cumsum(draw.integers(1, 3, 14)).tolist()][conv is None or conv % 9 != 0:][:draw.integers(1, 12)]
        chats[conv] = [(conv, t, str(draw.choice(["user", "assistant", "system", "tool", ""])) if conv != 5 else None,
                        texts[draw.integers(0, len(texts))], 1, "clash") for t in turns]
    return chats


def test_reports_and_repaired_turns_equal_plain_python(spark):
    chats = made_up_chats()
    turns = spark.createDataFrame([r for rows in chats.values() for r in rows], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(3,), (900,), (900,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair.repair_digests(turns, ids).collect()}
    want = {conv: plain_report(rows) for conv, rows in chats.items()}
    assert got == {conv: report for conv, (report, _) in want.items()} | {900: (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())}
    rows = sorted(repair.repair_conversations(turns).collect(), key=lambda r: (r.conv_id is None, r.conv_id, r.turn))
    for conv, (_, out) in want.items():
        assert [tuple(r)[2:] for r in rows if r.conv_id == conv] == out


def test_no_turns(spark):
    assert repair.repair_digests(spark.createDataFrame([], SCHEMA)).count() == 0
