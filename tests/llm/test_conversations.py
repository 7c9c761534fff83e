"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import random
import re

from marketframe.llm import conversations as c

ORDER = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def all_repairs(initials, faults):
    """The cheapest edits by trying every sequence that costs no more than deleting all turns."""
    most, found = c.DELETE * len(initials), []

    def go(turn, cost, audit, out):
        if cost > most:
            return
        if turn == len(initials):
            if ORDER.fullmatch(out):
                found.append((cost, audit))
        else:
            go(turn + 1, cost + 2, audit + "D", out)
            if faults[turn] != c.USELESS:
                extra = 5 if faults[turn] == c.TRUNCATED else 0
                go(turn + 1, cost + extra, audit + "K", out + initials[turn])
                for role in "ua":
                    go(turn + 1, cost + extra + 1, audit + "R", out + role)
        for role in "ua":
            go(turn, cost + 5, audit + "I", out + role)

    go(0, 0, "", "")
    return min(found)


def test_edits_are_the_cheapest_and_first_of_all():
    rng = random.Random(5)
    for size in [0, 1, 2, 3, 4, 5] * 30:
        initials = [rng.choice("suuaat") for _ in range(size)]
        faults = [rng.choice([c.FINE, c.FINE, c.FINE, c.TRUNCATED, c.USELESS]) for _ in range(size)]
        kinds = bytes(3 * max(0, c.INITIALS.find(r)) + f for r, f in zip(initials, faults, strict=True))
        assert c.cheapest_edits(kinds) == all_repairs(initials, faults), (initials, faults)


def test_long_conversations_stay_quick():
    rng = random.Random(6)
    kinds = bytes(rng.randrange(12) for _ in range(100_000))
    cost, audit = c.cheapest_edits(kinds)
    assert cost and len(audit) - audit.count("I") == len(kinds)


def test_faults_and_repair(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 4, "assistant", "Because."), (1, 5, "user", " \n"),
        (2, None, "user", "Hello."), (2, 3, "user", "Hello."), (2, 5, "user", "So!"), (2, 6, "assistant", "cut o"),
        (3, 7, None, None), (None, 1, "assistant", "Hi."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = {r.conv_id: r for r in c.repair_conversations(turns).collect()}
    assert tuple(got[1])[1:8] == (2, 1, 0, 0, 0, 2, "KKKD")
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because.")]
    assert tuple(got[2])[1:8] == (1, 0, 1, 1, 2, 5, "KDRD")
    assert [tuple(t) for t in got[2].repaired] == [("user", "Hello."), ("assistant", "So!")]
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 2, "D", [])
    assert tuple(got[None])[1:8] == (0, 0, 0, 0, 0, 2, "D")
    assert c.repair_conversations(turns.where("false")).count() == 0
