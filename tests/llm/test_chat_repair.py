import hashlib
import random
import re
from itertools import product

from tableaudit.llm import chat_repair

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def brute_force(turns, most=2):
    """Cost and letters of the best edits, by trying all of them."""
    best = None
    for inserts in product(range(most + 1), repeat=len(turns) + 1):
        if sum(inserts) > 3:
            continue
        for letters in product("DKR", repeat=len(turns)):
            roles, cost, audit = [], 0, ""
            for k, count in enumerate(inserts):
                roles += ["?"] * count
                cost += 3 * count
                audit += "I" * count
                if k < len(turns):
                    initial, fault = turns[k]
                    letter = letters[k]
                    audit += letter
                    cost += {"D": 4, "K": 0, "R": 3}[letter] + 3 * (fault == "truncated" and letter != "D")
                    if letter != "D":
                        roles.append("?" if letter == "R" else initial)
                        if fault in ("blank", "duplicate"):
                            cost += 1000
            # a new role is the user's or the assistant's, whichever is due
            due = len(roles) % 2
            told = "".join("ua"[(k - due) % 2] if r == "?" and k >= due else r for k, r in enumerate(roles))
            if re.fullmatch("(s?(ua)+)?", told) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_edits_are_the_cheapest_and_first():
    draw = random.Random(1)
    for _ in range(150):
        turns = [(draw.choice("suuaax"), draw.choice(["", "", "blank", "duplicate", "truncated"])) for _ in range(draw.randrange(5))]
        assert chat_repair.cheapest_edits(turns) == brute_force(turns), turns


def test_blocks_of_turns_change_nothing(monkeypatch):
    draw = random.Random(2)
    chats = [[(draw.choice("suuaaax"), draw.choice(["", "", "", "blank", "truncated"])) for _ in range(60)] for _ in range(20)]
    whole = [chat_repair.cheapest_edits(c) for c in chats]
    monkeypatch.setattr(chat_repair, "_BLOCK", 3)
    assert [chat_repair.cheapest_edits(c) for c in chats] == whole


def test_faults_and_repairs_of_conversations(spark):
    # made-up turns, some of them damaged on purpose
    turns = spark.createDataFrame([
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello?", "x"), (1, 1, "user", "Hello?", "x"), (1, 4, "assistant", "I am", "x"),
        (2, None, None, None, None), (2, 7, "user", "Ok. \n", "x"), (None, 3, "assistant", "Yes!", "x")], SCHEMA)
    named = spark.createDataFrame([(1,), (2,), (9,), (9,)], "conv_id long")
    rows = {r["conv_id"]: r for r in chat_repair.audit_conversations(turns, named).collect()}
    assert len(rows) == 4

    def expected(audit, cost, text, gaps=0, blank=0, duplicate=0, truncated=0, illegal=0):
        return (gaps, blank, duplicate, truncated, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())
    assert rows[1][1:] == expected("KKDK", 7, "system:Be brief.\nuser:Hello?\nassistant:I am", gaps=2, duplicate=1, truncated=1, illegal=1)
    assert rows[2][1:] == expected("DKI", 7, "user:Ok. \n\nassistant:", blank=1, illegal=1)
    assert rows[None][1:] == expected("IK", 3, "user:\nassistant:Yes!")
    assert rows[9][1:] == expected("", 0, "")
    repaired = chat_repair.repair_conversations(turns).where("conv_id = 1").orderBy("place").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in repaired] == [("K", "system", "Be brief."), ("K", "user", "Hello?"), ("K", "assistant", "I am")]


def test_long_conversations_and_empty_tables(spark):
    turns = [(5, k, "user" if k % 2 else "assistant", f"Part {k}. " + "long text " * 2000 * (k == 7) + ".", "x") for k in range(1, 3001)]
    row = chat_repair.audit_conversations(spark.createDataFrame(turns, SCHEMA)).collect()[0]
    assert (row["cost"], row["audit"]) == (0, "K" * 3000)
    assert chat_repair.audit_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
