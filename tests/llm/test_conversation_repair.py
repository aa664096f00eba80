"""Repairs of made-up conversations against a plain search over all repairs."""

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from airshed.llm.conversation_repair import cheapest_repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def least_repair(codes):
    """Least (cost, audit) over all role sequences of the sound form, by plain edit distance."""
    best = None
    for length in range(2 * len(codes) + 3):
        roles = "s" * (length % 2) + "ua" * (length // 2)
        if roles == "s":
            continue
        row = [(0, "")]
        for role in roles:
            row.append((row[-1][0] + 2, row[-1][1] + "I") if role != "s" else (99999, ""))
        for code in codes:
            cut, new = code.isupper(), [(row[0][0] + 3, row[0][1] + "D")]
            for j, role in enumerate(roles):
                options = [(row[j + 1][0] + 3, row[j + 1][1] + "D")]
                if role != "s":
                    options += [(new[j][0] + 2, new[j][1] + "I")]
                    options += [(row[j][0] + 2 + cut, row[j][1] + "R")] * (code != "x")
                options += [(row[j][0] + cut, row[j][1] + "K")] * (code.lower() == role)
                new.append(min(options))
            row = new
        best = min(best or row[-1], row[-1])
    return best


def test_cheapest_repairs_match_plain_search():
    rng = random.Random(5)
    cases = ["".join(c) for n in range(4) for c in itertools.product("suaxSUA-T", repeat=n)]
    cases += ["".join(rng.choice("suaxSUA-T") for _ in range(rng.randint(4, 14))) for _ in range(300)]
    for codes in cases:
        assert cheapest_repair(codes) == least_repair(codes), codes


def digest(*turns):
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_faults_and_repaired_texts(spark):
    long = "word " * 1_000_000 + "."
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 5, "assistant", "So"), (2, 2, "system", "Be kind."), (2, 2, "system", "Be kind."),
        (3, None, None, "Who?"), (3, None, "user", None), (3, 4, "user", " \t"),
        (4, 0, "user", "gone"), (None, 1, "user", long), (5, 7, "", ""),
    ]
    table = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], SCHEMA + ", audit int")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(table, F.col("conv_id") == 4).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.", "assistant:Hello!")),
        2: (2, 0, 1, 1, 2, 6, "KDIK", digest("system:Be kind.", "user:", "assistant:So")),
        3: (0, 2, 0, 0, 2, 9, "DDD", digest()),
        4: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 2, "KI", digest("user:" + long, "assistant:")),
        5: (0, 1, 0, 0, 0, 3, "D", digest()),
    }
    assert repair_conversations(table.limit(0)).count() == 0


def test_a_very_long_conversation(spark):
    turns = spark.range(60_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    row = repair_conversations(turns.where("turn != 31")).collect()[0]
    assert (row.gaps, row.cost, row.audit) == (1, 2, "K" * 31 + "I" + "K" * 59_968)
