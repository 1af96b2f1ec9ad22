import hashlib
import itertools
import random
from functools import cache

from pyspark.sql import functions as F

from bizlens.llm.turn_repair import cheapest_edits, conversation_hashes, repair_conversations, repair_digests


def plain_edits(roles, faults):
    """The cheapest repair, by trying every edit of every turn for every length."""
    def to(target):
        @cache
        def best(i, j):
            if i == len(roles) and j == len(target):
                return 0, ""
            options = []
            if i < len(roles):
                options.append((3, "D", i + 1, j))
            if j < len(target) and target[j] != "s":
                options.append((2, "I", i, j + 1))
            if i < len(roles) and j < len(target) and faults[i] < 2:
                if roles[i] == target[j]:
                    options.append((faults[i], "K", i + 1, j + 1))
                elif target[j] != "s":
                    options.append((2 + faults[i], "R", i + 1, j + 1))
            results = [(cost + rest[0], edit + rest[1]) for cost, edit, *at in options if (rest := best(*at))]
            return min(results, default=None)
        return best(0, 0)

    targets = ["", *(s + "ua" * pairs for s in ("", "s") for pairs in range(1, len(roles) + 2))]
    return min(found for target in targets if (found := to(target)))


def test_repairs_match_a_search_of_all_edits():
    rng = random.Random(2)
    for roles in itertools.chain(*(itertools.product("sua ", repeat=n) for n in range(4))):
        for faults in itertools.product((0, 1, 2), repeat=len(roles)):
            assert cheapest_edits("".join(roles), list(faults)) == plain_edits("".join(roles), faults)
    for _ in range(400):
        n = rng.randrange(4, 12)
        roles = "".join(rng.choice("suauauat") for _ in range(n))
        faults = [rng.choice([0, 0, 0, 0, 1, 2, 3]) for _ in range(n)]
        assert cheapest_edits(roles, faults) == plain_edits(roles, faults), (roles, faults)


def test_a_long_conversation_is_repaired():
    roles = "s" + "ua" * 1000 + "u" + "ua" * 1000
    cost, edits = cheapest_edits(roles, [0] * len(roles))
    assert cost == 2 and edits.count("I") == 1 and edits.replace("I", "") == "K" * len(roles)


def test_odd_conversations(spark):
    # Turns made up for the test.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 4, "assistant", "Hello!"),
        (2, None, "user", None), (2, None, None, "What?"), (2, 7, "assistant", "So"), (3, 1, "system", "Be kind."),
        (None, 0, "user", "Lost."), (None, 1, "assistant", "Found. " * 20_000),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("at", F.lit("x"))
    got = {r.conv_id: tuple(r)[1:] for r in repair_digests(turns).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (2, 0, 1, 0, 1, 3, "KKD", sha("user:Hi.", "assistant:Hello!")),
        2: (0, 1, 0, 1, 1, 6, "RDK", sha("user:What?", "assistant:So")),
        3: (0, 0, 0, 0, 0, 3, "D", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Lost.", "assistant:" + "Found. " * 20_000)),
    }
    report, mended = repair_conversations(turns.limit(0))
    assert report.count() == mended.count() == conversation_hashes(mended).count() == 0
