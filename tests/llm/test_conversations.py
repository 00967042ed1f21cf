"""Repairs of conversations against a search through all edits. All messages are made up."""

import random

from slabstack.llm import conversations
from slabstack.llm.conversations import Repairs

FORMS = {"s" * system + "ua" * pairs for system in (0, 1) for pairs in range(1, 4)} | {""}


def _all_repairs(messages, form):
    """Cost and edits of every way to turn the messages into ``form``."""
    if not messages and not form:
        yield 0, ""
    if messages:
        (role, fault), *rest = messages
        yield from ((cost + 3, "D" + edits) for cost, edits in _all_repairs(rest, form))
        if form and fault not in ("blank", "duplicate"):
            for edit, cost_now in (("K", 0),) * (role == form[0]) + (("R", 2),) * (form[0] != "s"):
                yield from ((cost + cost_now + (fault == "truncated"), edit + edits) for cost, edits in _all_repairs(rest, form[1:]))
    if form and form[0] != "s":
        yield from ((cost + 2, "I" + edits) for cost, edits in _all_repairs(messages, form[1:]))


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(5)
    for _ in range(60):
        messages = [(rng.choice(["u", "a", "s", "u", "a", "t", ""]), rng.choice([None, None, "truncated", "blank", "duplicate"]))
                    for _ in range(rng.randint(1, 4))]
        want = min(repair for form in FORMS for repair in _all_repairs(messages, form))
        for block in (1, 2, 9):
            repairs, parts = Repairs(), [messages[i:i + block] for i in range(0, len(messages), block)]
            for part in parts[:-1]:
                repairs.extend(part)
            assert repairs.finish(parts[-1]) == want


def test_faults_and_repaired_messages(spark):
    rows = [
        (1, 0, "user", "Is it mint?"), (1, 1, "assistant", "It is."), (1, 1, "assistant", "It is."), (1, 4, "assistant", "Ask me."),
        (2, 0, "assistant", "\t "), (3, None, None, "Hm."), (3, 2, "system", None), (None, 0, "user", "Hi!"), (None, 1, "assistant", "Yes? "),
        *[(4, i, "assistant" if i % 2 else "user", f"Message {i}.") for i in range(2001)],
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    plans = conversations.plan_repairs(messages)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert got == {1: (2, 0, 1, 0, 2, 5, "KKDIK"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 1, 0, 0, 1, 6, "DD"),
                   4: (0, 0, 0, 0, 0, 2, "K" * 2001 + "I"), None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = conversations.repair(messages, plans).where("conv_id = 1").orderBy("position")
    assert [tuple(r)[1:] for r in repaired.collect()] == [
        (0, 0, "user", "Is it mint?", "K"), (1, 1, "assistant", "It is.", "K"), (2, None, "user", "", "I"), (3, 4, "assistant", "Ask me.", "K")]
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.repair_report(messages, plans).collect()}
    assert set(digests) == set(got) and digests[2] == digests[3]
    assert conversations.plan_repairs(messages.limit(0)).count() == 0
