"""The trie of conversation beginnings against plain dictionaries. All turns are made up here."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from clickcredit.llm.conversation_trie import DIGEST, SlotTable, conversation_trie

TURNS = "conv_id long, turn int, role string, text string, node string"


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    children = {node: [x for x in members if len(x) == len(node) + 1 and x[: len(node)] == node] for node in members}

    def subtree(node):
        yield node
        for child in children[node]:
            yield from subtree(child)

    rows = []
    for node, convs in members.items():
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in subtree(node) if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[x] for x in subtree(node))
        rows.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_slots_are_minimal_perfect_and_strangers_have_none():
    keys = np.frombuffer(random.Random(1).randbytes(16 * 5000), DIGEST)
    table = SlotTable(keys)
    assert sorted(table.slots(keys)) == list(range(5000))
    assert (table.slots(np.frombuffer(random.Random(2).randbytes(16 * 1000), DIGEST)) == -1).all()
    assert len(SlotTable(keys[:0]).slots(keys[:0])) == 0


def test_trie_equals_dictionaries(spark):
    draw = random.Random(3)
    words = ["hello", "how are you", "", "é ü 日本", "bye " * 50]
    made = {k: [(draw.choice(["user", "assistant"]), draw.choice(words)) for _ in range(draw.randrange(6))] for k in range(-3, 300)}
    made |= {k: made[7][:1] + [("user", "same")] * 3 for k in range(1000, 4000)}  # copies, over several blocks of ids
    made[5000] = [("user", f"turn {k}") for k in range(400)]
    rows = [(c, k, role or None, text or None, "x") for c, turns in made.items() for k, (role, text) in enumerate(turns)]
    rows = [(c, None if k == 0 and c % 2 else k, role, text, x) for c, k, role, text, x in rows] + [(None, 0, "user", "no id", "x")]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(c,) for c in [*made, 5]], "conv_id long")
    for data in (turns, turns.repartition(3)):
        assert sorted(map(tuple, conversation_trie(data, ids).collect()), key=str) == _expected(made)
    known = {c: x for c, x in made.items() if x}
    assert sorted(map(tuple, conversation_trie(turns).collect()), key=str) == _expected(known)


def test_turns_that_share_a_number_have_one_order(spark):
    rows = [(c, 1, "user", text, "x") for c, texts in ((1, "ab"), (2, "ba")) for text in texts] + [(1, 1, "user", "a", "x"), (2, 1, "user", "a", "x")]
    got = conversation_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.depth, r.n_convs) for r in got) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
