"""The prefix tree against one built turn by turn, on made-up conversations."""

import hashlib
import random

import pytest

from lakeloom.llm import prefix_tree as module
from lakeloom.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def nodes(conversations):
    """Rows of the tree of ``{id: [(role, text), ...]}``, by walking over it."""
    members = {}
    for id_, said in conversations.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(id_)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        parts = [below(c) for c in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    rows = set()
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(i for i in ids if len(conversations[i]) == len(node)))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children.get(node, [])), *below(node),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def made_up():
    """Made-up chats: few first turns, copies, chats within others, one without a turn, texts outside ASCII."""
    pick = random.Random(3)
    chats = {}
    for id_ in range(-20, 300):
        old = list(pick.choice(list(chats.values()))) if chats and pick.random() < 0.7 else []
        said = old[:pick.randrange(len(old) + 1)] if pick.random() < 0.8 else old
        said += [(pick.choice(["user", "assistant", ""]), pick.choice(["hi", "größe 🙂", "", str(pick.random())])) for _ in range(pick.randrange(4))]
        chats[id_] = said
    return chats


@pytest.mark.parametrize("most_cells", [1 << 27, 1 << 10, 8])
def test_tree(spark, made_up, monkeypatch, most_cells):
    """With a sketch of eight cells nearly everything is grouped exactly; with a thousand, single beginnings here and there."""
    monkeypatch.setattr(module, "MOST_CELLS", most_cells)
    monkeypatch.setattr(module, "PIECE_BITS", 3)
    rows = [(id_, turn or None, role or None, text or None, "other") for id_, said in made_up.items() for turn, (role, text) in enumerate(said)]
    random.Random(1).shuffle(rows)
    rows.append((None, 0, "user", "of no conversation", None))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i,) for i in made_up], "conv_id long")
    got = [tuple(r) for r in prefix_tree(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == nodes(made_up)


def test_repeated_rows_are_said_twice(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (2, 5, "user", "a", "")], SCHEMA)
    got = {tuple(r) for r in prefix_tree(turns).collect()}
    assert got == nodes({1: [("user", "a")] * 2, 2: [("user", "a")]})


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
