"""Prefix trees read back whole, and linked vectors as brute force finds them."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from wreckon.llm import cover_tree
from wreckon.llm.chat_tree import LEAVES, conversation_report, escape, format_conversations, read_turns, unescape
from wreckon.llm.cover_tree import link_vectors
from wreckon.llm.graph import connected_components

# Conversations made up for the test, with control strings, nulls, ties and repeats.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "a </turn>\n<turn>user\nb"),
    (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 2, "user", "c\\l"), (2, 3, "assistant", None),
    (3, 1, "assistant", "hello"), (3, 0, "user", "hi"), (4, 0, None, ""), (5, None, "user", "last"), (5, 7, "a\nb", "first"),
    (6, 0, "user", "hi"), (6, 1, "assistant", "hello"),
]


def test_conversations_survive_the_tree(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn int, role string, text string, root string")
    trees, leaves = format_conversations(turns)
    trees, found = trees.collect(), {}
    for tree in trees:
        for leaf in tree["leaves"]:
            node = tree["nodes"][leaf["node"]]
            text = "".join(tree["text"][a["start"] : a["end"]] for a in node["attends"])
            assert node["position"] + node["end"] - node["start"] == len(text)
            found[leaf["leaf"]] = read_turns(text)
    for r in leaves.collect():
        rows = [t for t in TURNS if t[0] == r["conv_id"]]
        rows.sort(key=lambda t: (t[1] is None, t[1]))
        assert found[r["leaf"]] == [(t[2] or "", t[3] or "") for t in rows]
    assert sum(t["text"].count("hello") for t in trees) == 1


def test_large_trees_are_cut_where_conversations_part(spark):
    # Made-up conversations with one first turn: most part at once, 50 after ten more turns, and many only at their end.
    talks = [["prompt", f"other {k}"] for k in range(3 * LEAVES)] + [["prompt"]]
    talks += [["prompt", *(f"deep {j}." for j in range(10)), f"end {k}"] for k in range(50)]
    talks += [["prompt", "long.", "longer.", f"last {k}"] for k in range(2 * LEAVES)]
    rows = [(k, j, "user", text) for k, talk in enumerate(talks) for j, text in enumerate(talk)]
    trees, leaves = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    trees = trees.collect()
    assert sorted(leaf["leaf"] for t in trees for leaf in t["leaves"]) == sorted(r["leaf"] for r in leaves.collect())
    assert max(len(t["leaves"]) for t in trees) < 2 * LEAVES
    times = lambda text: sum(t["text"].count(f"\n{text}</turn>") for t in trees)
    assert [times(f"deep {j}.") for j in range(10)] == [1] * 10
    assert times("prompt") == times("long.") == times("longer.") == 1
    trunks = {bytes(t["start"]): t for t in trees if t["start"] is not None}
    assert len(trunks) == 3 and len(trees) <= 9
    for tree in trees:
        above = sum(len(trunks[bytes(start)]["text"]) for start in tree["trunk"])
        assert all(node["position"] == above for node in tree["nodes"] if node["parent"] == -1)


def test_digests_of_conversations_that_share_a_trunk(spark):
    # Made-up conversations: an assistant's turn in the trunk, one that ends there, and one that shares nothing.
    talks = {k: [("user", "a<b"), ("assistant", "yes\\"), ("user", f"{k}"), ("assistant", f"<{k}>")] for k in range(LEAVES + 20)}
    talks |= {-1: talks[0][:2], -2: talks[0][:1], -3: [("assistant", None)]}
    rows = [(k, j, *turn) for k, talk in talks.items() for j, turn in enumerate(talk)]
    found = {r["conv_id"]: tuple(r)[1:] for r in conversation_report(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found.keys() == talks.keys()
    for k, talk in talks.items():
        said = "".join(f"{role}\n{text or ''}\n" for role, text in talk)
        loss = "".join(text or "" for role, text in talk if role == "assistant")
        formatted = "".join(f"<turn>{role}\n{escape(text or '')}</turn>\n" for role, text in talk)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert found[k] == (len(talk), digest(said), len(loss), digest(loss), len(formatted))


@pytest.mark.parametrize("text", ["", "\\", "<turn>", "\\l<\\\\l", "a\nb"])
def test_escape_is_reversible(text):
    assert unescape(escape(text)) == text and "<" not in escape(text)


def test_vectors_equally_far_from_the_pivot_are_sliced(spark, monkeypatch):
    # The pivot stands at right angles to all others, which lie on a circle, each next to others.
    monkeypatch.setattr(cover_tree, "SLICE", 40)
    angle = np.arange(400) * 2 * np.pi / 400
    rows = [(0, [1.0, 0.0, 0.0], 1)] + [(k + 1, [0.0, float(np.cos(a)), float(np.sin(a))], 1) for k, a in enumerate(angle)]
    held = []
    sliced = cover_tree._sliced
    monkeypatch.setattr(cover_tree, "_sliced", lambda placed: held.append(sliced(placed)) or held[0])
    found = {r["vec_id"]: tuple(r)[1:] for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    near = 2 * int(np.arccos(0.98) / (2 * np.pi / 400))
    assert found == {0: (0, 0), **{k: (near, 1) for k in range(1, 401)}}
    assert held[0].groupBy("slice").count().agg({"count": "max"}).first()[0] <= 80


def test_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = []
    for k in range(1500):  # one label holds most of the vectors, in groups of very different width
        centre = centres[k % 6] if k % 3 else draw.normal(size=8)
        rows.append((k, (centre + draw.normal(size=8) * [0.001, 0.08][k % 2]).tolist(), 1 if k % 10 else 2))
    rows += [(2000 + k, rows[1][1], 1) for k in range(3)]
    rows += [(3000, None, 1), (3001, [0.0] * 8, 1), (3002, [float("nan")] * 8, 1), (3003, rows[1][1], None), (3004, [None, *rows[1][1][1:]], 1)]
    found = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [r for r in rows if r[0] < 3000]
    ids, label = np.array([r[0] for r in usable]), np.array([r[2] for r in usable])
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = ids.copy()
    for _ in range(60):
        group = np.minimum(group, np.where(linked, group, 2**60).min(axis=1))
    assert len(found) == len(rows)
    for k, i in enumerate(ids.tolist()):
        assert (found[i]["n_links"], found[i]["component_id"]) == (linked[k].sum(), group[k])
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(3000, 3005))


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 300)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(61)}, **{k: 100 for k in range(100, 300)}}
