"""Format conversations as prefix trees, so that shared first turns are emitted once.

Conversations that begin alike form a tree whose nodes are turns. A tree is written depth
first as one text. Each node carries the position its first character has in its own
conversation, and the intervals of the text that it may attend to: its ancestors and itself.
Training on such a text equals training on every conversation alone. Places count
characters, so any tokenizer that reports offsets can carry them over to its tokens.

A tree of too many conversations is cut where they part: those that go on alike stay together.
The turns above the cut are its trunk. Each of them is written once, as a text of its own, which
all trees above it refer to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh3_128_hexdigest

from wreckon.llm.store import stored

OPEN, CLOSE = "<turn>", "</turn>\n"
TURN = re.compile(r"<turn>([^\n<]*)\n([^<]*)</turn>\n")
LEARNT_ROLE = "assistant"
# Distinct conversations that begin alike and are never parted. More of them make several
# trees, each of less than twice as many.
LEAVES = 500
TREES_AT_ONCE = 20  # trees filled by one task, about


def escape(text: str) -> str:
    """Text without ``<``, so that it can't hold a control string; see :func:`unescape`."""
    return text.replace("\\", "\\\\").replace("<", "\\l")


def escape_role(role: str) -> str:
    return escape(role).replace("\n", "\\n")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"l": "<", "n": "\n"}.get(m[1], m[1]), text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _marked(role: str, text: str) -> tuple[str, str, str]:
    """A formatted turn in three parts: up to its text, the text, and the end."""
    return f"{OPEN}{escape_role(role)}\n", escape(text), CLOSE


CONVERSATION = (
    "conv_id long, leaf string, root string, starts array<binary>, ends array<long>,"
    " turns array<struct<role: string, text: string>>"
)
TREE = (
    "start binary, trunk array<binary>, text string, nodes array<struct<start: int, end: int, parent: int, position: int,"
    " learnt: array<struct<start: int, end: int>>, attends: array<struct<start: int, end: int>>>>,"
    " leaves array<struct<leaf: string, node: int>>"
)


def _conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation, with names of its first turn, of all of its turns and of each start of it.

    ``ends`` has the length of each start once it is formatted.
    """

    def named(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv_id, found in zip(frame["conv_id"], frame["turns"]):
                pairs = [(t["role"], t["text"]) for t in found]
                name = [xxh3_128_hexdigest(repr(p).encode()) for p in (pairs, pairs[0])]
                starts = list(accumulate(pairs, lambda above, p: xxh3_128_digest(above + repr(p).encode()), initial=b""))[1:]
                ends = list(accumulate(sum(map(len, _marked(*p))) for p in pairs))
                rows.append((conv_id, *name, starts, ends, [{"role": r, "text": t} for r, t in pairs]))
            out = pd.DataFrame(rows, columns=["conv_id", "leaf", "root", "starts", "ends", "turns"])
            yield out.astype({"conv_id": "Int64"})

    turn = F.struct(
        F.col("turn").isNull().alias("unplaced"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return stored(rows.mapInPandas(named, CONVERSATION), "conversations")


def _written(before: int, paths: list[tuple[list[tuple[str, str]], str]]) -> tuple[str, list[dict], list[dict]]:
    """Text, nodes and leaves of sorted conversations, depth first, after ``before`` characters of trunk."""
    parts, nodes, leaves, length = [], [], [], 0
    above: list[tuple[tuple[str, str], int]] = []  # turns and nodes on the way to the last leaf
    for path, leaf in paths:
        shared = 0
        while shared < min(len(above), len(path)) and above[shared][0] == path[shared]:
            shared += 1
        del above[shared:]
        for role, text in path[shared:]:
            parent = nodes[above[-1][1]] if above else None
            head, body, close = _marked(role, text)
            start, end = length, length + len(head) + len(body) + len(close)
            attends = [dict(part) for part in parent["attends"]] if parent else []
            if attends and attends[-1]["end"] == start:
                attends[-1]["end"] = end
            else:
                attends.append({"start": start, "end": end})
            learnt = [{"start": start + len(head), "end": end - len(close)}] if role == LEARNT_ROLE else []
            position = parent["position"] + parent["end"] - parent["start"] if parent else before
            nodes.append({
                "start": start, "end": end, "parent": above[-1][1] if above else -1, "position": position,
                "learnt": learnt, "attends": attends,
            })
            parts += [head, body, close]
            length = end
            above.append(((role, text), len(nodes) - 1))
        leaves.append({"leaf": leaf, "node": above[-1][1] if above else -1})
    return "".join(parts), nodes, leaves


TREE_COLUMNS = ["start", "trunk", "text", "nodes", "leaves"]


def _tree(rows: pd.DataFrame) -> pd.DataFrame:
    """One tree, without the turns of its trunk; conversations are sorted, so that each node's are together."""
    cut, starts, ends = int(rows["above"].iloc[0]), rows["starts"].iloc[0], rows["ends"].iloc[0]
    paths = sorted(([(t["role"], t["text"]) for t in turns[cut:]], leaf) for turns, leaf in zip(rows["turns"], rows["leaf"]))
    row = (None, list(starts[:cut]), *_written(int(ends[cut - 1]) if cut else 0, paths))
    return pd.DataFrame([row], columns=TREE_COLUMNS)


def _trunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One text per turn that trees share."""
    for frame in frames:
        rows = []
        for start, trunk, before, role, text in frame.itertuples(index=False):
            written, nodes, _ = _written(int(before), [([(role, text)], "")])
            rows.append((start, list(trunk), written, nodes, []))
        yield pd.DataFrame(rows, columns=TREE_COLUMNS)


def _parted(every: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where trees of more than LEAVES conversations are cut, and the starts above the cuts.

    A conversation is cut below its longest start that more than LEAVES distinct ones share.
    Those that also share the next turn form a branch. Branches below one cut are put
    together, whole, until a tree is full; a conversation that ends at the cut is one too.

    The first table has ``leaf``, ``part`` and ``above``, the number of turns above the cut.
    The second has each shared ``start``, the ``depth`` of its last turn, and one ``leaf`` of it.
    """
    ways = every.groupBy("leaf").agg(F.first("starts").alias("starts"))
    step = F.transform("starts", lambda start, k: F.struct(
        k.alias("depth"), start.alias("start"), F.coalesce(F.get("starts", k + 1), start).alias("branch")))
    steps = stored(ways.select("leaf", F.inline(step)), "starts")
    large = steps.groupBy("start").agg(F.count("*").alias("n"), F.min("depth").alias("depth"), F.min("leaf").alias("leaf"))
    large = stored(large.where(F.col("n") > LEAVES).drop("n"), "large-starts")
    cuts = steps.join(large.select("start"), "start").groupBy("leaf").agg(F.max(F.struct("depth", "start", "branch")).alias("cut"))
    cuts = stored(cuts.select("leaf", (F.col("cut.depth") + 1).alias("above"), "cut.start", "cut.branch"), "cuts")

    branches = cuts.groupBy("start", "branch").agg(F.count("*").alias("n"))
    below = branches.groupBy("start").agg(F.sum("n").alias("below"))
    share = F.pmod(F.xxhash64("branch"), F.ceil(F.col("below") / (LEAVES * TREES_AT_ONCE)))
    branches = branches.join(below, "start").withColumn("share", share)
    before = F.sum("n").over(Window.partitionBy("start", "share").orderBy("branch")) - F.col("n")
    part = F.concat_ws(" ", F.hex("start"), "share", F.floor(before / LEAVES))
    parts = cuts.join(branches.select("start", "branch", part.alias("part")), ["start", "branch"]).select("leaf", "part", "above")
    return stored(parts, "parts"), large


def format_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trees of all conversations, and the leaf that each conversation ends at.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Rows are ordered by turn, those without one last, and ties by role and text. Null roles
    and texts are empty ones, and rows without a ``conv_id`` form one conversation. Equal
    conversations share a leaf, and an empty table has no trees.

    The first table has one row per tree: ``text``, ``nodes`` (place, parent, position id,
    place of what is learnt, attention intervals) and ``leaves``. ``trunk`` names the shared
    turns that come before it, the first turn first; each is the row with this ``start``, of
    one node and no leaves. Every node also attends to the whole trunk, and positions count
    it. A leaf whose conversation ends with the trunk has node -1. Trees that were not cut
    have an empty trunk. The second table has ``conv_id`` and ``leaf``.
    """
    every = _conversations(turns)
    distinct = every.groupBy("leaf").agg(*[F.first(c).alias(c) for c in ("root", "starts", "ends", "turns")])
    parts, shared = _parted(every)
    parted = distinct.join(parts, "leaf", "left").fillna({"part": "", "above": 0})
    trees = parted.repartition("root", "part").groupBy("root", "part").applyInPandas(_tree, TREE)
    turn, before = F.get("turns", F.col("depth")), F.coalesce(F.get("ends", F.col("depth") - 1), F.lit(0))
    trunks = shared.join(distinct, "leaf").select(
        "start", F.slice("starts", F.lit(1), F.col("depth")).alias("trunk"), before.alias("before"), turn["role"].alias("role"), turn["text"].alias("text"))
    return stored(trees.union(trunks.mapInPandas(_trunks, TREE)), "chat-trees"), every.select("conv_id", "leaf")


READ = "leaf string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _read_back(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each leaf's conversation, read from its trunk and the intervals that its node attends to."""
    for frame in frames:
        rows = []
        for text, nodes, leaves, trunk in frame.itertuples(index=False):
            trunk = [] if trunk is None else trunk
            first = "".join(turn["text"] for turn in trunk)
            first_learnt = "".join(unescape(turn["text"][p["start"] : p["end"]]) for turn in trunk for p in turn["learnt"])
            for leaf in leaves:
                learnt, at = [], leaf["node"]
                attends = nodes[at]["attends"] if at >= 0 else []
                formatted = first + "".join(text[part["start"] : part["end"]] for part in attends)
                while at >= 0:
                    learnt += [unescape(text[part["start"] : part["end"]]) for part in nodes[at]["learnt"]]
                    at = nodes[at]["parent"]
                loss = first_learnt + "".join(reversed(learnt))
                turns = read_turns(formatted)
                digest = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest()
                rows.append((leaf["leaf"], len(turns), digest, len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(formatted)))
        yield pd.DataFrame(rows, columns=[part.split()[0] for part in READ.split(", ")])


def conversation_report(turns: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its tree."""
    trees, conversations = format_conversations(turns)
    tree = F.get("leaves", F.lit(0))["leaf"].alias("tree")
    written = trees.where("start is not null").select("start", "text", F.get("nodes", F.lit(0))["learnt"].alias("learnt"))
    trunks = trees.select(tree, F.posexplode("trunk").alias("at", "start")).where("tree is not null").join(written, "start")
    trunks = trunks.groupBy("tree").agg(F.array_sort(F.collect_list(F.struct("at", "text", "learnt"))).alias("above"))
    whole = trees.where("start is null").select("text", "nodes", "leaves", tree).join(trunks, "tree", "left").drop("tree")
    read = stored(whole.mapInPandas(_read_back, READ), "read-back")
    return conversations.join(read, "leaf").drop("leaf")
