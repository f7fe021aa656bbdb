"""The tree of shared openings against a plain one, over chat turns made up for the test."""

import collections
import hashlib
import random

import pytest

from panelkit.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, size string, node string"


def plain_tree(sequences):
    """{opening: (smallest member, depth, parent's, members, children, leaves, saved, digest)} of {conv_id: turns}."""
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for conv_id, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    leaves, saved, out = {}, {}, []
    for opening in sorted(members, key=len, reverse=True):
        who, below = members[opening], children[opening]
        leaves[opening] = sum(leaves[c] for c in below) or 1
        saved[opening] = sum(saved[c] for c in below) + ((len(who) - 1) * len(opening[-1][1].encode()) if opening else 0)
        ends = ",".join(str(c) for c in sorted(who) if len(sequences[c]) == len(opening))
        out.append((min(who), len(opening), min(members[opening[:-1]]) if opening else None, len(who), len(below),
                    leaves[opening], saved[opening], hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return sorted(out)


def found_tree(steps, conversations=None):
    nodes, ends = prefix_tree.prefix_tree(steps, conversations)
    nodes = nodes.join(prefix_tree.member_digests(ends), ["conv_id", "depth"], "left")
    return sorted(tuple(r) for r in nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "sha256").collect())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["é", "yes", "", None, "tell me more", "中文"]))
    common = [turn() for _ in range(5)]
    out = []
    for c in range(90):
        turns = common if c % 3 == 0 else common[: rng.randrange(5)] + [turn() for _ in range(rng.randrange(1, 5))]
        out += [(c, t if t else None, r, x) for t, (r, x) in enumerate(turns)]
    out += [(200, t, "user", "on and on") for t in range(75)]  # far longer than the others
    out += [(201, t, "user", "on and on") for t in range(40)]
    out += [(202, 4, "user", x) for x in ("b", "a", "a")]  # the same place three times
    out += [(None, 1, "user", "lost")]
    return [(*r, "clash", "clash") for r in out]


def sequences(rows):
    out = collections.defaultdict(list)
    for c, t, role, text, *_ in rows:
        if c is not None:
            out[c].append((t is not None, t or 0, role or "", text or ""))
    return {c: [x[2:] for x in sorted(v)] for c, v in out.items()}


def test_tree_equals_plain_one(spark, rows):
    steps = prefix_tree.in_order(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found_tree(steps) == plain_tree(sequences(rows))


def test_long_conversation_over_several_partitions(spark):
    rows = [(7, t, "user", str(t % 3), None, None) for t in range(3000)]
    numbered = prefix_tree.in_order(spark.createDataFrame(rows, SCHEMA).repartition(6)).orderBy("depth").collect()
    assert [r.depth for r in numbered] == list(range(1, 3001))


def test_conversations_without_turns_end_at_the_root(spark, rows):
    steps = prefix_tree.in_order(spark.createDataFrame(rows[:30], SCHEMA))
    everyone = spark.createDataFrame([(c,) for c in [*sequences(rows[:30]), -5, 400, 400, None]], "conv_id long")
    assert found_tree(steps, everyone) == plain_tree(sequences(rows[:30]) | {-5: [], 400: []})


def test_empty_table(spark):
    assert found_tree(prefix_tree.in_order(spark.createDataFrame([], SCHEMA))) == []


def test_digest_of_many_members(spark):
    ids = [*range(0, 40_000, 3), 9, 9]
    ends = spark.createDataFrame([(0, 2, i) for i in ids] + [(5, 1, 5)], "conv_id long, depth long, member long")
    expected = hashlib.sha256(",".join(map(str, sorted(set(ids)))).encode()).hexdigest()
    assert {r.conv_id: r.sha256 for r in prefix_tree.member_digests(ends).collect()} == {0: expected, 5: hashlib.sha256(b"5").hexdigest()}
