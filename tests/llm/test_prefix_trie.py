import hashlib
import random
from collections import defaultdict

import pytest

from shelfspace.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(turns, conversations=()):
    """Every prefix of every conversation in a dictionary."""
    own = defaultdict(list, {c: [] for c in conversations})
    for c, turn, role, text, _ in turns:
        if c is not None:
            own[c].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in own.items()}
    members = defaultdict(list)
    for c, path in sorted(own.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    below = {}
    for path in sorted(members, key=len, reverse=True):
        saved = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        under = [below[c] for c in children[path]]
        below[path] = (sum(u[0] for u in under) or 1, saved + sum(u[1] for u in under))
    return sorted((m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), *below[p],
                   hashlib.sha256(",".join(str(c) for c in m if own[c] == p).encode()).hexdigest()) for p, m in members.items())


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("range_turns", [3, 40, 10**6])
def test_equals_a_dictionary_of_all_prefixes(spark, monkeypatch, range_turns):
    # Made-up turns: many conversations share their start or are copies, and some go on where others end.
    rng = random.Random(range_turns)
    turns = [(c, t, rng.choice(["user", "assistant"]), "é" * rng.randrange(3), "x") for c in range(60) for t in range(rng.randrange(6))]
    turns += [(c, t, "user", f"hello {min(t, c % 4)}", "x") for c in range(100, 140) for t in range(c % 7)]
    turns += [(c, t, None, None, None) for c in (200, -5) for t in (None, 3)] + [(None, 1, "user", "lost", "x")]
    monkeypatch.setattr(trie, "RANGE_TURNS", range_turns)
    empty = [(c,) for c in (7, 300, 301, None)]
    got = trie.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame(empty, "conv_id long"))
    assert rows(got) == plain_trie(turns, [7, 300, 301])


def test_no_rows_no_turns_and_one_long_conversation(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert rows(trie.prefix_trie(nothing)) == []
    assert rows(trie.prefix_trie(nothing, spark.range(3).toDF("conv_id"))) == plain_trie([], range(3))
    turns = [(c, t, "user", "again", None) for c in (1, 2) for t in range(3000)]
    assert rows(trie.prefix_trie(spark.createDataFrame(turns, TURNS))) == plain_trie(turns)
