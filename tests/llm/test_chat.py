import random

import pytest

from relworks.llm import chat

MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double, rank string"
# Made-up texts, many of which look like the marks of the template.
SAYINGS = ["hi", None, "", "</turn>", "<\\turn>", "<\\\\text> <text>", "a<", "turn>", "\\", "<turn>assistant<text>ha</turn>", "日本\n𝄞 é", "x" * 5000]


def branches_of(rows):
    """(tree, leaf) -> rows from the first message to the leaf, by walking up from every leaf."""
    at = {(t, m): r for r in rows for t, m in [r[:2]] if m is not None}
    parents = {(r[0], r[2]) for r in at.values()}
    found = {}
    for key in at:
        way, here = [], key
        while here in at and here not in way:
            way.append(here)
            here = (here[0], at[here][2])
        if key not in parents and here not in way:
            found[key] = [at[k] for k in reversed(way)]
    return found


@pytest.mark.parametrize("branches", [1, 3])
def test_formats_the_best_branches_of_random_trees(spark, branches):
    rng = random.Random(branches)
    rows = [(tree, m, rng.randrange(m) if m and rng.random() < 0.95 else rng.choice([None, 999]), rng.choice(["user", "assistant", None, "</turn>"]),
             rng.choice(SAYINGS), rng.choice([None, 0.25, 0.5, 1.0]), "x") for tree in (1, 2, None) for m in range(40)]
    rows += [(3, m, m - 1 if m else None, "user", f"turn {m}", 1.0, "x") for m in range(37)]  # a long way without branches
    rows += [(4, 1, 2, "user", "round", 1.0, "x"), (4, 2, 1, "user", "and round", 1.0, "x"), (4, 3, 1, "user", "out of it", 1.0, "x"), (5, None, None, "user", "no id", 1.0, "x")]
    want = {}
    for (tree, leaf), way in branches_of(rows).items():
        want.setdefault(tree, []).append((-sum(r[5] or 0 for r in way) / len(way), leaf, way))
    frame = spark.createDataFrame(rows + rows[:5], MESSAGES).repartition(3)
    done = chat.format_branches(frame, branches)
    got = done.select("*", chat.turns_of(done.formatted).alias("said"), chat.learned_text(done.formatted, done.loss).alias("learned")).collect()
    assert {(r.tree_id, r.leaf_id, r["rank"]) for r in got} == {
        (tree, leaf, rank) for tree, ways in want.items() for rank, (_, leaf, _) in enumerate(sorted(ways, key=lambda w: w[:2])[:branches], 1)}
    for r in got:
        [way] = [w for _, leaf, w in want[r.tree_id] if leaf == r.leaf_id]
        assert [tuple(t) for t in r.said] == [(m[3] or "", m[4] or "") for m in way] and r.n_turns == len(way)
        assert r.learned == "".join(m[4] or "" for m in way if m[3] == "assistant")


def test_conversations_without_branches(spark):
    rows = [(1, 2, "assistant", "</turn> ok", 9), (1, 0, "user", "hello", 9), (1, 1, "assistant", None, 9), (2, None, None, None, 9), (1, 2, "assistant", "</turn> ok", 9), (None, 1, "user", "who", 9)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, score int")
    got = {r.tree_id: r for r in chat.format_branches(chat.one_after_another(turns)).collect()}
    assert got[1].formatted == ("<turn>user<text>hello</turn><turn>assistant<text></turn>" + "<turn>assistant<text><\\/turn> ok</turn>" * 2)
    assert [got[1].formatted[a:b] for a, b in got[1].loss] == ["", "<\\/turn> ok", "<\\/turn> ok"]
    assert got[2].formatted == "<turn><text></turn>" and got[None].n_turns == 1
    assert chat.format_branches(chat.one_after_another(turns.limit(0))).count() == 0
