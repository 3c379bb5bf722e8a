"""Chat formatting of reply trees.

Messages reply to messages, so a discussion is a tree and each way from its first message to a
message without replies is a conversation. Iterated self-joins double the length of every
message's way up, which gives the score of each branch in a few rounds; the ways of the best
branches are then taken apart again by the same steps, in reverse. Only ids and scores go through
these joins. There is no Python code on the executors.

A turn is written as ``<turn>role<text>text</turn>``. Where a role or text itself holds one of these
marks, a backslash after the ``<`` keeps it apart, which ``plain`` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relworks.llm.common import written

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
LEARNED_ROLE = "assistant"


def marked(text: Column) -> Column:
    """``text`` with a backslash in all that looks like a mark; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*(?:/?turn|text)>)", r"<\\$1")


def plain(text: Column) -> Column:
    """The text that ``marked`` was given."""
    return F.regexp_replace(text, r"<\\(\\*(?:/?turn|text)>)", "<$1")


def one_after_another(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Messages (see ``best_branches``) of conversations without branches, in which every turn replies
    to the one before it. Turns are ordered by ``turn``, then role and text; nulls come first.
    Repeated rows are turns like any other, and rows with a null ``id_col`` one conversation."""
    place = F.row_number().over(Window.partitionBy(id_col).orderBy("turn", "role", "text")).cast("bigint")
    return (turns.select(F.col(id_col).alias("tree_id"), place.alias("message_id"), "role", "text")
                 .withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn("score", F.lit(0.0)))


def _ways_up(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Each message that a way leads to, with the way's total score and number of messages; and for
    k = 0, 1, ... the message 2**k steps above each that has one."""
    node, parent = F.struct("tree_id", F.col("message_id").alias("id")), F.struct("tree_id", F.col("parent_id").alias("id"))
    rows = messages.where("message_id IS NOT NULL").select(
        node.alias("node"), F.when(F.col("parent_id").isNotNull(), parent).alias("up"), F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    # Of rows that repeat an id one counts, so that ways stay ways.
    rows = written(rows.groupBy("node").agg(F.min(F.struct("up", "total")).alias("first")).select("node", "first.*"), "chat")
    known = rows.select(F.col("node").alias("known"))
    state = written(rows.join(known, F.col("up") == F.col("known"), "left").select("node", F.col("known").alias("up"), "total", F.lit(1).cast("bigint").alias("n")), "chat")
    # Ways that have reached their end are left alone, and so are messages that no other way still points to.
    ended, targets, steps, open_before = state.where("up IS NULL").drop("up"), state, [], None
    while True:
        still_open = state.where("up IS NOT NULL")
        count = still_open.count()
        if count == 0 or count == open_before:  # what never ends runs in a circle
            return ended, steps
        steps.append(still_open.select(F.col("node").alias("from"), "up"))
        above = targets.select(F.col("node").alias("from"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("n").alias("m"))
        state = written(still_open.join(above, F.col("up") == F.col("from")).select(
            "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("n") + F.col("m")).alias("n")), "chat")
        ended = ended.unionByName(state.where("up IS NULL").drop("up"))
        wanted = state.select(F.col("up").alias("wanted")).where("wanted IS NOT NULL").distinct()
        targets = written(targets.where("up IS NULL").unionByName(state).join(wanted, F.col("node") == F.col("wanted"), "left_semi"), "chat")
        open_before = count


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best ways from a first message to one without replies in each tree: tree_id,
    leaf_id, rank (from 1), score, place (from 1) and message_id, one row for each message on them.

    ``messages`` has tree_id, message_id, parent_id, score, role and text. A branch's score is the
    mean of its messages' (null counts as 0); ties go to the smaller leaf_id. A message whose
    parent is null or unknown is a first one. Rows without message_id, and messages that reply to
    each other in a circle, are on no way. Of rows that repeat
    an id the smallest parent with its score and the smallest role with its text count.
    """
    ways, steps = _ways_up(messages)
    replied = steps[0].select(F.col("up").alias("node")).distinct() if steps else ways.select("node").limit(0)
    leaves = ways.join(replied, "node", "left_anti").withColumn("score", F.col("total") / F.col("n"))
    order = Window.partitionBy("node.tree_id").orderBy(F.desc("score"), "node.id")
    best = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
    members = best.select(F.col("node").alias("leaf"), "rank", "score", "node", F.col("n").alias("place"))
    members = written(members, "chat")
    for k in reversed(range(len(steps))):
        higher = members.where(F.col("place") > 1 << k).join(steps[k], F.col("node") == F.col("from")).select("leaf", "rank", "score", F.col("up").alias("node"), (F.col("place") - (1 << k)).alias("place"))
        members = members.unionByName(written(higher, "chat"))
    return members.select("leaf.tree_id", F.col("leaf.id").alias("leaf_id"), "rank", "score", "place", F.col("node.id").alias("message_id"))


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best branches (see ``best_branches``) as text to learn from: tree_id, leaf_id, rank, score,
    n_turns, formatted, and loss, the start and end in ``formatted`` of each text of the assistant.

    Null roles and texts are empty. Other columns are ignored; an empty table gives no rows. One
    conversation must fit a row.
    """
    key = F.struct("tree_id", "message_id")
    texts = messages.where("message_id IS NOT NULL").select(key.alias("key"), marked(F.col("role")).alias("role"), marked(F.col("text")).alias("text"))
    members = best_branches(messages, branches).withColumn("own", key).drop("message_id")
    # All that follows works on whole branches, so one shuffle serves it.
    said = texts.join(members, F.col("key") == F.col("own")).drop("key", "own").repartition("tree_id", "leaf_id")
    copy = F.row_number().over(Window.partitionBy("tree_id", "leaf_id", "place").orderBy("role", "text"))
    said = said.withColumn("copy", copy).where("copy = 1")
    start = F.concat(F.lit(TURN), "role", F.lit(TEXT))
    before = Window.partitionBy("tree_id", "leaf_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.length("role") + F.length("text") + len(TURN + TEXT + END)).over(before), F.lit(0)) + F.length(start)
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct(at.alias("start"), (at + F.length("text")).alias("end")))
    turn = F.struct("place", F.concat(start, "text", F.lit(END)).alias("turn"), span.alias("span"))
    branch = said.select("tree_id", "leaf_id", "rank", "score", turn.alias("turn")).groupBy("tree_id", "leaf_id").agg(
        F.first("rank").alias("rank"), F.first("score").alias("score"), F.sort_array(F.collect_list("turn")).alias("turns"))
    return branch.select("tree_id", "leaf_id", "rank", "score", F.size("turns").cast("bigint").alias("n_turns"),
                         F.array_join("turns.turn", "").alias("formatted"), F.array_compact("turns.span").alias("loss"))


def turns_of(formatted: Column) -> Column:
    """The roles and texts that a formatted conversation was made of."""
    parts = F.filter(F.split(formatted, END), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        plain(F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        plain(F.substr(p, F.locate(TEXT, p) + len(TEXT))).alias("text")))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All that is to be learned, as it was said."""
    return F.array_join(F.transform(loss, lambda s: plain(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
