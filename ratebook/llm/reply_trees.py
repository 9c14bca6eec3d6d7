"""Format reply trees as chat texts.

Messages answer other messages, so a thread is a tree, and every way from its first message
to one without replies could be a conversation. The best branches of each thread are chosen
by the scores of their messages and written with a chat template.

Ancestors are found by joining the table of replies with itself: after k joins each message
knows its ancestor 2 ** k steps up, so a thread of a thousand turns takes ten joins. These
tables hold ids only; texts are read once, for the chosen branches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.storage import stored

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

ANSWERING = "assistant"


def escaped(text: Column) -> Column:
    """Put a backslash into each ``<|``, with which all control strings start, and one more where some stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def turn_replies(messages: DataFrame) -> DataFrame:
    """Replies of messages without a parent: each turn answers the turn before it."""
    turns = messages.select("thread", "message").distinct()
    return turns.withColumn("parent", F.lag("message").over(Window.partitionBy("thread").orderBy("message")))


def best_branches(replies: DataFrame, best: int = 1) -> DataFrame:
    """The messages of the ``best`` highest-scored branches of each thread.

    ``replies`` has thread, message and parent, and may have score. Returns thread, branch (the
    message that ends it), rank from 1, message and back, the steps from the branch's end.
    Scores of a branch's messages are added; a null counts 0. Ties go to the smaller message.

    A message without a known parent begins a tree. Of rows that repeat a message the smallest
    parent and the highest score count. Messages that answer each other in a circle have no
    beginning, so they and their replies are in no branch.
    """
    score = F.coalesce(F.max("score"), F.lit(0)) if "score" in replies.columns else F.lit(0)
    nodes = stored(replies.groupBy("thread", "message").agg(F.min("parent").alias("parent"), score.cast("double").alias("total")), "replies")
    known = nodes.select(F.col("thread").alias("t"), F.col("message").alias("m"))
    parents = nodes.join(known, F.col("thread").eqNullSafe(F.col("t")) & (F.col("parent") == F.col("m")), "left")
    steps = stored(parents.select("thread", "message", F.col("m").alias("up"), "total"), "steps")
    answered = steps.where("up is not null").select(F.col("thread").alias("t"), F.col("up").alias("m")).distinct()
    ends = F.col("thread").eqNullSafe(F.col("t")) & F.col("message").eqNullSafe(F.col("m"))
    largest = nodes.groupBy("thread").count().agg(F.max("count")).first()[0] or 0

    jumps, whole = [], steps.where("up is null").select("thread", "message", "total")
    while 1 << len(jumps) <= largest and not (rising := steps.where("up is not null")).isEmpty():
        jumps.append(rising.select(F.col("thread").alias("t"), F.col("message").alias("m"), "up"))
        every = rising.unionByName(whole.withColumn("up", F.lit(None)))
        higher = every.select(F.col("thread").alias("t"), F.col("message").alias("m"), F.col("up").alias("higher"), F.col("total").alias("rest"))
        joined = rising.join(higher, F.col("thread").eqNullSafe(F.col("t")) & (F.col("up") == F.col("m")))
        steps = stored(joined.select("thread", "message", F.col("higher").alias("up"), (F.col("total") + F.col("rest")).alias("total")), "steps")
        whole = whole.unionByName(steps.where("up is null").select("thread", "message", "total"))

    order = Window.partitionBy("thread").orderBy(F.desc("total"), F.asc_nulls_first("message"))
    leaves = whole.join(answered, ends, "left_anti").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    members = leaves.select("thread", F.col("message").alias("branch"), "rank", "message", F.lit(0).alias("back"))
    for k in reversed(range(len(jumps))):
        own = F.struct("message", "back")
        above = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("message"), (F.col("back") + (1 << k)).alias("back")))
        found = members.join(jumps[k], ends, "left").select("thread", "branch", "rank", F.explode(F.array_compact(F.array(own, above))).alias("step"))
        members = found.select("thread", "branch", "rank", "step.message", "step.back")
    return members


def chat_texts(messages: DataFrame, branches: DataFrame) -> DataFrame:
    """Write each branch with the chat template.

    ``messages`` has thread, message, role and text; ``branches`` comes from best_branches.
    Returns thread, branch, rank and pieces: the text, cut where the loss mask changes, as
    (text, loss). Only the words of assistants are under the mask. Control strings inside
    roles and texts are escaped; read_turns gets the originals back.

    Null roles and texts count as empty. Rows that repeat a message all appear, one after
    another, ordered by role and text.
    """
    own = messages.select("thread", "message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    places = branches.select(F.col("thread").alias("t"), F.col("message").alias("m"), "branch", "rank", (-F.col("back")).alias("place"))
    joined = own.join(places, F.col("thread").eqNullSafe(F.col("t")) & F.col("message").eqNullSafe(F.col("m")))
    turns = joined.groupBy("thread", "branch", "rank").agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    return turns.select("thread", "branch", "rank", F.flatten(F.transform("turns", _pieces)).alias("pieces"))


def _pieces(turn: Column) -> Column:
    piece = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
    head = F.concat(F.lit(START), escaped(turn["role"]), F.lit(MIDDLE))
    body, end = escaped(turn["text"]), F.lit(END)
    answer = F.array(piece(head, False), piece(body, True), piece(end, False))
    return F.when(turn["role"] == ANSWERING, answer).otherwise(F.array(piece(F.concat(head, body, end), False)))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of role and text."""
    quoted = lambda control: control.replace("|", r"\|")
    parts = F.filter(F.split(formatted, quoted(START)), lambda part: part != "")
    halves = F.transform(parts, lambda part: F.split(part, quoted(MIDDLE)))
    return F.transform(halves, lambda h: F.struct(unescaped(h[0]).alias("role"), unescaped(F.substring_index(h[1], END, 1)).alias("text")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Write whole conversations (conv_id, turn, role, text), whose turns each answer the one before.

    Returns conv_id and pieces as chat_texts does. Rows without a turn come first.
    """
    first = F.lit(-(1 << 63))
    messages = conversations.select(F.col("conv_id").alias("thread"), F.coalesce(F.col("turn").cast("long"), first).alias("message"), "role", "text")
    return chat_texts(messages, best_branches(turn_replies(messages))).select(F.col("thread").alias("conv_id"), "pieces")
