"""Chat formatting of reply trees.

Messages form trees: each replies to one message of its conversation, or opens
it.  A self-join with the ancestors 1, 2, 4, ... messages up doubles the known
part of every root-to-leaf path each round, so a path of n messages takes log n
joins.  The branches of a conversation are ranked by their messages' scores,
and each chosen one is formatted as one training conversation.

The template marks each turn as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``.  Wherever a text holds ``<|``, a backslash goes between the two
signs (and one more where backslashes stand there already), so texts can hold
any string and still be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"


def escaped(text: str) -> str:
    """``text`` without any control string; ``unescaped`` reverses it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and its loss mask.

    ``turns`` are (role, text); nulls count as empty.  The mask lists the code
    points that carry loss, as (start, end) of each non-empty assistant text.
    """
    parts, mask, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escaped(role or '').replace(chr(10), BREAK)}\n"
        body = escaped(text or "")
        if role == "assistant" and body:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``format_turns`` wrote."""
    turns = []
    for part in formatted.split(START)[1:]:
        head, _, body = part.partition("\n")
        turns.append((unescaped(head.replace(BREAK, "\n")), unescaped(body[: -len(END) - 1])))
    return turns


def linear_replies(turns: DataFrame) -> DataFrame:
    """Messages of conversations stored as numbered turns.

    Each turn replies to the one before it; turns with equal or no number follow
    each other by role and text, those without a number last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id")).select(
        "conv_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.length(F.coalesce("text", F.lit(""))).cast("double").alias("score"),
    )


def ranked_branches(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All root-to-leaf paths, and the rank of each conversation's branches.

    Returns (conv_id, leaf, message_id, up), ``up`` counting from the leaf, and
    (conv_id, leaf, rank): 1 for the highest sum of scores, ties to the smaller
    leaf.  A parent that is not in the conversation opens it, too.
    """
    key = ["conv_id", "message_id"]
    nodes = messages.select(*key, "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")).dropDuplicates(key)
    there = nodes.select("conv_id", F.col("message_id").alias("parent_id"))
    above = stored(nodes.join(there, ["conv_id", "parent_id"]).select(*key, F.col("parent_id").alias("to")), "replies")
    parents = above.select("conv_id", F.col("to").alias("message_id")).distinct()
    paths = stored(
        nodes.join(parents, key, "left_anti").select("conv_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).alias("up")), "paths"
    )
    longest = nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach < longest and not above.isEmpty():
        paths = stored(paths.unionByName(
            paths.join(above, key).select("conv_id", "leaf", F.col("to").alias("message_id"), (F.col("up") + reach).alias("up"))
        ), "paths")
        further = above.select("conv_id", F.col("message_id").alias("to"), F.col("to").alias("next"))
        above = stored(above.join(further, ["conv_id", "to"]).select(*key, F.col("next").alias("to")), "replies")
        reach *= 2
    # Who still has an ancestor that far up replies into a circle.
    paths = paths.join(above.select("conv_id", F.col("message_id").alias("leaf")), ["conv_id", "leaf"], "left_anti")
    sums = paths.join(nodes.select(*key, "score"), key).groupBy("conv_id", "leaf").agg(F.sum("score").alias("score"))
    best = Window.partitionBy("conv_id").orderBy(F.col("score").desc(), "leaf")
    return paths, sums.select("conv_id", "leaf", F.row_number().over(best).alias("rank"))


def formatted_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` branches of each conversation, one row each.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id`` (null opens the
    conversation), ``role``, ``text`` and ``score`` (null: 0).  Returns
    ``conv_id``, ``leaf`` (the branch's last message), ``rank``, ``formatted``
    and ``loss_mask``, whose (start, end) count code points of ``formatted``.
    Of messages that repeat an id one is used.  Messages that reply to each
    other in a circle belong to no branch.  Null roles and texts are empty.
    Messages without a ``conv_id`` form one conversation.
    """
    # Equal as a struct's field, nulls match in every join below.
    messages = messages.withColumn("conv_id", F.struct("conv_id"))
    paths, ranks = ranked_branches(messages)
    key = ["conv_id", "message_id"]
    chosen = paths.join(ranks.where(F.col("rank") <= branches), ["conv_id", "leaf"])
    turns = chosen.join(messages.select(*key, "role", "text").dropDuplicates(key), key).groupBy("conv_id", "leaf", "rank").agg(
        F.collect_list(F.struct((-F.col("up")).alias("place"), "role", "text")).alias("turns")
    )

    @F.pandas_udf("formatted string, loss_mask array<struct<start:long,end:long>>")
    def template(found: pd.Series) -> pd.DataFrame:
        rows = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in found]
        return pd.DataFrame({"formatted": [r[0] for r in rows], "loss_mask": [[{"start": a, "end": b} for a, b in r[1]] for r in rows]})

    return turns.select("conv_id", "leaf", "rank", template(F.sort_array("turns")).alias("out")).select("conv_id.conv_id", "leaf", "rank", "out.*")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turns and loss text as read back from the formatted conversations.

    ``turns_sha256`` hashes role, line break, text and line break of each turn;
    ``loss_sha256`` hashes all text under the loss mask, end to end.
    """
    import hashlib

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv, text, mask in zip(frame["conv_id"], frame["formatted"], frame["loss_mask"]):
                turns = read_turns(text)
                loss = "".join(unescaped(text[m["start"] : m["end"]]) for m in mask)
                told = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((conv, len(turns), hashlib.sha256(told.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    # As strings, since pandas turns whole numbers with nulls into rounded ones.
    return formatted.select(F.col("conv_id").cast("string"), "formatted", "loss_mask").mapInPandas(
        read, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ).withColumn("conv_id", F.col("conv_id").cast("long"))
