"""Conversations from reply trees, in DataFrame functions only.

Messages that answer others form trees. Self-joins that double their reach find
each message's depth and path score in a few steps even for very long threads,
and in reverse they list the messages between a root and a chosen leaf. The
best-scored branches of a tree become one formatted conversation each.

The template marks a turn as `<|im_start|>role`, line break, text, `<|im_end|>`,
line break. A text that contains such marks gets one more backslash between `<`
and `|`, which `unescaped` takes away again, so no text can end a turn. The
loss mask is a list of spans that hold exactly the assistant's texts.

Null texts and roles count as empty, and line breaks in a role as spaces. A
message whose parent does not exist is a root. Messages that answer each other
in a circle belong to no branch. Repeated messages are separate turns. Messages
of null `conv_id` form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.staging import staged

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def linear_threads(messages: DataFrame) -> DataFrame:
    """Rows `(conv_id, turn, role, text)` as trees without branches: `conv_id`, `node`,
    `parent`, `score`, `role`, `text`. Equal turns are ordered by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", F.xxhash64("text"))
    numbered = messages.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("node"))
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    return numbered.withColumns({"parent": parent, "score": F.lit(0.0)})


def _joined(left: DataFrame, right: DataFrame, column: str, how: str = "inner") -> DataFrame:
    """`left` and `right` joined on `conv_id`, where null equals null, and on `column`."""
    right = right.withColumnsRenamed({"conv_id": "other_conv_id", column: "other"})
    same = F.col("conv_id").eqNullSafe(F.col("other_conv_id")) & (F.col(column) == F.col("other"))
    return left.join(right, same, how).drop("other_conv_id", "other")


def _leaps(nodes: DataFrame) -> list[DataFrame]:
    """Tables `(conv_id, node, up, steps, total)` of ancestors 1, 2, 4, ... steps up; `total`
    is the score of the nodes passed. A path that ends sooner has a null `up`."""
    known = nodes.select("conv_id", F.col("node").alias("up"))
    first = nodes.select("conv_id", "node", F.col("parent").alias("up"), "score")
    leap = staged(
        _joined(first, known.withColumn("known", F.lit(True)), "up", "left")
        .select("conv_id", "node", F.when(F.col("known"), F.col("up")).alias("up"), F.lit(1).alias("steps"), F.col("score").alias("total"))
    )
    leaps, open_before = [leap], -1
    while (still_open := leap.filter("up IS NOT NULL").count()) and still_open != open_before:
        next_ = leap.select("conv_id", F.col("node").alias("up"), *(F.col(c).alias(f"{c}_on") for c in ("up", "steps", "total")))
        further = _joined(leap.filter("up IS NOT NULL"), next_, "up").select(
            "conv_id",
            "node",
            F.col("up_on").alias("up"),
            (F.col("steps") + F.col("steps_on")).alias("steps"),
            (F.col("total") + F.coalesce("total_on", F.lit(0.0))).alias("total"),
        )
        leap = staged(further.union(leap.filter("up IS NULL")))  # paths that have ended stay as they are
        leaps.append(leap)
        open_before = still_open
    return leaps


def best_branches(nodes: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages `(conv_id, branch, depth, node)` of each tree's `per_tree` best branches,
    by mean score, then length, then the smaller leaf."""
    *leaps, paths = _leaps(nodes.select("conv_id", "node", "parent", "score"))
    answered = nodes.select("conv_id", F.col("parent").alias("node")).distinct()
    order = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("steps")), F.desc("steps"), "node")
    chosen = (
        _joined(paths.filter("up IS NULL"), answered, "node", "left_anti")
        .withColumn("branch", F.row_number().over(order))
        .filter(F.col("branch") <= per_tree)
        .select("conv_id", "branch", F.col("steps").alias("depth"), "node")
    )
    for power, leap in reversed([*enumerate(leaps)]):
        above = (
            _joined(chosen, leap.filter("up IS NOT NULL").select("conv_id", "node", "up"), "node")
            .select("conv_id", "branch", (F.col("depth") - (1 << power)).alias("depth"), F.col("up").alias("node"))
        )
        chosen = staged(chosen.union(above))
    return chosen


def format_branches(nodes: DataFrame, branches: DataFrame) -> DataFrame:
    """One conversation per branch: `formatted`, and `loss_spans` as (`start`, `length`) in
    characters from 1."""
    turn = F.struct("depth", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    head = lambda t: F.concat(F.lit(START), escaped(F.translate(t["role"], "\n", " ")), F.lit("\n"))
    pieces = F.transform(
        F.sort_array("turns"),
        lambda t: F.struct(head(t).alias("head"), escaped(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
    )
    tail = f"{END}\n"
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans")),
        lambda seen, p: F.struct(
            (seen["at"] + F.length(p["head"]) + F.length(p["text"]) + len(tail)).alias("at"),
            F.when(
                p["loss"],
                F.concat(
                    seen["spans"],
                    F.array(F.struct((seen["at"] + F.length(p["head"])).alias("start"), F.length(p["text"]).alias("length"))),
                ),
            )
            .otherwise(seen["spans"])
            .alias("spans"),
        ),
        lambda seen: seen["spans"],
    )
    return (
        _joined(nodes, branches, "node")
        .groupBy("conv_id", "branch")
        .agg(F.collect_list(turn).alias("turns"))
        .select("conv_id", "branch", pieces.alias("pieces"))
        .select(
            "conv_id",
            "branch",
            F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"], F.lit(tail))), "").alias("formatted"),
            spans.alias("loss_spans"),
        )
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """`turns (role, text)` and `loss_text` as a reader of the formatted text and its mask
    finds them."""
    parts = F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda part: part != "")
    role = lambda part: F.substring_index(part, "\n", 1)
    turns = F.transform(
        parts,
        lambda part: F.struct(
            unescaped(F.replace(role(part), F.lit(START), F.lit(""))).alias("role"),
            unescaped(F.substr(part, F.length(role(part)) + 2)).alias("text"),
        ),
    )
    masked = F.transform("loss_spans", lambda span: unescaped(F.substr("formatted", span["start"], span["length"])))
    return formatted.withColumns({"turns": turns, "loss_text": F.array_join(masked, "")})


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format every conversation of `(conv_id, turn, role, text)` and digest what a reader of
    the result gets back: its turns, and the text that the loss mask covers."""
    nodes = staged(linear_threads(messages))
    found = read_back(format_branches(nodes, best_branches(nodes)))
    as_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(as_text.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
