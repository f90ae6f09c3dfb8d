"""Chat training data in which conversations that begin alike share their first turns.

Conversations form a forest of turns: two share a turn if they agree in it and in all before it. Each
turn of the forest is written once, as one segment of tokens, in depth-first order. A segment has the
position its first token takes in a conversation, and the intervals of the token stream that it may
attend to: the turns before it. Turns that follow each other without a fork lie side by side, so there
is one interval for each fork on the way, not one for each turn.

In the text, markers enclose each turn. What looks like one inside a role or text is escaped, so the
tokens give back every conversation exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from harvestframe.llm.common import stored, worker_state
from harvestframe.llm.tokens import encoder

#: The role whose texts a model learns to write.
LEARNED = "assistant"
#: Turns that one task numbers at once; longer conversations are numbered in parts.
PART_TURNS = 10_000
TURN = re.compile(r"<turn ((?:[^>\\]|\\.)*)>(.*)</turn>\n", re.DOTALL)
BATCH = 1_000


class Forest(NamedTuple):
    """``segments``: ``segment`` (from 0, depth first), ``start`` (its first token's place in the
    stream), ``position``, ``ids``, ``loss_from`` and ``loss_to`` (its tokens that count as loss), and
    ``attends`` (``start``, ``stop``, and the segments ``first`` to ``last`` that lie there).
    ``conversations``: ``conv_id``, ``n_turns`` and ``segment``, the one of the last turn."""

    segments: DataFrame
    conversations: DataFrame


def escape(text: str) -> str:
    """The text without any marker; a backslash precedes each backslash and each marker's name."""
    return re.sub(r"(</?)turn", r"\1\\turn", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What opens the turn, its text, and what closes it."""
    return f"<turn {escape(role).replace('>', chr(92) + '>')}>", escape(text), "</turn>\n"


def read_turn(formatted: str) -> tuple[str, str]:
    role, text = TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


def _up_to_here(turns: DataFrame, total: Callable[[str], Column], names: list[str],
                add: Callable[[Column, Column], Column]) -> DataFrame:
    """``turns`` with each column replaced by its total over the conversation up to that turn.

    A part's turns are totalled in order; what comes before the part is one row for each.
    """
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("conv_id", "part").agg(*[total(c).alias(c) for c in names]).select(
        F.col("conv_id").alias("_conv"), F.col("part").alias("_part"),
        *[F.coalesce(total(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in names])
    own = Window.partitionBy("conv_id", "part").orderBy("turn", "a", "b") \
        .rowsBetween(Window.unboundedPreceding, 0)
    within = turns.withColumns({c: total(c).over(own) for c in names})
    joined = within.join(parts, F.col("conv_id").eqNullSafe(F.col("_conv"))
                         & F.col("part").eqNullSafe(F.col("_part")))
    return joined.withColumns({c: add(F.col(c), F.col(f"_{c}")) for c in names}).select(
        *turns.columns)


def _numbered(contents: DataFrame) -> DataFrame:
    """Each turn's ``node`` and ``parent``: its number and a 128-bit sum of the turns up to it."""
    turns = contents.select("conv_id", "turn", F.floor(F.col("turn") / PART_TURNS).alias("part"),
                            "a", "b", F.lit(1).cast("long").alias("n"))
    turns = _up_to_here(turns, F.sum, ["n"], lambda x, y: x + y)
    own = {"own_a": F.xxhash64("n", "a"), "own_b": F.xxhash64("b", "n")}
    turns = turns.withColumns(own | {"path_a": own["own_a"], "path_b": own["own_b"]})
    turns = _up_to_here(turns, F.bit_xor, ["path_a", "path_b"], lambda x, y: x.bitwiseXOR(y))
    return turns.select(
        "conv_id", "a", "b", F.struct("n", "path_a", "path_b").alias("node"), F.struct(
            (F.col("n") - 1).alias("n"), F.col("path_a").bitwiseXOR(F.col("own_a")).alias("path_a"),
            F.col("path_b").bitwiseXOR(F.col("own_b")).alias("path_b")).alias("parent"))


def merge_conversations(conversations: DataFrame, tokenizer_path: str, keeps_space: bool) -> Forest:
    """The forest of all conversations as tokens.

    ``conversations`` has one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn``, nulls first; those with an equal one, such as repeated rows, all stay, in an
    order set by their content. A null role or text counts as empty, and a null conv_id is a
    conversation of its own. Texts may have any length, an empty table gives an empty forest, and other
    columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    contents = conversations.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"))
    turns = stored(_numbered(contents), "turns")
    nodes = turns.groupBy("node", "parent", "a", "b").agg(F.min(F.struct("conv_id")).alias("of"))

    # A head is a first turn, or one of several that follow the same turn.
    forks = nodes.groupBy("parent").agg(F.count(F.lit(1)).alias("children")) \
        .where("children > 1 or parent.n = 0").select("parent")
    heads = stored(nodes.join(forks, "parent").select("node"), "heads")
    ways = turns.join(heads, "node").groupBy(F.struct("conv_id").alias("of")).agg(
        F.sort_array(F.collect_list("node")).alias("way"))
    way = F.filter("way", lambda head: head.n <= F.col("node.n"))
    placed = nodes.join(ways, "of").select("node", "a", "b", way.alias("way"))
    once = contents.groupBy("a", "b").agg(F.first("role").alias("role"), F.first("text").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer_path, keeps_space)
        for batch in batches:
            for i in range(0, len(batch), BATCH):
                part = batch.slice(i, BATCH)
                roles = part.column("role").to_pylist()
                opening, texts, closing = zip(*map(
                    format_turn, roles, part.column("text").to_pylist()), strict=True)
                ids = list(zip(ids_of(opening), ids_of(texts), ids_of(closing), strict=True))
                sizes = np.array([[len(x) // 4 for x in own] for own in ids])
                stop = sizes[:, 0] + np.where(np.array(roles) == LEARNED, sizes[:, 1], 0)
                offsets = np.concatenate([[0], np.cumsum(sizes.sum(1))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(np.frombuffer(b"".join(map(b"".join, ids)), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("way"), pa.array(sizes.sum(1)),
                     pa.array(sizes[:, 0].astype(np.int32)), pa.array(stop.astype(np.int32)), lists],
                    ["node", "way", "n_tokens", "loss_from", "loss_to", "ids"])

    node = nodes.schema["node"].dataType.simpleString()
    # Arrays sort by their first difference, and a shorter one first: that is depth first.
    tokens = stored(placed.join(once, ["a", "b"]).select("node", "way", "role", "text")
                    .repartitionByRange("way", "node.n").sortWithinPartitions("way", "node.n")
                    .mapInArrow(encode, f"node {node}, way array<{node}>, n_tokens long, "
                                        "loss_from int, loss_to int, ids array<int>"), "segments")

    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int").alias("file")
    rows = tokens.select(file, F.col("_metadata.row_index").alias("row"), "node", "way", "n_tokens")
    files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("n"), F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("file")
    files = files.select("file", (F.sum("n").over(earlier) - F.col("n")).alias("rows_before"),
                         (F.sum("tokens").over(earlier) - F.col("tokens")).alias("tokens_before"))
    before = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row")) - F.col("n_tokens")
    index = stored(rows.withColumn("before", before).join(F.broadcast(files), "file").select(
        "file", "row", "node", "way", "n_tokens", (F.col("rows_before") + F.col("row")).alias("segment"),
        (F.col("tokens_before") + F.col("before")).alias("start")), "segment-index")

    head = F.element_at("way", -1).alias("head")
    stretches = stored(index.groupBy(head).agg(
        F.first("way").alias("way"), F.struct(
            F.min("start").alias("start"), F.max(F.col("start") + F.col("n_tokens")).alias("stop"),
            F.min("segment").alias("first"), F.max("segment").alias("last")).alias("span")), "stretches")
    above = stretches.select("head", F.explode(F.expr("slice(way, 1, size(way) - 1)")).alias("up")).join(
        stretches.select(F.col("head").alias("up"), "span"), "up") \
        .groupBy("head").agg(F.sort_array(F.collect_list("span")).alias("above"))
    here = F.struct(F.col("span.start").alias("start"), F.col("start").alias("stop"),
                    F.col("span.first").alias("first"), (F.col("segment") - 1).alias("last"))
    none = F.array().cast(above.schema["above"].dataType)
    attends = F.concat(F.coalesce("above", none),
                       F.when(F.col("start") > F.col("span.start"), F.array(here)).otherwise(none))
    layout = stored(index.select("file", "row", "node", "segment", "start", head).join(
        stretches.select("head", "span").join(above, "head", "left"), "head").select(
        "file", "row", "node", "segment", "start", attends.alias("attends")), "segment-layout")

    position = F.aggregate("attends", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    segments = tokens.select(file, F.col("_metadata.row_index").alias("row"), "ids", "loss_from",
                             "loss_to").join(layout, ["file", "row"]).select(
        "segment", "start", position.alias("position"), "ids", "loss_from", "loss_to", "attends")
    last = turns.groupBy("conv_id").agg(F.max("node").alias("node"))
    return Forest(segments, last.join(layout.select("node", "segment"), "node").select(
        "conv_id", F.col("node.n").alias("n_turns"), "segment"))


def read_conversations(forest: Forest, tokenizer_path: str) -> DataFrame:
    """Every turn of every conversation, read back from the tokens that its last turn attends to.

    Columns: ``conv_id``, ``n`` (the turn's number in the forest's order, rising along a conversation),
    ``role``, ``text``, ``learned`` (the text under the loss mask) and ``n_chars`` (with all markup).
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_state(f"decoder of {tokenizer_path}",
                                 lambda: Tokenizer.from_file(tokenizer_path))
        for batch in batches:
            for i in range(0, len(batch), BATCH):
                part = batch.slice(i, BATCH)
                ids = part.column("ids").to_pylist()
                masks = zip(ids, part.column("loss_from").to_pylist(), part.column("loss_to").to_pylist(),
                            strict=True)
                formatted = tokenizer.decode_batch(ids, skip_special_tokens=False)
                learned = tokenizer.decode_batch([own[a:b] for own, a, b in masks],
                                                 skip_special_tokens=False)
                roles, texts = zip(*map(read_turn, formatted), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("segment"), pa.array(roles), pa.array(texts),
                     pa.array(map(unescape, learned), pa.string()),
                     pa.array(map(len, formatted), pa.int64())],
                    ["n", "role", "text", "learned", "n_chars"])

    said = forest.segments.select("segment", "ids", "loss_from", "loss_to").mapInArrow(
        decode, "n long, role string, text string, learned string, n_chars long")
    own = F.array(F.struct(F.col("segment").alias("first"), F.col("segment").alias("last")))
    spans = F.concat(F.transform("attends", lambda s: F.struct(s.first, s.last)), own)
    members = forest.conversations.join(forest.segments.select("segment", "attends"), "segment") \
        .select("conv_id", F.explode(spans).alias("span")) \
        .select("conv_id", F.explode(F.sequence("span.first", "span.last")).alias("n"))
    return members.join(said, "n").select("conv_id", "n", "role", "text", "learned", "n_chars")
