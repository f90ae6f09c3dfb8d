"""Best-fit packing of documents into training sequences, in rounds over ever fewer groups.

Groups of pieces are packed side by side. Sequences that come out nearly full are final. The
others go on to the next round as items of their own, with all they hold, where fewer groups
pack them again. Rounds end when one group remains or when a round joins next to nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestframe.llm.common import stored
from harvestframe.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
END_ID = 0
#: A sequence with at most this many free places is final.
SLACK = 8
#: Items that one group packs in a round.
GROUP_ITEMS = 100_000
#: Each round has so many times fewer groups.
MERGED_GROUPS = 8


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID,
                 max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids, end id included, cut into pieces of at most ``max_tokens``.

    Only longer documents are cut, and then all pieces but the first are full.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path, keeps_space=True)
        for batch in batches:
            rows = []
            for row, ids in enumerate(encode(batch.column("text").to_pylist())):
                ids += end
                n = len(ids) // 4
                start = 0
                for piece, stop in enumerate(range((n - 1) % max_tokens + 1, n + 1, max_tokens)):
                    rows.append((row, piece, start, stop - start,
                                 zlib.crc32(ids[4 * start:4 * stop])))
                    start = stop
            row, piece, *rest = (np.array(rows, np.int64).reshape(-1, 5)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                 *map(pa.array, rest)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each item's bin and its offset there, longest items first, each into the fullest bin."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit r is set if some bin has r places left
    n_bins = 0
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = open_bins[room].pop()
            if not open_bins[room]:
                free ^= 1 << room
        else:
            room, own = capacity, n_bins
            n_bins += 1
        bins[item], offsets[item] = own, capacity - room
        room -= length
        if room:
            open_bins[room].append(own)
            free |= 1 << room
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
         group_items: int = GROUP_ITEMS) -> DataFrame:
    """``pieces`` (doc_id, piece, start, length, ids_crc32) with sequence_id and offset.

    Each sequence holds at most ``capacity`` tokens, without gaps. An empty table stays empty.
    Equal rows are packed as separate pieces.
    """
    own = pieces.columns
    first = pieces.select(*own, F.xxhash64(*own).alias("sequence_id"),
                          F.lit(0).cast("long").alias("offset"),
                          F.monotonically_increasing_id().alias("item"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in first.schema.fields)

    def pack_round(number: int) -> Callable[[tuple, pa.Table], pa.Table]:
        def pack_group(key: tuple, rows: pa.Table) -> pa.Table:
            items, codes = np.unique(rows["item"].to_numpy(), return_inverse=True)
            lengths = np.bincount(codes, rows["length"].to_numpy(), len(items)).astype(np.int64)
            bins, offsets = best_fit(lengths, capacity)
            full = np.bincount(bins, lengths) >= capacity - SLACK
            # The round, the group and the bin's number make an id that no other sequence has.
            ids = (number << 56) + (key[0].as_py() << 32) + bins[codes]
            new = {"sequence_id": ids, "offset": rows["offset"].to_numpy() + offsets[codes],
                   "item": ids, "full": full[bins[codes]]}
            return pa.table({c: rows[c] for c in own} | new)

        return pack_group

    open_items = stored(first, "pieces")
    n_items, done, number = open_items.count(), [], 0
    n_groups = -(-n_items // group_items) or 1
    while True:
        packed = stored(
            open_items.groupBy(F.pmod(F.xxhash64("item"), F.lit(n_groups)).alias("group"))
            .applyInArrow(pack_round(number), f"{kinds}, full boolean"), "packed")
        left = packed.where(~F.col("full"))
        n_left = left.select("item").distinct().count()
        if n_groups == 1 or n_left > 0.95 * n_items:
            done.append(packed)
            break
        done.append(packed.where("full"))
        open_items, n_items, number = left.drop("full"), n_left, number + 1
        n_groups = max(-(-n_groups // MERGED_GROUPS), -(-n_left // group_items))
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.select(*own, "sequence_id", "offset")


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document lies: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.

    A null or empty text is a document of one token, the end id. Repeated rows are packed as often
    as they come. Columns other than doc_id and text are ignored.
    """
    return pack(token_pieces(documents, tokenizer_path, end_id, capacity), capacity)
