"""Best-fit packing of tokenised documents into fixed-length training sequences.

Lengths are integers up to the sequence length, so best fit is planned on a
histogram (how many pieces have each length) instead of on the pieces.  The
plan is a short list of runs, "pieces ranked a to b of length L go to these
places", and every piece finds its place by its rank among pieces of its
length.

Defined cases: a null or empty text is one piece holding only the end token;
repeated rows are packed like any others; ties in length are ranked by an
arbitrary but written-down order; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cashbasis.llm.tokens import encoder
from cashbasis.sources.checkpoint import materialize

#: Token ids that a task gathers before it hands their pieces on.
IDS_AT_ONCE = 1 << 17

#: Arrow types of a piece's columns after doc_id.
OTHER_KINDS = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32()))

RUN_SCHEMA = (
    "run_length int, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long"
)


def token_pieces(
    docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False
) -> DataFrame:
    """One row per piece of each document's ids followed by ``end_id``.

    Only a document longer than ``capacity`` is cut; its first piece takes the
    remainder and every other piece is full.  Columns: doc_id, piece, start,
    length, ids_crc32 and, if asked for, token_ids.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.IntegerType()),
            T.StructField("ids_crc32", T.LongType()),
        ]
        + ([T.StructField("token_ids", T.ArrayType(T.IntegerType()))] if keep_ids else [])
    )
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file)
        for batch in batches:
            kinds = [batch.schema.field("doc_id").type, *OTHER_KINDS][: len(schema)]
            table = lambda: pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), kinds)], schema.names)
            rows, held = [], 0
            # One text at a time becomes a Python string, not the whole batch.
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if held > IDS_AT_ONCE:
                    yield table()
                    rows, held = [], 0
                ids = encode.id_bytes(text.as_py()) + end
                total = len(ids) // 4
                held += total
                starts = [0, *range(total % capacity or capacity, total, capacity)]
                for number, (start, stop) in enumerate(zip(starts, [*starts[1:], total])):
                    part = ids[4 * start : 4 * stop]
                    row = (doc_id.as_py(), number, start, stop - start, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, dtype="<i4")) if keep_ids else row)
            if rows:
                yield table()

    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def plan_best_fit(counts: Sequence[int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[n]`` pieces of each length n, longest first, fullest fitting sequence first.

    Sequences with the same free space are kept as ranges and filled together,
    so the work and the number of runs depend on ``capacity``, not on how many
    pieces there are.  Each run is (length, first rank, last rank, pieces per
    sequence, first sequence, first offset).
    """
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    runs, opened = [], 0
    for length in range(capacity, 0, -1):
        left, rank = int(counts[length]), 0
        while left:
            room = next((r for r in range(length, capacity + 1) if free[r]), None)
            if room is None:
                room, fit = capacity, capacity // length
                first, many = opened, -(-left // fit)
                opened += many
            else:
                first, many = free[room].pop()
                fit = room // length
            used = min(many, left // fit)
            each = fit
            if not used:
                used, each = 1, left
            if many > used:
                free[room].append((first + used, many - used))
            rest = room - each * length
            if rest:
                free[rest].append((first, used))
            runs.append((length, rank, rank + used * each - 1, each, first, capacity - room))
            rank += used * each
            left -= used * each
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table with a ``length`` column of 1 to ``capacity``.

    The pieces are written once, each partition in order of length, and never
    shuffled, as their ids are most of the data.  A piece's rank among those of
    its length is its row number in its partition plus a shift, which follows
    from how many pieces of each length the partitions hold.
    """
    spark = pieces.sparkSession
    numbered = pieces.sortWithinPartitions("length").withColumns(
        {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    )
    written = materialize(numbered, "pieces")
    per_part = materialize(
        written.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")),
        "piece-counts",
    )
    counts = [0] * (capacity + 1)
    for row in per_part.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    # At most a few runs per length, whatever the number of pieces.
    runs = spark.createDataFrame(plan_best_fit(counts, capacity), RUN_SCHEMA)

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")
    # One row per partition, with at most ``capacity`` numbers: small enough to go to every task.
    shifts = (
        per_part.select("_part", F.struct("length", shift.alias("shift")).alias("entry"))
        .groupBy("_part")
        .agg(F.map_from_entries(F.collect_list("entry")).alias("_shifts"))
    )
    ranked = written.join(F.broadcast(shifts), "_part").withColumn(
        "_rank", F.col("_row") + F.col("_shifts")[F.col("length")]
    )
    place = F.col("_rank") - F.col("first_rank")
    return (
        ranked.join(
            F.broadcast(runs),
            (F.col("length") == F.col("run_length")) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")),
        )
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(place / F.col("per_sequence")))
        .withColumn("offset", F.col("first_offset") + place % F.col("per_sequence") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(
    docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False
) -> DataFrame:
    """Tokenise ``docs`` and pack the pieces into sequences of at most ``capacity`` ids."""
    return pack_pieces(token_pieces(docs, ranks_file, capacity, end_id, keep_ids), capacity)
