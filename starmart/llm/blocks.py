"""Documents dealt into blocks of bounded text, and the words each block uses.

A table of word statistics can outgrow any one machine, so it is never
broadcast.  Documents are dealt by a hash of their id into blocks of about
`BLOCK_BYTES` of text, and each block gets only the statistics of the words it
uses.  That moves a row per distinct word and block, not a row per word of text.
The documents themselves travel in compressed packs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import lower_words, text_bytes

BLOCK_BYTES = 16_000_000
BATCH_BYTES = 4_000_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_HELD_BYTES = 32_000_000  # what a task gathers before it packs


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What is computed meanwhile reaches Python in batches of bounded size, since single rows can be large."""
    before = spark.conf.get(_BATCH_SETTING, None)
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_BATCH_SETTING)
        else:
            spark.conf.set(_BATCH_SETTING, before)


def in_blocks(docs: DataFrame, *columns) -> DataFrame:
    """(block, pack): documents with doc_id, text and other columns as given; see `unpack`."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    rows = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int").alias("block"), "doc_id", "text", *columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.RecordBatch]] = defaultdict(list)
        size = 0

        def packs() -> Iterator[pa.RecordBatch]:
            for block, parts in held.items():
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_table(pa.Table.from_batches(parts).combine_chunks())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                    names=["block", "pack"])

        for batch in batches:
            blocks = batch["block"].to_numpy()
            order = np.argsort(blocks, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1) if len(order) else []:
                held[int(blocks[part[0]])].append(batch.take(pa.array(part)).drop_columns(["block"]))
            size += batch.nbytes
            if size > _HELD_BYTES:
                yield from packs()
                held.clear()
                size = 0
        yield from packs()

    return rows.mapInArrow(pack, "block int, pack binary")


def unpack(group: pa.Table) -> Iterator[pa.RecordBatch]:
    """The documents in the packs of a block."""
    for pack in group["pack"]:
        yield from pa.ipc.open_stream(pack.as_buffer())


def block_words(blocked: DataFrame, kinds: int = 1) -> DataFrame:
    """Per block and word: uses by kind of document, and documents that use it.

    `blocked` may have a column `kind` from 0 to `kinds` - 1, or NULL for documents
    not to be counted.  Returns (block, word binary, uses array<long>, documents long).  A word that only
    other documents of the block use has zeros, so every word of a block is listed.
    """

    def count(group: pa.Table) -> pa.Table:
        uses: list[Counter] = [Counter() for _ in range(kinds)]
        documents: Counter = Counter()
        for batch in unpack(group):
            kind = batch["kind"].to_pylist() if "kind" in batch.schema.names else [0] * batch.num_rows
            for text, at in zip(text_bytes(batch["text"]), kind, strict=True):
                words = lower_words(text)
                if at is None:
                    documents.update(dict.fromkeys(words, 0))
                else:
                    uses[at].update(words)
                    documents.update(set(words))
        by_kind = np.array([[found[w] for w in documents] for found in uses], np.int64).T
        offsets = np.arange(0, by_kind.size + 1, kinds, dtype=np.int32)
        return pa.table({
            "block": pa.array([group["block"][0].as_py()] * len(documents), pa.int32()),
            "word": pa.array(list(documents), pa.binary()),
            "uses": pa.ListArray.from_arrays(offsets, pa.array(by_kind.ravel(), pa.int64())),
            "documents": pa.array(list(documents.values()), pa.int64()),
        })

    return blocked.groupBy("block").applyInArrow(
        count, "block int, word binary, uses array<long>, documents long")
