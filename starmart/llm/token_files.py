"""Store token ids compressed, with one frequency table for all files.

Ids are coded by a range asymmetric numeral system: a state per lane takes in
ids by their frequencies, and 32-bit words leave it when it grows too large.
A block holds whole documents, dealt over `LANES` interleaved lanes that numpy
steps together.  Blocks do not depend on each other, so they decode in parallel; checkpoints
inside a block hold the lane states, so a reader can start in the middle.

A file set is a folder with

- `frequencies`: (token, frequency), summing to 2**PRECISION;
- `blocks`: one row per block, in ascending doc_id order: file, block, offset
  (ids before it in the file), doc_ids, lengths, payload, checkpoint rows,
  word offsets and states, and the CRC-32 of the ids.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.session import freeze

PRECISION = 20
LANES = 4096
BLOCK_IDS = 1_000_000
CHECKPOINT_ROWS = 128
_LOW = np.uint64(2**31)
_WORD = np.uint64(32)


# ---------------------------------------------------------------- coding of one block


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Positive counts scaled to sum to 2**PRECISION, each at least 1."""
    total = 2**PRECISION
    if not len(counts):
        return counts.astype(np.int64)
    if len(counts) > total:
        raise ValueError("more distinct ids than the frequency table has room for")
    spare = total - len(counts)
    scaled = 1 + np.floor(counts / counts.sum() * spare).astype(np.int64)
    scaled[np.argmax(counts)] += total - scaled.sum()
    return scaled


class RangeCoder:
    """Codes ids by a static frequency table."""

    def __init__(self, tokens: np.ndarray, frequencies: np.ndarray):
        self.tokens = tokens
        self.frequency = np.zeros(int(tokens.max(initial=0)) + 1, np.uint64)
        self.before = np.zeros_like(self.frequency)
        self.frequency[tokens] = frequencies
        self.before[tokens] = np.cumsum(frequencies) - frequencies
        self._token_at = np.repeat(tokens.astype(np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[int], list[int], list[bytes]]:
        """(payload, checkpoint rows, word offsets, states) of a block of ids.

        Rows are coded last to first, so that decoding runs first to last.
        """
        rows = -(-len(ids) // LANES)
        state = np.full(LANES, _LOW, np.uint64)
        words: list[np.ndarray] = []
        written, marks = 0, []
        shift = np.uint64(63 - PRECISION)
        for row in range(rows - 1, -1, -1):
            part = ids[row * LANES:(row + 1) * LANES]
            lanes = state[:len(part)]
            frequency, before = self.frequency[part], self.before[part]
            full = lanes >= (frequency << shift)
            if full.any():
                words.append(lanes[full].astype(np.uint32))
                written += len(words[-1])
                lanes = np.where(full, lanes >> _WORD, lanes)
            whole = lanes // frequency
            state[:len(part)] = (whole << np.uint64(PRECISION)) + (lanes - whole * frequency) + before
            if row % CHECKPOINT_ROWS == 0:
                marks.append((row, written, state.astype("<u8").tobytes()))
        words.reverse()
        payload = np.concatenate(words).astype("<u4").tobytes() if words else b""
        marks.reverse()
        return payload, [m[0] for m in marks], [written - m[1] for m in marks], [m[2] for m in marks]

    def decode(self, payload: bytes, count: int, row: int, offset: int, state: bytes) -> np.ndarray:
        """The ids from a checkpoint's row to the end of a block of `count` ids."""
        words = np.frombuffer(payload, "<u4")
        lanes = np.frombuffer(state, "<u8").astype(np.uint64)
        out = np.empty(count - row * LANES, np.uint32)
        slot_mask = np.uint64(2**PRECISION - 1)
        for at in range(0, len(out), LANES):
            part = lanes[:min(LANES, len(out) - at)]
            slot = part & slot_mask
            token = self._token_at[slot]
            out[at:at + len(part)] = token
            part = self.frequency[token] * (part >> np.uint64(PRECISION)) + slot - self.before[token]
            low = np.flatnonzero(part < _LOW)
            part[low] = (part[low] << _WORD) | words[offset:offset + len(low)]
            offset += len(low)
            lanes[:len(part)] = part
        return out


# ---------------------------------------------------------------- tokenising


_KEPT = 400_000  # words
_KEPT_CHARS = 10_000_000
_TEXTS_AT_ONCE = 300
#: What can stand before and after a line break, to see whether a vocabulary cuts there.
_ENDS = ["a", "1", ".", "!!", "é", "x'", "#"]
_STARTS = ["\nB", "\n2", "\n.", "\né", "\n's", "\n#"]
#: A word of Latin or Cyrillic letters, perhaps with a line break before and marks other than apostrophes after it.
_PLAIN = re.compile("(\n?)([A-Za-zÀ-ÖØ-öø-ʯЀ-ҁҊ-ԯ]+)([!-&(-/:-@[-`{-~]*)")


class ByteTokenizer(dict):
    """Ids of texts, as little-endian 32-bit integers, with a byte-level vocabulary.

    Such a vocabulary cuts texts in front of a space that follows another character than white
    space, and most do so in front of a line break between other characters as well.  So each distinct
    word with the space or line break before it is tokenised once, and this dictionary keeps its ids.
    Texts that hold a special token are left to the library.

    The usual vocabularies also cut between letters and marks.  With these, letters and the marks after
    them are merged apart, so letters are merged once whatever marks follow them.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._chars = 0
        self._uncut = False  # whether a word's end and the space after it belonged together
        self._marks: dict[str, bytes] = {"": b""}  # marks after letters, and line breaks
        whole = self._whole([f"{end}{start}" for end in _ENDS for start in _STARTS])
        parts = [a + b for a in self._whole(_ENDS) for b in self._whole(_STARTS)]
        self._cuts_lines = whole == parts
        cutter = self._tokenizer.pre_tokenizer
        self._cuts_marks = (
            self._cuts_lines and self._tokenizer.normalizer is None and isinstance(cutter, ByteLevel)
            and cutter.use_regex and not cutter.add_prefix_space)
        self._merge = self._tokenizer.model.tokenize
        self._id_bytes = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        as_is = ByteLevel(add_prefix_space=False, use_regex=False)
        self._spelling = {i: as_is.pre_tokenize_str(chr(i))[0][0] for i in range(0x530)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self) > _KEPT or self._chars > _KEPT_CHARS:
            self.clear()
            self._marks = {"": b""}
            self._chars = 0
        heads, rests = [], []
        for text in texts:
            head, rest = text, b""
            if not any(token in text for token in self._special):
                # The first word has no space before it.
                first, *words = self._cut(text)
                self._uncut = not first or first[-1].isspace()
                found = b"".join(map(self.__getitem__, words))
                # Texts with white space before a space stay whole.
                if not self._uncut:
                    head, rest = first, found
            heads.append(head)
            rests.append(rest)
        return [head + rest for head, rest in zip(self._whole(heads), rests, strict=True)]

    def _cut(self, text: str) -> list[str]:
        """Words without the space before them, but with a line break before them."""
        return (text.replace("\n", " \n") if self._cuts_lines else text).split(" ")

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, "<u4").tobytes() for f in found]

    def __missing__(self, word: str) -> bytes:
        """The ids of a new word."""
        if not word or word[-1].isspace():
            self._uncut = True
            return b""
        self._chars += len(word)
        plain = _PLAIN.fullmatch(word) if self._cuts_marks else None
        if not plain:
            spaced = word if self._cuts_lines and word[0] == "\n" else f" {word}"
            ids = b"".join([self._id_bytes[i] for i in self._tokenizer.encode(spaced, add_special_tokens=False).ids])
        elif plain[1] or plain[3]:
            line, letters, marks = plain.groups()
            for part in (line, marks):
                if part not in self._marks:
                    self._marks[part] = self._merged(part)
            ids = (self._marks[line] + self._merged(letters) if line else self[letters]) + self._marks[marks]
        else:
            ids = self._merged(f" {word}")
        self[word] = ids
        return ids

    def _merged(self, part: str) -> bytes:
        """The ids of a part that the vocabulary does not cut."""
        return b"".join([self._id_bytes[token.id] for token in self._merge(part.translate(self._spelling))])


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, with the words it has met, kept for a worker's next task."""
    return ByteTokenizer(path)


# ---------------------------------------------------------------- files


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Tokenise `docs` (doc_id, text) and write them in ascending doc_id order.

    `end_id` follows every document, so NULL and empty texts hold one id.
    Repeated doc_ids are written each, side by side in the order of their texts; NULL ids come first.
    An empty table gives files without blocks.  Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokenizer(tokenizer_file).encode
        file, block, offset, held, size = TaskContext.get().partitionId(), 0, 0, [], 0

        def finished() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(h[1] for h in held), "<u4")
            counts = np.bincount(ids)
            tokens = np.flatnonzero(counts)
            # Low and high halves apart compress better.
            halves = ids.astype("<u4").view("<u2").reshape(-1, 2).T.tobytes()
            return pa.RecordBatch.from_pydict({
                "file": pa.array([file], pa.int32()), "block": pa.array([block], pa.int32()),
                "offset": pa.array([offset], pa.int64()),
                "doc_ids": pa.array([[h[0] for h in held]], pa.list_(pa.int64())),
                "lengths": pa.array([[len(h[1]) // 4 for h in held]], pa.list_(pa.int64())),
                "ids": pa.array([halves], pa.binary()),
                "tokens": pa.array([tokens.tolist()], pa.list_(pa.int64())),
                "counts": pa.array([counts[tokens].tolist()], pa.list_(pa.int64())),
            })

        def encoded(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
            """A few texts at a time, since their words take far more room than they do."""
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                texts = [text or "" for text in part["text"].to_pylist()]
                yield from zip(part["doc_id"].to_pylist(), encode(texts), strict=True)

        for batch in batches:
            for doc_id, ids in encoded(batch):
                held.append((doc_id, ids + end))
                size += len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    yield finished()
                    block, offset, held, size = block + 1, offset + size, [], 0
        if held:
            yield finished()

    # The shared table needs every count first, so ids are stored once before coding.
    stored = freeze(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(tokenise, "file int, block int, offset long, doc_ids array<long>, lengths array<long>, "
                              "ids binary, tokens array<long>, counts array<long>"),
        "token-ids",
    )
    # At most one row per vocabulary entry.
    counts = (
        stored.select(F.explode(F.arrays_zip("tokens", "counts")).alias("t"))
        .groupBy("t.tokens").agg(F.sum("t.counts").alias("n")).orderBy("tokens").toPandas()
    )
    tokens, frequencies = counts["tokens"].to_numpy(np.int64), scaled_frequencies(counts["n"].to_numpy(np.int64))
    docs.sparkSession.createDataFrame(
        [(int(t), int(f)) for t, f in zip(tokens, frequencies, strict=True)], "token long, frequency long",
    ).coalesce(1).write.parquet(f"{path}/frequencies")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(tokens, frequencies)
        for batch in batches:
            for row in range(batch.num_rows):
                halves = np.frombuffer(batch["ids"][row].as_py(), "<u2").reshape(2, -1)
                ids = halves[0] + (halves[1].astype(np.uint32) << np.uint32(16))
                payload, rows, offsets, states = coder.encode(ids)
                kept = batch.slice(row, 1).select(["file", "block", "offset", "doc_ids", "lengths"])
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array([payload], pa.binary()), pa.array([rows], pa.list_(pa.int32())),
                     pa.array([offsets], pa.list_(pa.int64())), pa.array([states], pa.list_(pa.binary())),
                     pa.array([zlib.crc32(ids.astype("<u4"))], pa.int64())],
                    names=[*kept.schema.names, "payload", "rows", "word_offsets", "states", "crc32"])

    stored.drop("tokens", "counts").mapInArrow(
        code, "file int, block int, offset long, doc_ids array<long>, lengths array<long>, payload binary, "
              "rows array<int>, word_offsets array<long>, states array<binary>, crc32 long",
    ).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode a file set: doc_id, start (ids of all documents before), n_tokens, ids_crc32, ids.

    A block whose ids do not match its checksum is an error.  `ids` is an
    array<int>, left out without `with_ids`.
    """
    table = spark.read.parquet(f"{path}/frequencies").toPandas().sort_values("token")
    tokens, frequencies = table["token"].to_numpy(np.int64), table["frequency"].to_numpy(np.int64)
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per written file; a file's ids are those up to the end of its last block.
    ends = (
        blocks.groupBy("file")
        .agg(F.max(F.col("offset") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
        .orderBy("file").collect()
    )
    before, starts = 0, {}
    for row in ends:
        starts[row["file"]] = before
        before += row["n"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(tokens, frequencies)
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ids = coder.decode(
                    row["payload"], int(lengths.sum()), row["rows"][0], row["word_offsets"][0], row["states"][0])
                if zlib.crc32(ids.astype("<u4")) != row["crc32"]:
                    raise ValueError(f"block {row['block']} of file {row['file']} is damaged")
                ends = np.cumsum(lengths)
                parts = np.split(ids, ends[:-1])
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts[row["file"]] + row["offset"] + ends - lengths),
                    pa.array(lengths),
                    pa.array([zlib.crc32(p.astype("<u4")) for p in parts], pa.int64()),
                ]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(parts, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    return blocks.mapInArrow(decode, schema)
