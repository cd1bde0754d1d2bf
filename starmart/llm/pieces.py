"""Encode texts with a merge-type sentencepiece vocabulary, exactly, without merging.

A sequence of pieces is what merging produces if and only if every two
neighbours, merged anew from characters, come out as the same two pieces.  So the encoder
walks the text with the longest vocabulary match at each position, checks it
against the piece before, and steps back where nothing fits, remembering failed positions.

No piece holds a word start after another character, so texts are cut there
and each distinct word is encoded once per task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

_WORD_START = "▁"
_KEPT = 600_000  # distinct words, and pairs of pieces, that a worker remembers
_TEXTS_AT_ONCE = 300


class _Remembered(dict):
    """Results of a function by argument; forgets all when it holds too many."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        if len(self) >= _KEPT:
            self.clear()
        found = self[key] = self._function(key)
        return found


class PieceEncoder:
    """Exact merge-type encoding by backtracking over longest matches."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.model.vocab_size()
        special = {i for i in range(size)
                   if self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)}
        self._ids = {self.model.id_to_piece(i): i for i in range(size) if i not in special}
        self._scores = {piece: self.model.get_score(i) for piece, i in self._ids.items()}
        self._bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._alphabet = set("".join(self._ids))
        if any(_WORD_START in piece.lstrip(_WORD_START) for piece in self._ids):
            raise ValueError("a piece goes on over a word start; texts cannot be cut into words")
        self._fits = _Remembered(lambda pair: self._merge(pair[0] + pair[1]) == [*pair])
        self._matches = ahocorasick.Automaton()
        for piece in self._ids:
            if self._merge(piece) == [piece]:  # others never come out of merging
                self._matches.add_word(piece, len(piece))
        self._matches.make_automaton()
        # Characters outside the vocabulary never merge, so line feeds can cut texts too.
        line = "" if "\n" in self._alphabet else "\n"
        self._words = re.compile(f"{_WORD_START}*[^{_WORD_START}{line}]+|{_WORD_START}+|\n")

    def words(self, text: str) -> list[str]:
        """The text cut at word starts, with spaces as word-start marks."""
        return self._words.findall(_WORD_START + text.replace(" ", _WORD_START)) if text else []

    def encode_word(self, word: str) -> list[int]:
        """Ids of the pieces of one word."""
        ids: list[int] = []
        for piece in self._backtrack(word):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._bytes[b] for b in piece.encode())
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        return [i for word in self.words(text) for i in self.encode_word(word)]

    def _backtrack(self, word: str) -> list[str]:
        longest = [1] * len(word)
        for last, length in self._matches.iter(word):
            longest[last - length + 1] = length  # matches come by their end, so the last is longest
        failed = bytearray(len(word) + 1)
        fits, known = self._fits, self._matches
        pieces: list[str] = []
        at, length = 0, longest[0]
        while at < len(word):
            piece = word[at:at + length]
            while failed[at + length] or pieces and not fits[pieces[-1], piece]:
                length -= 1
                while length > 1 and word[at:at + length] not in known:
                    length -= 1
                if not length:
                    break
                piece = word[at:at + length]
            if length:
                pieces.append(piece)
                at += length
                length = longest[at] if at < len(word) else 0
                continue
            # Nothing goes on from here: shorten the piece before.
            while not length:
                failed[at] = 1
                length = len(pieces.pop())
                at -= length
                length -= 1
                while length > 1 and word[at:at + length] not in known:
                    length -= 1
        return pieces

    def _merge(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until none is left."""
        parts = list(text)
        scores = self._scores
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]


@lru_cache(maxsize=1)
def _known_words(model_file: str) -> tuple[PieceEncoder, _Remembered]:
    """The encoder and the words it has met, kept for the next task of this worker."""
    encoder = PieceEncoder(model_file)

    def encode(word: str) -> tuple[tuple[int, ...], str]:
        ids = tuple(encoder.encode_word(word))
        return ids, ",".join(map(str, ids))

    return encoder, _Remembered(encode)


def encode_documents(docs: DataFrame, model_file: str, with_ids: bool = True) -> DataFrame:
    """Encode and decode every text of `docs` (doc_id, text).

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 (of the decoded text) and, with `with_ids`, ids array<int>
    and decoded string.

    NULL and empty texts have no ids and decode to an empty text.  Repeated
    rows are encoded each; other columns of `docs` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = _known_words(model_file)
        # A few texts at a time, since their pieces take far more room than they do.
        parts = (batch.slice(at, _TEXTS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, _TEXTS_AT_ONCE))
        for batch in parts:
            out: dict[str, list] = {name: [] for name in ("n", "ids_hash", "text_hash", "ids", "decoded")}
            for text in batch["text"].to_pylist():
                words = [known[word] for word in encoder.words(text or "")]
                ids = list(chain.from_iterable(word[0] for word in words))
                decoded = encoder.model.decode(ids)
                out["n"].append(len(ids))
                out["ids_hash"].append(hashlib.sha256(",".join([w[1] for w in words]).encode()).hexdigest())
                out["text_hash"].append(hashlib.sha256(decoded.encode()).hexdigest())
                if with_ids:
                    out["ids"].append(ids)
                    out["decoded"].append(decoded)
            columns = [batch["doc_id"], pa.array(out["n"], pa.int64()), pa.array(out["ids_hash"], pa.string()),
                       pa.array(out["text_hash"], pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns += [pa.array(out["ids"], pa.list_(pa.int32())), pa.array(out["decoded"], pa.string())]
                names += ["ids", "decoded"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if with_ids:
        schema += ", ids array<int>, decoded string"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)
