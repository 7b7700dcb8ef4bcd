"""Best-fit-decreasing packing of tokenised documents into fixed windows.

Each task packs the documents it reads, so nothing is shuffled. It holds a
bounded number of tokens at a time and packs them as one block.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from ridegrid.llm.batches import bound_batches, column_slices

SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, "
          "doc_tokens bigint, sequence_id bigint, offset bigint")
ID_BYTES = 4


class OpenWindows:
    """Open windows by remaining room, in a segment tree that finds the tightest fit."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.any_open = [False] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def _update(self, room: int) -> None:
        node = room + self.leaves
        self.any_open[node] = bool(self.by_room[room])
        while node > 1:
            node >>= 1
            self.any_open[node] = self.any_open[2 * node] or self.any_open[2 * node + 1]

    def add(self, window: int, room: int) -> None:
        self.by_room[room].append(window)
        if len(self.by_room[room]) == 1:
            self._update(room)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room of at least ``length``."""
        node = length + self.leaves
        if not self.any_open[node]:
            while node > 1 and (node & 1 or not self.any_open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.any_open[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.by_room[room].pop()
        if not self.by_room[room]:
            self._update(room)
        return window, room


def plan_windows(lengths: list[int], size: int, max_gap: int) -> list[list[tuple[int, int, int]]]:
    """Windows of pieces (document, start, length) that cover all documents.

    Documents longer than a window are first cut into full ones. The rest go,
    longest first, to the tightest window with room. Windows left with more
    than ``max_gap`` free places are then joined end to end and cut anew into
    full ones, and what remains into lengths that are powers of two, which
    need no padding.
    """
    windows, tails = [], []
    for doc, length in enumerate(lengths):
        full = length - length % size
        windows += [[(doc, at, size)] for at in range(0, full, size)]
        if length > full:
            tails.append((length - full, doc, full))
    tails.sort(key=lambda t: (-t[0], t[1]))
    opened, packed, rooms = OpenWindows(size), [], []
    for length, doc, start in tails:
        found = opened.take(length)
        if found is None:
            found = len(packed), size
            packed.append([])
            rooms.append(size)
        window, room = found
        packed[window].append((doc, start, length))
        rooms[window] = room - length
        if room > length:
            opened.add(window, room - length)
    windows += [w for w, room in zip(packed, rooms) if room <= max_gap]
    loose = [piece for w, room in zip(packed, rooms) if room > max_gap for piece in w]
    left = sum(p[2] for p in loose)
    current, room = [], 0
    for doc, start, length in loose:
        while length:
            if not room:
                room = size if left >= size else 1 << left.bit_length() - 1
                current = []
                windows.append(current)
            part = min(length, room)
            current.append((doc, start, part))
            start, length, room, left = start + part, length - part, room - part, left - part
    return windows


# White space beyond ASCII; the tokenizer splits words at it too.
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def _normal(text: str) -> str:
    """The text composed and in lower case, as the tokenizer has it, with ASCII white space alone."""
    if not text.isascii():
        text = _WIDE_SPACE.sub(" ", normalize("NFC", text))
        text = text.replace("\u03a3", "\u03c3")  # its lower case depends on its place, which the tokenizer ignores
    return text.lower()


def _joined(lists: pa.ListArray, ids: pa.Array, members: pa.DictionaryArray) -> pa.Array:
    """The ids of each list's members in a row; ``ids`` has those of the distinct members."""
    of_members = pa.ListArray.from_arrays(lists.offsets, ids.take(members.indices))
    return pc.binary_join(of_members, pa.scalar(b"", ids.type))


class WordEncoder:
    """Token ids of whole texts, as little-endian 32-bit integers.

    For byte-level tokenizers that ignore case, cut texts into pieces by a
    pattern that never crosses white space, and mark the end of each piece. A
    text's ids are then those of its words in a row, and a word's those of its
    pieces. Each distinct piece of the given texts is encoded once, many at a
    time, as their ends can be told from the ids.
    """

    def __init__(self, definition: str, together: int = 256):
        whole = Tokenizer.from_str(definition)
        self.pattern = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.tokenizer = Tokenizer(whole.model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = whole.get_vocab()
        self.ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_piece[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.together = together

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        filled = pc.not_equal(pieces, "").to_numpy(zero_copy_only=False)
        known = pieces.to_numpy(zero_copy_only=False)[filled].tolist()
        coded = [np.zeros(0, "<u4")]
        for at in range(0, len(known), self.together):
            group, = self.tokenizer.encode_batch_fast([" ".join(known[at:at + self.together])], add_special_tokens=False)
            coded.append(np.array(group.ids, "<u4"))
        ids = np.concatenate(coded)
        lengths = np.zeros(len(pieces) + 1, np.int64)
        lengths[1:][filled] = np.diff(np.flatnonzero(self.ends_piece[ids]), prepend=-1)
        ends = np.cumsum(lengths) * ID_BYTES
        return pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def _word_ids(self, words: pa.Array) -> pa.Array:
        mixed = pc.invert(pc.utf8_is_alpha(words))
        apart = pc.replace_substring_regex(words.filter(mixed), f"({self.pattern})", r"\1 ")
        lists = pc.ascii_split_whitespace(pc.replace_with_mask(words, mixed, apart))
        pieces = lists.flatten().dictionary_encode()
        return _joined(lists, self._piece_ids(pieces.dictionary), pieces)

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        lists = pc.ascii_split_whitespace(pa.array(map(_normal, texts), pa.large_string()))
        words = lists.flatten().dictionary_encode()
        return _joined(lists, self._word_ids(words.dictionary), words).to_pylist()


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs; they already fill the machine's cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def _gathered(slices: Iterable[list[list]], chars: int) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of successive slices, together until they hold ``chars`` characters."""
    ids, texts, held = [], [], 0
    for some_ids, some_texts in slices:
        ids += some_ids
        texts += [t or "" for t in some_texts]
        held += sum(len(t) for t in some_texts if t)
        if held >= chars:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def pack(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1,
         max_gap: int = 8, block_tokens: int = 8_000_000, encode_chars: int = 4_000_000) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    ``ids`` holds the piece's token ids (little-endian, 32 bits each). Every
    document's ids end with ``end_id`` and each id lies in exactly one piece.
    A sequence has at most ``size`` tokens; one that is neither full nor a
    power of two long has at most ``max_gap`` free places. Null and empty
    texts are packed as their end id alone; repeated rows are packed as often
    as they occur; other columns are ignored; no documents give no rows.
    ``block_tokens`` bounds what a task holds before it packs, ``encode_chars``
    the texts that it gathers to encode each of their distinct pieces once.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(definition.value)
        next_id = TaskContext.get().partitionId() << 40
        doc_ids, coded, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            rows = []
            for window in plan_windows([len(c) // ID_BYTES for c in coded], size, max_gap):
                offset = 0
                for doc, start, length in window:
                    ids = coded[doc][start * ID_BYTES:(start + length) * ID_BYTES]
                    rows.append((doc_ids[doc], start, length, ids, len(coded[doc]) // ID_BYTES, next_id, offset))
                    offset += length
                next_id += 1
                if len(rows) >= 2000:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

        for ids, texts in _gathered(column_slices(batches), encode_chars):
            doc_ids += ids
            new = [c + end for c in encoder.encode(texts)]
            pa.default_memory_pool().release_unused()  # an executor's workers then don't all stay at their peak
            coded += new
            held += sum(map(len, new)) // ID_BYTES
            if held >= block_tokens:
                yield from packed()
                doc_ids, coded, held = [], [], 0
        yield from packed()

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    types = [pa.binary() if n == "ids" else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
