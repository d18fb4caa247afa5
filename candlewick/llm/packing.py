"""Packing documents into training sequences with lexically related neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm.encoding import Words, latin_piece
from candlewick.llm.groups import whole_groups
from candlewick.llm.tables import save
from candlewick.llm.texts import WORD_VALUES, segment_hashes, text_runs, word_starts

#: Words are counted in 2^20 slots of their hashes, so corpus counts have a fixed size.
SLOT_BITS = 20
#: Text bytes in a shard of the index, which one task holds.
SHARD_BYTES = 4 << 20
#: Words in more than this share of a shard's documents have a row of weights for all of them.
DENSE = 1 / 8
#: Neighbours that are sorted at a time, best ones first.
SORTED = 64
#: The usual BM25 settings: saturation by term count, and weight of the document's length.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word slot and count of each distinct word of each text."""
    starts, first = word_starts(data, offsets)
    slots = segment_hashes(data, starts, WORD_VALUES) >> np.uint64(64 - SLOT_BITS)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64), np.diff(first))
    both = np.sort((owner << SLOT_BITS) | slots.astype(np.int64))
    new = np.flatnonzero(np.r_[True, both[1:] != both[:-1]][: len(both)])
    return both[new] >> SLOT_BITS, both[new] & ((1 << SLOT_BITS) - 1), np.diff(np.r_[new, len(both)])


def word_statistics(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, int, int]:
    """Documents with each word slot, and the number of documents and words in all."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((1 << SLOT_BITS) + 2, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_runs(batch, text):
                _, slots, counts = _terms(data, offsets)
                found[:-2] += np.bincount(slots, minlength=1 << SLOT_BITS)
                found[-2:] += len(offsets) - 1, counts.sum()
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], names=["slot", "n"])

    counts = docs.select(text).mapInArrow(counted, "slot bigint, n bigint")
    summed = counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((1 << SLOT_BITS) + 2, dtype=np.int64)
    total[summed["slot"].to_numpy()] = summed["n"].to_numpy()
    return total[:-2], *map(int, total[-2:])


def _routed(rows: DataFrame, documents: np.ndarray) -> DataFrame:
    """Add ``shard``: documents that share their rarest repeated word lie together.

    The words' documents are added up in the order of their slots and cut into shards. A
    word with more text than a shard has its documents spread over several.
    """
    counts = rows.sparkSession.sparkContext.broadcast(np.where(documents > 1, documents, len(documents) << SLOT_BITS))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_runs(batch):
                starts, first = word_starts(data, offsets)
                slots = (segment_hashes(data, starts, WORD_VALUES) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                rarest = np.full(len(offsets) - 1, -1)
                some = np.flatnonzero(np.diff(first))
                if len(some):
                    ranked = np.minimum.reduceat(counts.value[slots] << SLOT_BITS | slots, first[some])
                    rarest[some] = ranked & ((1 << SLOT_BITS) - 1)
                part = part.append_column("word", pa.array(rarest))
                yield part.append_column("size", pa.array(np.diff(offsets) + 1))

    fields = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in rows.schema)
    routed = save(rows.mapInArrow(route, f"{fields}, word bigint, size bigint"), "routed-documents")
    sizes = routed.groupBy("word").agg(F.sum("size").alias("size")).orderBy("word").toArrow()
    size = sizes["size"].to_numpy()
    places = pa.table(
        {
            "word": sizes["word"],
            "first": pa.array((np.cumsum(size) - size) // SHARD_BYTES),
            "parts": pa.array(-(-size // SHARD_BYTES)),
        }
    )
    # At most one row for each slot.
    places = F.broadcast(rows.sparkSession.createDataFrame(places))
    part = F.pmod(F.xxhash64("id", "text"), "parts")
    return routed.join(places, "word").select("id", "text", (F.col("first") + part).alias("shard"))


def pack(
    docs: DataFrame,
    path: str,
    length: int = 4096,
    end_id: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack the tokens of all documents into sequences of ``length``, related documents together.

    A document is its text's ids from the tokenizer in the file ``path`` (readable on every
    worker) and ``end_id``; a null text counts as empty. Documents are dealt to shards of
    bounded size by the rarest word that they share with another document, so related ones
    meet however large the corpus is. In a shard, the first unused document seeds a
    window; an inverted index scores all others by BM25, with word counts over the whole
    corpus, and the best unused ones follow until the window is full. A document that
    doesn't fit is cut, and its rest seeds the next window, so only the last window of a
    shard has room left.

    Returns a row per piece: the key, ``start`` (ids of the document before it), ``length``,
    ``ids`` (binary, little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence. Every id is in exactly one piece. Rows that share a key
    are packed as documents of their own. ``docs`` is read twice.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    documents, total, words = word_statistics(rows)
    rarity = np.log(1 + (total - documents + 0.5) / (documents + 0.5)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(rarity)
    average = max(1.0, words / max(1, total))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _words(path)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch, bounds in whole_groups(batches, "shard"):
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                part = batch.slice(low, high - low)
                index, tokens = Index(shared.value, average), []
                for _, data, offsets in text_runs(part):
                    index.add(data, offsets)
                    raw = data.tobytes()
                    tokens += [encoder.text(raw[a:b]) + end for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                pieces = np.array(list(fill([len(x) // 4 for x in tokens], index.neighbours(), length)))
                doc, start, count, window, offset = pieces.T
                ids = [tokens[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, count, strict=True)]
                whole = np.array([len(x) // 4 for x in tokens])
                number = (part.column("shard")[0].as_py() << 32) + window
                columns = [part.column("id").take(pa.array(doc)), start, count, pa.array(ids, type=pa.binary())]
                columns += [whole[doc], number, offset]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=names)

    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [id_type, "bigint", "bigint", "binary", "bigint", "bigint", "bigint"]
    return (
        _routed(rows, documents)
        .repartition("shard")
        .sortWithinPartitions("shard", "id", F.xxhash64("text"))
        .mapInArrow(packed, ", ".join(f"{x} {kind}" for x, kind in zip(names, kinds, strict=True)))
        .withColumnRenamed("id", key)
    )


@lru_cache(maxsize=2)
def _words(path: str) -> Words:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode(word: str) -> list[int]:
        if piece := latin_piece(word):  # needs no normalising or splitting
            return [token.id for token in model.tokenize(piece)]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return Words(encode)


class Index:
    """An inverted BM25 index of one shard."""

    def __init__(self, rarity: np.ndarray, average: float):
        self.rarity, self.average = rarity, average
        self.documents = 0
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """Index the next texts."""
        owner, slots, counts = _terms(data, offsets)
        size = np.bincount(owner, weights=counts, minlength=len(offsets) - 1)[owner]
        scale = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * size / self.average)
        weight = self.rarity[slots] * counts * (SATURATION + 1) / (counts + scale)
        told = weight > 0
        self.parts.append((owner[told] + self.documents, slots[told], weight[told].astype(np.float32)))
        self.documents += len(offsets) - 1

    def neighbours(self):
        """A function from a document to all others that share a word, best first."""
        owner, slots, weight = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        self.parts = []
        terms = np.unique(slots, return_inverse=True)[1]
        first = np.searchsorted(owner, np.arange(self.documents + 1))
        sizes = np.bincount(terms)
        common = np.flatnonzero(sizes > DENSE * self.documents)
        row = np.full(len(sizes), -1)
        row[common] = np.arange(len(common))
        dense = np.zeros((len(common), self.documents), dtype=np.float32)
        told = row[terms] >= 0
        dense[row[terms[told]], owner[told]] = weight[told]
        order = np.argsort(terms, kind="stable")
        posted, weights = owner[order], weight[order]
        begins = np.r_[0, np.cumsum(sizes)]

        def ranked(document: int) -> Iterator[int]:
            own = terms[first[document] : first[document + 1]]
            score = dense[row[own[row[own] >= 0]]].sum(axis=0, dtype=np.float64)
            rare = own[(row[own] < 0) & (sizes[own] > 1)]
            low, size = begins[rare], sizes[rare]
            place = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
            score += np.bincount(posted[place], weights=weights[place], minlength=self.documents)
            near = np.flatnonzero(score)
            least = -np.partition(-score[near], SORTED)[SORTED] if len(near) > SORTED else 0
            for some in (near[score[near] > least], near[score[near] <= least]):
                yield from some[np.argsort(-score[some], kind="stable")].tolist()

        return ranked


def fill(sizes: list[int], ranked, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, window, offset)`` that fill windows one after another."""
    used = np.zeros(len(sizes), dtype=bool)
    unseen = iter(range(len(sizes)))
    window, offset, near = 0, 0, None
    document = next(unseen, None)
    while document is not None:
        used[document] = True
        start = 0
        while start < sizes[document]:
            count = min(length - offset, sizes[document] - start)
            yield document, start, count, window, offset
            start, offset = start + count, offset + count
            if offset == length:
                window, offset, near = window + 1, 0, None
        if near is None:  # this document's rest, or the document itself, seeds the window
            near = ranked(document) if offset else iter(())
        following = next((x for x in near if not used[x]), None)
        if following is None:
            following = next((x for x in unseen if not used[x]), None)
        if not offset:
            near = None
        document = following
