"""Removal of repeated passages by content-defined chunks with a gear rolling hash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import save
from candlewick.llm.texts import BLANK, BYTE_VALUES, span_hashes, text_runs

#: One in so many words begins a chunk.
CHUNK_WORDS = 3
#: Text without blanks for this many bytes, as Chinese or Thai is written, is cut between
#: characters: one in ``CHUNK_CHARACTERS`` begins a chunk.
UNSPACED_BYTES = 32
CHUNK_CHARACTERS = 16
#: Bytes after which a stretch without a cut is cut all the same.
LONGEST = 512
#: Chunks go where this many bytes or more of them stand in the same row in one earlier place.
PASSAGE_BYTES = 120

_GEAR = np.random.default_rng(5).integers(0, 1 << 16, 256, dtype=np.uint16)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks begin: at each text's start, and where the text itself says so.

    The gear hash shifts by one bit a byte, so 16 bits hold the last 16 bytes. A word begins a
    chunk if the hash of what stands before it is small. An insertion moves the following
    cuts along with the text. Where no blank stands for ``UNSPACED_BYTES``, characters take
    the place of words.
    """
    gear = _GEAR[data]
    for step in (1, 2, 4, 8):
        gear[step:] += gear[:-step] << np.uint16(step)
    blank = BLANK[data]
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = blank[:-1] & ~blank[1:] & (gear[:-1] < (1 << 16) // CHUNK_WORDS)
    begins = offsets[offsets < len(data)]
    places = _unspaced(data, blank, begins)
    cut[places] = gear[places - 1] < (1 << 16) // CHUNK_CHARACTERS
    cut[begins] = True
    starts = np.flatnonzero(cut)
    lengths = np.diff(np.r_[starts, len(data)])
    long = np.flatnonzero(lengths > LONGEST)
    if len(long):
        more = np.concatenate([np.arange(starts[i] + LONGEST, starts[i] + lengths[i], LONGEST) for i in long])
        inside = (data[more] & 0xC0) == 0x80
        while inside.any():  # not inside a character
            more[inside] -= 1
            inside = (data[more] & 0xC0) == 0x80
        starts = np.union1d(starts, more)
    return starts


def _unspaced(data: np.ndarray, blank: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """First bytes of the characters that have no blank in the ``UNSPACED_BYTES`` before them."""
    edge = blank.copy()
    edge[begins] = True
    edges = np.flatnonzero(edge)
    rest = np.diff(np.r_[edges, len(data)]) - UNSPACED_BYTES - 1
    edges, rest = edges[rest > 0], rest[rest > 0]
    ramp = np.arange(rest.sum()) - np.repeat(np.cumsum(rest) - rest, rest)
    places = np.repeat(edges + UNSPACED_BYTES + 1, rest) + ramp
    return places[(data[places] & 0xC0) != 0x80]


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove passages that stand in a document with a smaller key, or earlier in the same one.

    Texts are cut into chunks of about three words by their content, so equal passages have
    equal chunks wherever they stand. Looked up are the shortest rows of chunks of at least
    ``PASSAGE_BYTES``, from each chunk on and up to each chunk. A row goes if it stands as a
    whole in a document with a smaller key or earlier in its own, so common phrases
    that never stood together stay. Up to a chunk at each end of a passage can stay.

    Returns the rows with all their columns, the text without repeats, and
    ``removed_passages`` (array<struct<start, length>>, in characters of the original text).

    A null text stays null; rows with a null key are only compared with themselves. Rows that
    share a key count as one document. Column names that begin with two underscores
    are reserved. ``docs`` is read twice.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_runs(batch):
                starts = chunk_starts(data, offsets)
                first, last, owner = _rows(starts, offsets)
                digests = _digests(data, starts, first, last)
                order = np.lexsort((digests, owner))
                own, digest = owner[order], digests[order]
                new = np.ones(len(own), dtype=bool)
                new[1:] = (own[1:] != own[:-1]) | (digest[1:] != digest[:-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(own[new])), pa.array(digest[new])], names=["id", "digest"]
                )

    passages = rows.where("id is not null").mapInArrow(chunked, f"id {id_type}, digest bigint")
    shared = save(
        passages.groupBy("digest")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last")
        .drop("last"),
        "shared-passages",
    )
    repeats = (
        passages.join(shared, "digest")
        .where("id > first")
        .groupBy(F.col("id").alias("__id"))
        .agg(F.collect_set("digest").alias("__repeats"))
    )
    names = docs.columns
    kept = docs.join(save(repeats, "repeats"), docs[key] == F.col("__id"), "left").drop("__id")
    schema = kept.withColumn("removed_passages", F.lit(None).cast("array<struct<start:int,length:int>>"))
    return kept.mapInArrow(_without(text), schema.drop("__repeats").schema).select(
        *names, *([] if "removed_passages" in names else ["removed_passages"])
    )


def _rows(starts: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First chunk, chunk after the last one, and text of each row of chunks to look up.

    Any longer row is covered by those inside it. They are in the order of the texts, and rows
    of equal content in the order of their places.
    """
    ends = np.r_[starts, offsets[-1]][1:]
    text = np.searchsorted(offsets, starts, side="right") - 1
    chunk = np.arange(len(starts))
    upto = np.searchsorted(ends, starts + PASSAGE_BYTES)
    since = np.searchsorted(starts, ends - PASSAGE_BYTES, side="right") - 1
    onward = upto < np.searchsorted(starts, offsets[1:])[text]
    back = (since >= np.searchsorted(starts, offsets[:-1])[text]) & (upto[since] != chunk)
    first = np.r_[chunk[onward], since[back]]
    last = np.r_[upto[onward], chunk[back]] + 1
    order = np.argsort(text[first], kind="stable")
    return first[order], last[order], text[first[order]]


def _digests(data: np.ndarray, starts: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return span_hashes(data, starts, first, last, BYTE_VALUES).view(np.int64)


def _without(text: str):
    """Cut the repeated passages out of each text."""

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_runs(batch, text):
                starts = chunk_starts(data, offsets)
                edges = np.r_[starts, len(data)]
                begin, end, owner = _rows(starts, offsets)
                digests = _digests(data, starts, begin, end)
                first = np.searchsorted(owner, np.arange(len(offsets)))
                texts = part.column(text).to_pylist()
                repeats = part.column("__repeats")
                spans, counts = [], np.zeros(len(texts), dtype=np.int64)
                for i, (low, high) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
                    if low == high:
                        continue
                    own = digests[low:high]
                    _, earliest = np.unique(own, return_index=True)
                    repeat = np.ones(high - low, dtype=bool)
                    repeat[earliest] = False
                    if repeats[i].is_valid:
                        repeat |= np.isin(own, repeats[i].values.to_numpy())
                    if not repeat.any():
                        continue
                    rows = edges[begin[low:high][repeat]], edges[end[low:high][repeat]]
                    raw = data[offsets[i] : offsets[i + 1]].tobytes()
                    texts[i], found = _cut(raw, _joined(*(x - offsets[i] for x in rows)))
                    spans += found
                    counts[i] = len(found)
                kind = pa.struct([("start", pa.int32()), ("length", pa.int32())])
                ends_at = pa.array(np.r_[0, np.cumsum(counts)], type=pa.int32())
                columns = {x: part.column(x) for x in part.schema.names if x != "__repeats"}
                columns[text] = pa.array(texts, type=part.column(text).type)
                columns["removed_passages"] = pa.ListArray.from_arrays(ends_at, pa.array(spans, type=kind))
                yield pa.RecordBatch.from_pydict(columns)

    return cleaned


def _joined(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges that these ranges cover, with those that overlap or touch as one."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    return list(zip(starts[np.r_[0, new]].tolist(), ends[np.r_[new - 1, -1]].tolist(), strict=True))


def _cut(raw: bytes, passages: list[tuple[int, int]]) -> tuple[str, list[dict[str, int]]]:
    """The text without these byte ranges, and the ranges in characters."""
    left, found, at, place = [], [], 0, 0
    for low, high in passages:
        before, removed = raw[at:low].decode(), len(raw[low:high].decode())
        left.append(before)
        place += len(before)
        found.append({"start": place, "length": removed})
        at, place = high, place + removed
    return "".join([*left, raw[at:].decode()]), found
