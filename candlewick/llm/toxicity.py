"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.shingles import shingle_sets
from candlewick.llm.tables import save
from candlewick.llm.texts import lists, text_runs

#: Labelled rows that the examples are drawn from at most, the same ones each time.
MAX_EXAMPLES = 10_000
#: Word beginnings that the examples are compared by at most. On each, the labels must differ
#: clearly (chi-squared with one degree of freedom), and most examples with it are toxic.
MAX_TERMS, LEAST_CHI, LEAST_RATE = 2000, 40.0, 0.8
#: Lengths of word beginnings in bytes: inflected forms share the shorter ones.
STEM_BYTES = (4, 5, 6, 7, 8)
NEIGHBOURS = 10
#: Examples in a block of the index.
BLOCK = 64
#: Votes at the overall rate of toxic text that join those of the neighbours.
PRIOR_VOTES = 0.5

_LETTERS = np.zeros(256, dtype=np.uint64)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def stems(
    data: np.ndarray, offsets: np.ndarray, terms: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, stem and count of each distinct stem of each text, or of those in ``terms``.

    A word is a run of letters; all characters outside ASCII count as letters. Its stems are
    its beginnings of each length in ``STEM_BYTES``, lower-cased, as numbers; a word
    shorter than the least length is its own stem.
    """
    if not len(data):
        return (np.empty(0, dtype=np.int64),) * 3
    codes = _LETTERS[data]
    # Capitals among the two-byte Latin letters stand 32 below their small letters.
    capital = (codes[1:] >= 0x80) & (codes[1:] <= 0x9E) & (codes[:-1] == 0xC3)
    codes[1:][capital] += np.uint64(32)
    begins = np.ones(len(data), dtype=bool)
    begins[1:] = codes[:-1] == 0
    begins[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(begins & (codes > 0))
    owner = np.searchsorted(offsets, starts, side="right") - 1
    limit = offsets[owner + 1]
    stem, found = codes[starts], []
    for length in range(2, STEM_BYTES[-1] + 1):
        at = np.minimum(starts + length - 1, len(data) - 1)
        inside = (starts + length - 1 < limit) & (codes[at] > 0)
        if length > STEM_BYTES[0]:  # only longer words have this stem
            starts, owner, limit, stem, at = (x[inside] for x in (starts, owner, limit, stem, at))
            stem = stem << np.uint64(8) | codes[at]
        else:
            stem = np.where(inside, stem << np.uint64(8) | codes[at], stem)
            # A word that has ended stays ended, as its next byte is no letter.
            limit = np.where(inside, limit, 0)
        if length in STEM_BYTES:
            told = np.ones(len(stem), dtype=bool) if terms is None else _among(stem.view(np.int64), terms)
            found.append((owner[told], stem.view(np.int64)[told]))
        if length == STEM_BYTES[0]:
            whole = limit > 0
            starts, owner, limit, stem = (x[whole] for x in (starts, owner, limit, stem))
    owner, stem = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((stem, owner))
    owner, stem = owner[order], stem[order]
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (stem[1:] != stem[:-1])][: len(stem)])
    return owner[new], stem[new], np.diff(np.r_[new, len(stem)])


def _among(values: np.ndarray, terms: np.ndarray) -> np.ndarray:
    return terms[np.minimum(np.searchsorted(terms, values), len(terms) - 1)] == values


@dataclass
class Examples:
    """A block-max inverted index of unit TF-IDF vectors.

    Examples are sorted by their strongest term and cut into blocks; ``most`` holds each
    term's highest weight in each block, which bounds the cosine of all its examples.
    """

    ids: list
    labels: np.ndarray
    weights: np.ndarray  # example x term
    most: np.ndarray  # block x term

    @classmethod
    def build(cls, ids: list, labels: np.ndarray, weights: np.ndarray) -> Examples:
        """Index unit vectors given as rows of a matrix."""
        order = np.lexsort((np.arange(len(ids)), weights.argmax(axis=1))) if len(ids) else np.arange(0)
        weights = weights[order]
        blocks = [weights[i : i + BLOCK].max(axis=0) for i in range(0, len(ids), BLOCK)]
        most = np.array(blocks).reshape(-1, weights.shape[1])
        return cls([ids[i] for i in order], labels[order], weights, most)

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``NEIGHBOURS`` examples with the highest cosine above zero, and those cosines.

        Blocks are read from the highest bound down until no bound exceeds the last place.
        """
        bounds = self.most[:, terms] @ weights
        found, cosines = np.empty(0, dtype=np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found) == NEIGHBOURS and bounds[block] < cosines[-1] - 1e-9:
                break
            rows = np.arange(block * BLOCK, min((block + 1) * BLOCK, len(self.ids)))
            found = np.r_[found, rows]
            cosines = np.r_[cosines, self.weights[rows[:, None], terms] @ weights]
            best = np.lexsort((found, -cosines))[:NEIGHBOURS]
            found, cosines = found[best], cosines[best]
        return found[cosines > 0], cosines[cosines > 0]


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column | None = None,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> DataFrame:
    """Score whole texts from 0 to 1 by the labels of their nearest examples.

    ``labels`` has the keys of labelled documents and their label (0 or 1); ``learn`` picks the
    rows to learn from. At most ``MAX_EXAMPLES`` of them, by a hash of the key, become
    examples. The terms are the word beginnings on which their labels differ; document
    frequencies count all of ``docs``.

    The nearest examples vote with their squared cosine as weight, together with a few
    votes at the rate of toxic examples among those without any term. Returns the key,
    ``score``, and ``evidence`` (array<struct<key, cosine, label>>, the voters, nearest first).

    Texts without any of the terms, null and empty ones included, get that base rate.
    Null labels and keys teach nothing; without examples every score is 0.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    usable = labels if learn is None else labels.where(learn)
    chosen = (
        usable.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
        .where("id is not null and label is not null")
        .orderBy(F.xxhash64("id"), "label")
        .limit(MAX_EXAMPLES)
    )
    labelled = rows.join(F.broadcast(chosen), "id").mapInArrow(
        _stemmed("label", copies=True), _fields(id_type, "label int", "least bigint")
    )
    # Copies with small changes mostly share the least of their shingles; one of them teaches.
    single = labelled.groupBy("least").agg(F.min_by(F.struct(*labelled.columns), F.struct("id", "label")).alias("x"))
    examples = save(single.select("x.*"), "examples")
    terms = _telling_terms(examples)
    if len(terms) == 0:
        rate = examples.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        none = F.array().cast(f"array<struct<id:{id_type},cosine:double,label:int>>")
        return rows.select(F.col("id").alias(key), F.lit(rate).alias("score"), none.alias("evidence"))

    shared = save(rows.mapInArrow(_stemmed(terms=terms), _fields(id_type)), "document-terms")
    counted = shared.select(F.explode("stems").alias("stem")).groupBy("stem").count().toArrow()
    with_term = np.ones(len(terms))
    with_term[np.searchsorted(terms, counted["stem"].to_numpy())] += counted["count"].to_numpy()
    rarity = np.log((1 + shared.count()) / with_term) + 1

    known = shared.join(examples.select("id", "label"), "id").orderBy("id").toArrow()
    weights = np.zeros((len(known), len(terms)), dtype=np.float32)
    pairs = zip(known["stems"].to_pylist(), known["counts"].to_pylist(), strict=True)
    for row, (own, counts) in enumerate(pairs):
        place, value = _weighted(np.array(own, dtype=np.int64), np.array(counts), terms, rarity)
        weights[row, place] = value
    told = weights.any(axis=1)
    verdicts, names = known["label"].to_numpy(), np.array(known["id"].to_pylist(), dtype=object)
    base = (verdicts[~told].sum() + 0.5 * verdicts.mean()) / ((~told).sum() + 0.5)
    index = Examples.build(names[told].tolist(), verdicts[told], weights[told])
    sent = docs.sparkSession.sparkContext.broadcast((index, terms, rarity, float(base)))
    return shared.mapInArrow(
        _voted(sent), f"id {id_type}, score double, evidence array<struct<id:{id_type},cosine:double,label:int>>"
    ).withColumnRenamed("id", key)


def _fields(id_type: str, *more: str) -> str:
    return ", ".join([f"id {id_type}", *more, "stems array<bigint>", "counts array<bigint>"])


def _stemmed(*others: str, terms: np.ndarray | None = None, copies: bool = False):
    """Each text's stems with their counts; with ``copies``, also the least of its shingles."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_runs(batch):
                owner, stem, counts = stems(data, offsets, terms)
                sizes = np.bincount(owner, minlength=len(offsets) - 1)
                columns = {x: part.column(x) for x in ("id", *others)}
                if copies:
                    sets = shingle_sets(data, offsets, 5)
                    columns["least"] = pa.array([int(x[0] >> np.uint64(1)) if len(x) else -1 for x in sets])
                columns |= {"stems": lists(stem, sizes), "counts": lists(counts, sizes)}
                yield pa.RecordBatch.from_pydict(columns)

    return found


def _telling_terms(examples: DataFrame) -> np.ndarray:
    """The sorted stems whose presence differs most clearly between the labels."""
    size, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < size:
        return np.empty(0, dtype=np.int64)
    have = examples.select("label", F.explode("stems").alias("stem")).groupBy("stem").agg(
        F.count("*").cast("double").alias("n"), F.sum("label").cast("double").alias("t")
    )
    gap = F.col("t") * size - F.col("n") * toxic
    chi = gap * gap * size / (F.col("n") * (size - F.col("n")) * (float(toxic) * (size - toxic)))
    most = have.where((F.col("n") < size) & (F.col("t") >= LEAST_RATE * F.col("n")))
    best = most.select("stem", chi.alias("chi")).where(F.col("chi") >= LEAST_CHI)
    chosen = best.orderBy(F.desc("chi"), "stem").limit(MAX_TERMS).collect()
    return np.sort(np.array([x["stem"] for x in chosen], dtype=np.int64))


def _weighted(
    own: np.ndarray, counts: np.ndarray, terms: np.ndarray, rarity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Places among the terms, and weights of unit length."""
    told = _among(own, terms)
    place = np.searchsorted(terms, own[told])
    value = (1 + np.log(counts[told])) * rarity[place]
    return place, value / (np.linalg.norm(value) or 1)


def _voted(sent):
    """Each document's score and evidence from its stems."""

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, terms, rarity, base = sent.value
        seen: dict[tuple, tuple[float, list]] = {}
        for batch in batches:
            scores, evidence = [], []
            pairs = zip(batch.column("stems").to_pylist(), batch.column("counts").to_pylist(), strict=True)
            for own, counts in pairs:
                case = (*own, *counts)
                if case not in seen:
                    if len(seen) > 100_000:
                        seen.clear()
                    place, value = _weighted(np.array(own, dtype=np.int64), np.array(counts), terms, rarity)
                    found, cosines = index.nearest(place, value)
                    votes = cosines**2
                    score = (votes @ index.labels[found] + PRIOR_VOTES * base) / (votes.sum() + PRIOR_VOTES)
                    voters = [
                        {"id": index.ids[i], "cosine": float(c), "label": int(index.labels[i])}
                        for i, c in zip(found, cosines, strict=True)
                    ]
                    seen[case] = min(1.0, max(0.0, float(score))), voters
                score, voters = seen[case]
                scores.append(score)
                evidence.append(voters)
            kind = pa.struct([("id", batch.column("id").type), ("cosine", pa.float64()), ("label", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(scores, type=pa.float64()), pa.array(evidence, type=pa.list_(kind))],
                names=["id", "score", "evidence"],
            )

    return voted
