"""Text quality by the perplexity of a modified Kneser-Ney model trained on trusted text.

The model is a table of character grams that grows with the text. Documents meet it in a join:
each block of them asks for the grams that it holds, and gets their probabilities back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import save
from candlewick.llm.texts import text_runs

#: Characters of a gram. Each is a 16-bit unit of UTF-16, so that a gram fits in a long.
ORDER = 4
#: Units that stand before a text.
START = bytes(2 * (ORDER - 1))
#: Text that is scored together. Larger blocks ask for fewer grams in all.
BLOCK_BYTES = 1 << 24
#: The share of a language's trusted texts that the highest perplexity that is kept would keep.
QUANTILE = 0.999
#: How much higher a text's perplexity may be: the trusted texts have trained the model.
SLACK = 1.05
#: Symbols of average trusted text added to each text, so that a few odd words don't decide.
PRIOR_SYMBOLS = 200


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grams that end at each character, and where each text's grams begin."""
    whole, ends = data.tobytes(), offsets.tolist()
    texts = [
        START + whole[first:last].decode("utf-8", "replace").encode("utf-16-le")
        for first, last in zip(ends[:-1], ends[1:], strict=True)
    ]
    after = np.cumsum([len(x) // 2 for x in texts])
    units = np.frombuffer(b"".join(texts), dtype=np.uint16).astype(np.uint64)
    count = len(units) - ORDER + 1
    grams = np.zeros(count, dtype=np.uint64)
    for place in range(ORDER):
        grams = grams << np.uint64(16) | units[place : place + count]
    # Grams that begin in one text and end in the next are none.
    inside = np.ones(len(units), dtype=bool)
    inside[(after[:, None] - np.arange(1, ORDER)).ravel()] = False
    begins = np.r_[0, after - (ORDER - 1) * np.arange(1, len(after) + 1)]
    return grams[inside[:count]].view(np.int64), begins


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct grams with the sum of their counts."""
    if not len(grams):
        return grams, counts
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    return grams[first], np.add.reduceat(counts[order], first)


def train(texts: DataFrame, text: str = "text", trusted: str = "trusted") -> DataFrame:
    """``gram`` and ``bits``: what the last character of each gram in any text costs.

    Only rows whose ``trusted`` is true train the model. The grams of the others have their
    probabilities from shorter grams, so that a join finds every gram of ``texts``.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for batch in batches:
            for part, data, offsets in text_runs(batch, text):
                grams, begins = _grams(data, offsets)
                learned = part.column(trusted).to_numpy(zero_copy_only=False).astype(np.int64)
                some = _summed(grams, np.repeat(learned, np.diff(begins)))
                found, n = _summed(np.r_[found, some[0]], np.r_[n, some[1]])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["gram", "n"])

    counts = texts.select(text, trusted).mapInArrow(counted, "gram bigint, n bigint")
    return _kneser_ney(save(counts.groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts"))


def _ending(length: int) -> Column:
    """The last characters of a gram."""
    return F.col("gram").bitwiseAND(F.lit((1 << 16 * length) - 1))


def _kneser_ney(counts: DataFrame) -> DataFrame:
    """Interpolated modified Kneser-Ney over all orders.

    The highest order uses the counts; a lower one counts the different characters that stand
    before a gram. Each order takes one of three discounts from a count, by its size, and
    gives what it takes to the order below.
    """
    levels = [counts]
    for length in range(ORDER - 1, 0, -1):
        shorter = levels[-1].groupBy(_ending(length).alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n"))
        levels.append(save(shorter, "gram-counts"))
    chances = None
    for length, level in enumerate(reversed(levels), 1):
        sizes = level.agg(F.count("*"), *[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first()
        ones, twos, threes, fours = (max(1, x) for x in sizes[1:])
        share = ones / (ones + 2 * twos)
        taken = [1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes]
        discounts = [0.0, *(float(min(max(x, 0.1), most)) for most, x in enumerate(taken, 1))]
        discount = F.get(F.array(*map(F.lit, discounts)), F.least("n", F.lit(3)).cast("int"))
        # A window holds the grams with the same beginning: one for each last character at most.
        same = Window.partitionBy(F.shiftrightunsigned("gram", 16))
        whole = F.sum("n").over(same)
        own = F.when(whole > 0, (F.col("n") - discount) / whole).otherwise(0.0)
        rest = F.when(whole > 0, F.sum(discount).over(same) / whole).otherwise(1.0)
        level = level.select("gram", own.alias("own"), rest.alias("rest"))
        if chances is None:
            lower = F.lit(1 / max(1, sizes[0]))
        else:
            level = level.withColumn("ending", _ending(length - 1)).join(chances, "ending")
            lower = F.col("chance")
        chances = level.select(F.col("gram").alias("ending"), (F.col("own") + F.col("rest") * lower).alias("chance"))
    return save(chances.select(F.col("ending").alias("gram"), F.log2("chance").alias("bits")), "gram-bits")


def perplexities(docs: DataFrame, model: DataFrame, key: str, text: str, *others: str) -> DataFrame:
    """``key``, the other columns named, and ``bits`` (total) and ``symbols`` of each text.

    ``model`` has to know every gram of the texts, see :func:`train`.
    """
    names = list(dict.fromkeys([key, *others]))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    block = F.pmod(F.xxhash64(key, text), F.lit(size // BLOCK_BYTES + 1)).alias("_block")
    # Both uses of these rows read one shuffle.
    placed = docs.select(*dict.fromkeys([*names, text]), block).groupBy("_block")
    fields = [f"`{x.name}` {x.dataType.simpleString()}" for x in docs.select(*names).schema]

    def asked(rows: pa.Table) -> pa.Table:
        found = np.empty(0, dtype=np.int64)
        for batch in rows.to_batches():
            for _, data, offsets in text_runs(batch, text):
                found = np.sort(np.r_[found, _grams(data, offsets)[0]])
                found = found[np.r_[True, found[1:] != found[:-1]][: len(found)]]
        return pa.table({"_block": pa.repeat(rows["_block"][0], len(found)), "gram": found})

    def scored(rows: pa.Table, answers: pa.Table) -> pa.Table:
        known, bits = answers["gram"].to_numpy(), answers["bits"].to_numpy()
        order = np.argsort(known)
        known, bits = known[order], bits[order]
        parts = []
        for batch in rows.to_batches():
            for part, data, offsets in text_runs(batch, text):
                grams, begins = _grams(data, offsets)
                sums = np.r_[0, np.cumsum(bits[np.searchsorted(known, grams)])]
                columns = [part.column(x) for x in names]
                totals = [pa.array(-np.diff(sums[begins])), pa.array(np.diff(begins))]
                parts.append(pa.RecordBatch.from_arrays([*columns, *totals], names=[*names, "bits", "symbols"]))
        return pa.Table.from_batches(parts)

    answers = placed.applyInArrow(asked, "_block bigint, gram bigint").join(model, "gram")
    return placed.cogroup(answers.select("_block", "gram", "bits").groupBy("_block")).applyInArrow(
        scored, ", ".join([*fields, "bits double", "symbols bigint"])
    )


def text_quality(
    docs: DataFrame,
    trusted: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    others: Sequence[str] = (),
) -> DataFrame:
    """Judge documents by how well a model of trusted text predicts them.

    ``trusted`` has the keys of trusted documents, all of which train the model. Returns
    the key, ``lang``, ``perplexity`` (double, per character, null for texts without any) and
    ``kept`` (boolean): the perplexity, with some average text added, is at most ``SLACK`` times
    the ``QUANTILE`` of its language's trusted texts. Each row has its own verdict, whether
    its key is null or repeated; ``others`` are further columns to return with it.

    Languages (null included) without trusted texts take the quantile of all trusted
    texts. Null and empty texts are not kept. Without any trusted text there is nothing to
    compare with, and every text that isn't empty is kept. ``docs`` is read three times.
    """
    names = trusted.select(key).where(F.col(key).isNotNull()).distinct()
    marked = docs.select(key, text).join(names.withColumn("trusted", F.lit(True)), key, "left")
    model = train(marked.select(text, F.coalesce("trusted", F.lit(False)).alias("_trusted")), text, "_trusted")
    scored = save(perplexities(docs, model, key, text, lang, *others), "perplexities")
    known = scored.join(names, key, "left_semi").where("symbols > 0")
    average = known.agg(F.sum("bits") / F.sum("symbols")).first()[0] or 0.0
    value = F.pow(
        2.0, (F.col("bits") + PRIOR_SYMBOLS * average) / (F.col("symbols") + PRIOR_SYMBOLS)
    )
    highest = F.percentile_approx(value, QUANTILE, F.lit(10_000))
    limits = known.groupBy(F.col(lang).alias("of")).agg(highest.alias("own"))
    every = F.lit(known.agg(highest).first()[0]).cast("double")
    fits = F.coalesce(value <= SLACK * F.coalesce("own", every), F.lit(True)) & (F.col("symbols") > 0)
    return (
        scored.join(F.broadcast(limits), F.col(lang).eqNullSafe(F.col("of")), "left")
        .select(
            key,
            lang,
            *others,
            F.when(F.col("symbols") > 0, F.pow(2.0, F.col("bits") / F.col("symbols"))).alias("perplexity"),
            fits.alias("kept"),
        )
    )
