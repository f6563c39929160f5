"""Score texts with an n-gram model smoothed by deleted interpolation.

The probability of a token is a mixture of its maximum-likelihood estimates
after no, one, ... previous tokens and of a uniform share.  Weights depend on
how often the context was seen and are learned by expectation-maximisation on
documents deleted from the counts; the final counts cover all of them.

Counts grow with the corpus, so no task holds all of them.  Documents are
dealt into blocks of bounded text.  A block sends its distinct n-grams, with
their counts in it, to the task that owns their hash; the owner adds up all
blocks and answers each with the totals alone, in the order it was asked.  An
n-gram is sent once for a block however often it occurs there, so a frequent
one is no hot key.  A block writes to ``FAN`` owners at most.  With more blocks
than that, an owner only merges the messages of ``FAN`` blocks, splits what it
has between owners of its own and passes their answers on, so the number of
messages grows with the corpus and no task gets more than about a block's worth.

All of it is one query: counts, weights and scores share the shuffled texts
and messages, and nothing but the number of blocks is computed beforehand.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import MIX, coded_words, hashes, slices

ORDER = 2
BLOCK_BYTES = 12 << 20
FAN = 128
DELETED = 10  # one in so many learned documents is left out of the counts that weights are fitted on
BUCKETS = 16  # of a context's count, by powers of two
STEPS = 4  # histogram bins for each doubling of an estimate
NEVER = -10_000  # bin of an estimate of zero
ROUNDS = 50
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
ONE = np.uint64(1)

SCORED, KEPT, HELD = 0, 1, 2  # roles of a document
COUNTS = "owner int, block int, n int, grams binary, kept binary, held binary"
TOTALS = "owner int, block int, n int, kept binary, held binary"
SUMS = "distinct long, tokens long, distinct_kept long, tokens_kept long"


class Grams(NamedTuple):
    """N-grams of one order that end at each place; the lowest bit marks single tokens."""

    distinct: np.ndarray
    place: np.ndarray  # of each token's n-gram in ``distinct``, -1 where the text is too short
    kept: np.ndarray
    held: np.ndarray


class Block(NamedTuple):
    doc: np.ndarray  # row of each token, with a start mark before and an end mark after each text
    token: np.ndarray
    grams: list[Grams]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    docs, tokens, base = [], [], 0
    for part in slices(texts):
        words = coded_words(part)
        rows = np.arange(len(part))
        doc = np.concatenate([rows, words.doc, rows])
        token = np.concatenate([np.full(len(part), START), hashes(words.vocabulary)[words.code], np.full(len(part), END)])
        order = np.argsort(doc, kind="stable")
        docs.append((doc[order] + base).astype(np.int32))
        tokens.append(token[order])
        base += len(part)
    return np.concatenate([np.zeros(0, np.int32), *docs]), np.concatenate([np.zeros(0, np.uint64), *tokens])


def _block(texts: pa.ChunkedArray, role: np.ndarray, order: int) -> Block:
    doc, token = _tokens(texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0))
    grams, gram, whole = [], token, np.ones(len(token), dtype=bool)
    part = role[doc]
    for n in range(1, order + 1):
        if n > 1:
            before = np.concatenate([gram[:1], gram[:-1]])
            whole = np.concatenate([[False], whole[:-1] & (doc[1:] == doc[:-1])])[: len(token)]
            gram = before * MIX + token
        marked = (gram | ONE) if n == 1 else (gram & ~ONE)
        distinct, place = np.unique(marked[whole], return_inverse=True)
        count = lambda r: np.bincount(place[part[whole] == r], minlength=len(distinct)).astype(np.int32)
        at = np.full(len(token), -1, dtype=np.int32)
        at[whole] = place
        grams.append(Grams(distinct, at, count(KEPT), count(HELD)))
    return Block(doc, token, grams)


def _packed(values: np.ndarray) -> bytes:
    """Numbers as compressed planes of equal bytes, the high ones of which are mostly zero."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(kind).ravel()


def _parts(sizes: np.ndarray) -> list[slice]:
    ends = np.cumsum(sizes).tolist()
    return [slice(a, b) for a, b in zip([0, *ends], ends)]


def _counts(messages: pa.Table, name: str) -> np.ndarray:
    packed = zip(messages[name].to_pylist(), messages["n"].to_pylist())
    return np.concatenate([np.zeros(0, np.int64), *(_unpacked(x, n, np.int64) for x, n in packed)])


def _grams(messages: pa.Table) -> np.ndarray:
    packed = zip(messages["grams"].to_pylist(), messages["n"].to_pylist())
    parts = (np.cumsum(_unpacked(x, n, np.uint64), dtype=np.uint64) for x, n in packed)
    return np.concatenate([np.zeros(0, np.uint64), *parts])


class Split(NamedTuple):
    """How n-grams are split between owners: into ``width`` parts by their hash, of which ``used`` was used before."""

    width: int
    used: int = 1

    def parts(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Part of each n-gram, and the order in which they are sent."""
        part = ((grams >> ONE) // np.uint64(self.used) % np.uint64(self.width)).astype(np.int32)
        return part, np.argsort(part, kind="stable")


def _messages(grams: np.ndarray, kept: np.ndarray, held: np.ndarray, split: Split, owner: int, block: int) -> pa.Table:
    """N-grams with their counts for each part that has any; the parts of ``owner`` are numbered from its own number."""
    part, sending = split.parts(grams)
    present, sizes = np.unique(part, return_counts=True)
    own = [sending[p] for p in _parts(sizes)]
    return pa.table({
        "owner": pa.array(owner * split.width + present, pa.int32()), "block": pa.array([block] * len(present), pa.int32()),
        "n": pa.array(sizes, pa.int32()),
        "grams": pa.array([_packed(np.diff(grams[p], prepend=np.uint64(0))) for p in own], pa.binary()),
        "kept": pa.array([_packed(kept[p].astype(np.int64)) for p in own], pa.binary()),
        "held": pa.array([_packed(held[p].astype(np.int64)) for p in own], pa.binary()),
    })


def _all(grams: list[Grams], field: str) -> np.ndarray:
    return np.concatenate([getattr(g, field) for g in grams])


def _send(docs: pa.Table, order: int, split: Split) -> pa.Table:
    """The distinct n-grams of a block with their counts in it, for each owner."""
    grams = _block(docs["text"], np.asarray(docs["role"]), order).grams
    return _messages(_all(grams, "distinct"), _all(grams, "kept"), _all(grams, "held"), split, 0, docs["block"][0].as_py())


def _added(sent: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct n-grams of all messages, the place of each one sent among them, and both counts added up."""
    distinct, place = np.unique(_grams(sent), return_inverse=True)
    # Sums of whole numbers are exact as doubles up to 2^53.
    return distinct, place, [np.bincount(place, _counts(sent, c), len(distinct)).astype(np.int64) for c in ("kept", "held")]


def _merge(sent: pa.Table, split: Split) -> pa.Table:
    """One message for each part of an owner's n-grams, instead of those of several blocks."""
    distinct, _, (kept, held) = _added(sent)
    return _messages(distinct, kept, held, split, sent["owner"][0].as_py(), sent["group"][0].as_py())


def _told(sent: pa.Table, place: np.ndarray, totals: list[np.ndarray]) -> pa.Table:
    answers, parts = sent.select(["owner", "block", "n"]), _parts(np.asarray(sent["n"]))
    for name, total in zip(("kept", "held"), totals):
        answers = answers.append_column(name, pa.array([_packed(total[place[p]]) for p in parts], pa.binary()))
    return answers


def _answer(sent: pa.Table) -> pa.Table:
    """Totals over all blocks, to each block for what it has sent."""
    _, place, totals = _added(sent)
    return _told(sent, place, totals)


def _in_order(answers: pa.Table, sending: np.ndarray) -> list[np.ndarray]:
    """Both totals for n-grams that were sent in the order ``sending``."""
    answers, totals = answers.sort_by("owner"), []
    for name in ("kept", "held"):
        total = np.empty(len(sending), dtype=np.int64)
        total[sending] = _counts(answers, name)
        totals.append(total)
    return totals


def _relay(sent: pa.Table, answers: pa.Table, split: Split) -> pa.Table:
    """The answers to a merged message, to each block that it was merged from."""
    distinct, place = np.unique(_grams(sent), return_inverse=True)
    return _told(sent, place, _in_order(answers, split.parts(distinct)[1]))


def _totalled(sent: DataFrame, blocks: int, used: int) -> tuple[DataFrame, DataFrame]:
    """Answers to all messages of ``blocks`` senders, and the last messages, in which each n-gram has one owner."""
    if blocks <= FAN:
        return sent.groupBy("owner").applyInArrow(_answer, TOTALS), sent
    groups = -(-blocks // FAN)
    split = Split(min(FAN, groups), used)
    keys = ["mine", "group"]
    grouped = sent.withColumns({"mine": F.col("owner"), "group": F.floor(F.col("block") / FAN).cast("int")}).groupBy(*keys)
    answers, last = _totalled(grouped.applyInArrow(lambda t: _merge(t, split), COUNTS), groups, used * split.width)
    mine = F.floor(F.col("owner") / split.width).cast("int")
    back = answers.withColumns({"mine": mine, "group": F.col("block")}).groupBy(*keys)
    return grouped.cogroup(back).applyInArrow(lambda m, a: _relay(m, a, split), TOTALS), last


def _sums(last: pa.Table) -> pa.Table:
    """How many single tokens an owner has, distinct and in all, with and without deleted texts."""
    distinct, _, (kept, held) = _added(last)
    single = (distinct & ONE == ONE) & (distinct != START | ONE)
    kept, total = kept[single], (kept + held)[single]
    sums = [(total > 0).sum(), total.sum(), (kept > 0).sum(), kept.sum()]
    return pa.table([pa.array([int(x)], pa.int64()) for x in sums], [field.split()[0] for field in SUMS.split(", ")])


def _with_totals(block: Block, answers: pa.Table, split: Split) -> list[Grams]:
    """The block's n-grams with counts over all blocks."""
    ends = np.cumsum([len(g.distinct) for g in block.grams])[:-1]
    totals = [np.split(x, ends) for x in _in_order(answers, split.parts(_all(block.grams, "distinct"))[1])]
    return [g._replace(kept=kept, held=held) for g, kept, held in zip(block.grams, *totals)]


def _estimates(block: Block, counts: list[np.ndarray], tokens: int, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the real tokens, each one's context bucket, and its estimates from uniform to the longest context."""
    at = np.flatnonzero(block.token != START)
    estimates, context = [np.full(len(at), 1 / (distinct + 1))], np.full(len(at), tokens, dtype=np.int64)
    for n, (g, count) in enumerate(zip(block.grams, counts)):
        if n:
            place = block.grams[n - 1].place[at - 1]
            context = np.where(place < 0, 0, counts[n - 1][place])
        place = g.place[at]
        seen = np.where(place < 0, 0, count[place]) if len(count) else np.zeros(len(at))
        estimates.append(seen / np.maximum(context, 1))
    bucket = np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)
    return at, bucket, np.stack(estimates)


class Sums(NamedTuple):
    """Distinct tokens and tokens of the learned documents, and of those not deleted."""

    distinct: int
    tokens: int
    distinct_kept: int
    tokens_kept: int


def _of_all(answers: pa.Table) -> Sums:
    return Sums(*(answers[name][0].as_py() for name in Sums._fields))


def _histogram(docs: pa.Table, answers: pa.Table, order: int, split: Split) -> pa.Table:
    """How many deleted tokens have which context bucket and estimates, in bins."""
    role, sums = np.asarray(docs["role"]), _of_all(answers)
    block = _block(docs["text"], role, order)
    grams = _with_totals(block, answers, split)
    at, bucket, estimates = _estimates(block, [g.kept for g in grams], sums.tokens_kept, sums.distinct_kept)
    mine = role[block.doc[at]] == HELD
    with np.errstate(divide="ignore"):
        bins = np.maximum(np.round(STEPS * np.log2(estimates[1:, mine])), NEVER).astype(np.int64)
    rows, n = np.unique(np.vstack([bucket[mine], bins]).T, axis=0, return_counts=True)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * (order + 1), pa.int32()), pa.array(rows.ravel()))
    return pa.table([lists, pa.array(n, pa.int64())], ["bins", "n"])


def fit_weights(bins: np.ndarray, n: np.ndarray, order: int, uniform: float) -> np.ndarray:
    """Mixture weights for each context bucket by expectation-maximisation.

    ``bins`` has a bucket and the binned estimates in each row, ``n`` how many
    tokens have them.  A bucket that no deleted token met has equal weights.
    """
    weights = np.full((BUCKETS, order + 1), 1 / (order + 1))
    if not len(n):
        return weights
    bucket, p = bins[:, 0], np.where(bins[:, 1:] == NEVER, 0, np.exp2(bins[:, 1:] / STEPS))
    p = np.concatenate([np.full((len(n), 1), uniform), p], axis=1)
    for _ in range(ROUNDS):
        share = weights[bucket] * p
        share *= (n / share.sum(axis=1))[:, None]
        total = np.stack([np.bincount(bucket, s, BUCKETS) for s in share.T], axis=1) + 1e-3
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def _score(docs: pa.Table, answers: pa.Table, order: int, split: Split) -> pa.Table:
    sums, weights = _of_all(answers), np.array(answers["weights"][0].as_py()).reshape(BUCKETS, order + 1)
    block = _block(docs["text"], np.asarray(docs["role"]), order)
    counts = [g.kept + g.held for g in _with_totals(block, answers, split)]
    at, bucket, estimates = _estimates(block, counts, sums.tokens, sums.distinct)
    seen = counts[0][block.grams[0].place[at]]
    by_doc = lambda x: np.bincount(block.doc[at], x, len(docs))
    return pa.table({
        "key": docs["key"], "learned": pc.not_equal(docs["role"], SCORED),
        "n_tokens": pa.array(by_doc(None), pa.int64()), "n_known": pa.array(by_doc(seen > 0).astype(np.int64)),
        "train_tokens": pa.array(np.full(len(docs), sums.tokens), pa.int64()),
        "base_score": pa.array(by_doc(np.log10((seen + 1) / (sums.tokens + sums.distinct + 1)))),
        "score": pa.array(by_doc(np.log10(np.einsum("it,ti->t", estimates, weights[bucket])))),
    })


def score_texts(
    docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", order: int = ORDER,
) -> DataFrame:
    """Log10 probability of every text under a model of those where ``learn`` is true.

    Returns the key, ``learned``, ``n_tokens`` (words and one end mark),
    ``n_known`` (tokens that the learned texts hold), ``train_tokens``,
    ``base_score`` (single tokens, one added to each count) and ``score``.
    Null and blank texts are an end mark alone; a null ``learn`` is false.
    """
    size = docs.agg(F.sum(F.octet_length(text) + 1)).first()[0] or 0
    blocks = max(DELETED, -(-size // BLOCK_BYTES))
    block = F.pmod(F.xxhash64(key, text), F.lit(blocks)).cast("int")
    learned = F.when(F.col("block") % DELETED == 0, HELD).otherwise(KEPT)
    dealt = docs.select(
        F.col(key).alias("key"), F.col(text).alias("text"), block.alias("block"), learn.alias("learn"),
    ).select("key", "text", "block", F.when(F.col("learn"), learned).otherwise(SCORED).alias("role"))
    split = Split(min(FAN, blocks))
    answered, last = _totalled(dealt.groupBy("block").applyInArrow(lambda t: _send(t, order, split), COUNTS), blocks, split.width)
    # One row of sums and one of weights: safe to hand to every task.
    sums = last.groupBy("owner").applyInArrow(_sums, SUMS).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in Sums._fields])
    answers = answered.crossJoin(F.broadcast(sums))

    @F.arrow_udf("array<double>")
    def weigh(tables: pa.Array, distinct: pa.Array) -> pa.Array:
        out = []
        for table, size in zip(tables, distinct.to_pylist()):
            bins = np.asarray(table.values.field("bins").flatten(), dtype=np.int64).reshape(-1, order + 1)
            n = np.asarray(table.values.field("n"), dtype=float)
            out.append(fit_weights(bins, n, order, 1 / (size + 1)).ravel())
        return pa.array(out, pa.list_(pa.float64()))

    weights = (
        dealt.where(F.col("block") % DELETED == 0).groupBy("block")
        .cogroup(answers.where(F.col("block") % DELETED == 0).groupBy("block"))
        .applyInArrow(lambda d, a: _histogram(d, a, order, split), "bins array<long>, n long")
        .groupBy("bins").agg(F.sum("n").alias("n"))
        .agg(F.collect_list(F.struct("bins", "n")).alias("table"))  # as many as there are bins
        .crossJoin(sums.select(F.col("distinct_kept").alias("size")))
        .select(weigh("table", "size").alias("weights"))
    )
    scores = dealt.groupBy("block").cogroup(answers.crossJoin(F.broadcast(weights)).groupBy("block")).applyInArrow(
        lambda d, a: _score(d, a, order, split),
        f"key {docs.schema[key].dataType.simpleString()}, learned boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double",
    )
    return scores.withColumnRenamed("key", key)
