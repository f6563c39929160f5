"""Judge web addresses by rules and, where none fits, by how their characters read.

Two Markov models predict each character of an address (host and path) from up
to four before it: one learned from accepted addresses, one from rejected ones.
The order varies by itself, as a context counts by how often it was seen, and
one never seen leaves the estimate to the shorter one.  An address is blocked
when the rejected model finds it likelier, by more than a cut for each
character, which is calibrated on addresses kept from the models.

Both models are counts in a table of fixed size, which all addresses add to and
which every task holds.  Everything is made of DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed

ORDER = 4  # characters of context at most
SLOTS = 1 << 17  # of the table of counts
CHARACTERS = 256  # equally likely when nothing was seen
STRENGTH = 2.0  # sightings of a context that weigh as much as the shorter one's estimate
CALIBRATION = 5  # one example in so many is kept from the models
STEP = 0.02  # of calibrated differences
FURTHEST = 10.0
START, END = "\x02", "\x03"
ALLOW, BLOCK = "allow", "block"

# Words that stand for unwanted sites when they are a part of a host name.
UNWANTED_WORDS = (
    "ads adult bet bets betting casino dating escort free gambling jackpot loans lottery pills poker porn replica sex "
    "slots spam tracker viagra warez xxx"
).split()


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty without a ``://`` or for null."""
    found = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(found("://([^/?#]*)"), ascii_uppercase, ascii_lowercase), found("://[^/?#]*([^?#]*)")


def ruling(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule (``rule``, ``verdict``) for a host, its parent domains and the start of a path, or null."""
    fitting = [
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*fitting, none)


def unwanted(host: Column, words: Sequence[str] = UNWANTED_WORDS) -> Column:
    """Whether a part of the host name, between dots and hyphens, is one of ``words``."""
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*[F.lit(w) for w in words]))


def _slot(gram: Column) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(SLOTS)).cast("int")


def _marked(text: Column) -> Column:
    return F.concat(F.lit(START), text, F.lit(END))


def _counts(examples: DataFrame) -> DataFrame:
    """One row: for each slot, the sightings in accepted and rejected examples, without those for calibration and in all.

    Tasks add up their own addresses first, so at most a table's worth of rows leaves each.
    """
    marked = _marked(F.concat("host", "path"))
    ends = F.sequence(F.lit(1), F.length(marked))
    slots = F.flatten(F.transform(ends, lambda i: F.transform(
        F.sequence(F.lit(0), F.least(i, F.lit(ORDER + 1))), lambda n: _slot(F.substring(marked, i - n + 1, n))
    )))
    sides = {"accepted": F.col("accepted"), "rejected": ~F.col("accepted")}
    seen = examples.select("accepted", "kept", F.explode(slots).alias("slot")).groupBy("slot").agg(
        *[F.count_if(side & ~F.col("kept")).alias(f"{name}_fit") for name, side in sides.items()],
        *[F.count_if(side).alias(name) for name, side in sides.items()],
    )
    whole = examples.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot")).join(seen, "slot", "left")
    names = [c for c in seen.columns if c != "slot"]
    rows = F.array_sort(F.collect_list(F.struct("slot", *[F.coalesce(c, F.lit(0)).alias(c) for c in names])))
    return whole.agg(rows.alias("rows")).select(*[F.col(f"rows.{c}").alias(c) for c in names])


def _difference(text: Column, accepted: Column, rejected: Column) -> Column:
    """Mean log-likelihood of a character under the rejected model minus that under the accepted one."""

    def likelihood(marked: Column, i: Column, counts: Column) -> Column:
        # Contexts that would begin before the start count as never seen.
        seen = lambda n, last: F.when(last >= n, F.get(counts, _slot(F.substring(marked, last - n + 1, F.lit(n))))).otherwise(0)
        p = F.lit(1 / CHARACTERS)
        for n in range(ORDER + 1):
            p = (seen(n + 1, i) + STRENGTH * p) / (seen(n, i - 1) + STRENGTH)
        return F.log(p)

    def of_text(marked: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(2), F.length(marked)), F.lit(0.0),
            lambda total, i: total + likelihood(marked, i, rejected) - likelihood(marked, i, accepted),
        ) / (F.length(marked) - 1)

    return F.when(text != "", F.transform(F.array(_marked(text)), of_text)[0])


def _cut(scored: DataFrame) -> DataFrame:
    """One row: the difference that best parts kept examples, by the shares of both sides on the wrong one.

    Null without rejected examples.
    """
    step = F.round(F.least(F.greatest("score", F.lit(-FURTHEST)), F.lit(FURTHEST)) / STEP)
    bins = scored.groupBy(step.alias("step")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    )
    upto, all_bins = Window.orderBy("step"), Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = lambda c: F.sum(c).over(upto) / F.nullif(F.sum(c).over(all_bins), F.lit(0))
    wrong = bins.select(
        ((F.col("step") + F.coalesce(F.lead("step").over(upto), F.col("step") + 1)) / 2 * STEP).alias("cut"),
        (share("bad") - share("good")).alias("wrong"),
    )
    return wrong.where("wrong IS NOT NULL").agg(F.min_by("cut", F.struct("wrong", "cut")).alias("cut"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """``pages`` as a struct ``row`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The models learn from all addresses that no rule blocks: rejected are
    those whose host has one of ``words``, accepted all others.  A fitting
    rule decides, else the sign of ``score`` beyond the calibrated cut.  Null
    urls and those without a host and path are allowed, as are all addresses
    when no rejected example was seen.
    """
    host, path = address(F.col(url))
    read = pages.select(F.struct(*[F.col(c) for c in pages.columns]).alias("row"), host.alias("host"), path.alias("path"))
    ruled = ruling(F.col("host"), F.col("path"), rules)
    examples = read.where((F.concat("host", "path") != "") & (F.coalesce(ruled["verdict"], F.lit(ALLOW)) == ALLOW)).select(
        "host", "path", (~unwanted(F.col("host"), words)).alias("accepted"), (F.xxhash64("row") % CALIBRATION == 0).alias("kept")
    )
    counts = checkpointed(_counts(examples))

    def scored(frame: DataFrame, accepted: str, rejected: str) -> DataFrame:
        """With the mean difference under the two models, which tasks hold once, as the result of a subquery."""
        tables = F.array(*[counts.select(name).scalar() for name in (accepted, rejected)])
        given = F.array(F.struct(F.concat("host", "path").alias("address"), F.col("tables")))
        difference = F.transform(given, lambda x: _difference(x.address, x.tables[0], x.tables[1]))[0]
        return frame.withColumn("tables", tables).withColumn("score", difference).drop("tables")

    cut = _cut(scored(examples.where("kept"), "accepted_fit", "rejected_fit"))
    judged = scored(read, "accepted", "rejected").withColumns({"ruling": ruled, "cut": cut.scalar()})
    by_score = F.when(F.col("score") > F.col("cut"), BLOCK).otherwise(ALLOW)
    return judged.select("row", "host", "path", F.col("ruling.rule").alias("rule"),
                         F.coalesce("ruling.verdict", by_score).alias("verdict"), "score")
