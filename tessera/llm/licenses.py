"""Find licence notices with ordered signature rules, in DataFrame expressions only.

A text is reduced to its words.  Only rules with a keyword among them are tried,
so most texts meet no pattern at all.  Matches are intervals of words;
one that lies inside a match of a higher rank is suppressed.  Everything
happens within a row: no shuffle, and no row depends on another.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CONFIDENCE = [1.0, 0.95, 0.8, 0.4]  # of a match, by rank
STRETCH = 1000  # words of a text whose matches are compared with each other
LONGEST = 100  # no rule matches more words
OPEN, CLOSE = "\x01", "\x02"  # mark a match; never part of a word


class Rule(NamedTuple):
    rank: int
    label: str
    keywords: list[str]  # every match holds one of them
    pattern: str


@cache
def signature_rules() -> list[Rule]:
    """The rules of ``license_rules.txt`` in order."""
    rules, rank = [], 0
    for line in files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8").splitlines():
        if heading := re.match(r"= rank (\d)", line):
            rank = int(heading[1])
        elif line and line[0] != "#":
            label, keywords, pattern = line.split(" ", 2)
            rules.append(Rule(rank, label, keywords.split("|"), f"(?<![^ ])(?:{pattern})(?![^ ])"))
    return rules


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _places(words: Column, mark: str, at_end: bool) -> Column:
    has = (lambda w: F.endswith(w, F.lit(mark))) if at_end else (lambda w: F.startswith(w, F.lit(mark)))
    return F.filter(F.transform(words, lambda w, i: F.when(has(w), i)), lambda i: i.isNotNull())


def _matches(text: Column, rule: Column) -> Column:
    """Intervals of words (``start``, ``stop``) where a rule's pattern stands."""
    marked = F.split(F.regexp_replace(text, rule.pattern, F.lit(f"{OPEN}$0{CLOSE}")), " ")
    spans = _let(marked, lambda words: _let(_places(words, CLOSE, True), lambda stops: F.transform(
        _places(words, OPEN, False),
        lambda start, i: F.struct(rule["rank"].alias("rank"), rule["label"].alias("label"),
                                  start.alias("start"), stops[i].alias("stop")),
    )))
    return F.when(F.regexp_like(text, rule.pattern), spans)


def _outranking(found: Column) -> Column:
    """Matches that lie in no match of a higher rank.

    They are compared within stretches of the text, so a very long text with
    very many notices takes time in proportion to its length.
    """

    def of_stretch(stretch: Column) -> Column:
        near = F.filter(found, lambda m: m.start.between(stretch * STRETCH - LONGEST, (stretch + 1) * STRETCH - 1))
        return _let(near, lambda near: F.filter(near, lambda m: (F.floor(m.start / STRETCH) == stretch) & ~F.exists(
            near, lambda o: (o["rank"] < m["rank"]) & (o.start <= m.start) & (o.stop >= m.stop)
        )))

    return F.flatten(F.transform(F.array_distinct(F.transform(found, lambda m: F.floor(m.start / STRETCH))), of_stretch))


def scan_licenses(docs: DataFrame, text: str = "text", to: str = "licenses") -> DataFrame:
    """``docs`` with a struct column ``to``: ``n_words`` and the array ``matches``.

    Each match has the ``rank`` and ``label`` of its rule, and ``start`` and
    ``stop``, its first and last word counted from 0.  Null and blank texts
    have no words and no matches.  A column named like ``to`` is replaced.
    """
    rules = signature_rules()
    table = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in rule._asdict().items()]) for rule in rules])
    keywords = F.array(*[F.lit(k) for k in sorted({k for rule in rules for k in rule.keywords})])
    none = F.array().cast("array<struct<rank: int, label: string, start: int, stop: int>>")

    def found(text: Column, words: Column) -> Column:
        return _let(F.array_intersect(words, keywords), lambda present: F.when(F.size(present) > 0, _let(
            F.flatten(F.filter(
                F.transform(F.filter(table, lambda r: F.arrays_overlap(present, r.keywords)), lambda r: _matches(text, r)),
                lambda spans: spans.isNotNull(),
            )),
            _outranking,
        )))

    plain = F.trim(F.lower(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BETWEEN_WORDS, " ")))
    scanned = _let(plain, lambda text: _let(
        F.filter(F.split(text, " "), lambda w: w != ""),
        lambda words: F.struct(F.size(words).cast("long").alias("n_words"),
                               F.coalesce(found(text, words), none).alias("matches")),
    ))
    return docs.withColumn(to, scanned)


def joined_labels(matches: Column) -> Column:
    """Distinct labels of matches, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")


def confidence(matches: Column) -> Column:
    """From 0 for no match to 1, by the highest rank found."""
    ranks = F.array(*[F.lit(c) for c in CONFIDENCE])
    return F.coalesce(F.get(ranks, F.array_min(F.transform(matches, lambda m: m["rank"]))), F.lit(0.0))
