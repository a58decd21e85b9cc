"""Licences and legal notices named in texts, found by ordered signature rules.

A text is searched in windows of its words. Only windows that hold a rule's keyword are matched
with the rule's regular expression. Of the matches, those inside a match of a rule that takes precedence
are dropped, so the fullest wording names the licence. All of it runs as DataFrame expressions
on single rows: nothing is shuffled, and the work for a long text grows with its length.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.license_rules import RULES

#: Words that a window owns, and those before and after them that a match may reach.
OWN, REACH = 256, 60
#: How sure a match of each grade is.
TRUST = {1: 1.0, 2: 0.9, 3: 0.6}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_FIELDS = ("keyword", "rank", "label", "trust", "pattern")
RULE = "array<struct<keyword: string, rank: int, label: string, trust: double, pattern: string>>"
HIT = "array<struct<start: int, end: int, rank: int, label: string, trust: double>>"


def parse_rules(text: str = RULES) -> list[tuple[str, int, str, float, str]]:
    """(keyword, rank, label, trust, pattern) of every rule; a lower rank takes precedence."""
    out, keyword = [], ""
    for line in text.strip().splitlines():
        if line.startswith("== "):
            keyword = line[3:]
        else:
            grade, label, pattern = line.split(" ", 2)
            out.append((int(grade), keyword, label, pattern))
    out.sort(key=lambda rule: rule[0])
    return [(k, rank, label, TRUST[grade], whole_words(pattern)) for rank, (grade, k, label, pattern) in enumerate(out)]


def whole_words(pattern: str) -> str:
    return f"(?<= )(?:{pattern})(?= )"


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def places(text: Column, pattern: Column, make) -> Column:
    """``make(first word, last word)`` for every match of ``pattern`` in a text of words between single spaces."""
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))

    def place(match: Column, i: Column) -> Column:
        before = spaces(F.array_join(F.slice(pieces, F.lit(1), i + 1), "")) + spaces(F.array_join(F.slice(found, F.lit(1), i), ""))
        return make(before - 1, before - 1 + spaces(match))

    return F.transform(found, place)


def scan_licenses(docs: DataFrame, *, phrases: dict[str, str] | None = None, text: str = "text") -> DataFrame:
    """Adds three columns to ``docs``: ``n_words``, ``licenses`` and ``phrases``.

    Words are runs of letters and digits, with ASCII letters in lower case. ``licenses`` lists matches of the rules
    in :mod:`emporia.llm.license_rules` as (start, end, label, trust), in words from 0; a match within that of a rule
    that takes precedence is left out. ``phrases`` lists every place where the words of a key of the argument
    ``phrases`` stand, as (start, label), whatever else matches there. NULL and empty texts have no words
    and empty lists; repeated rows are searched each. Columns of ``docs`` with one of the three names are replaced."""
    rules = parse_rules()
    wanted = [(p.split(" ")[0], -1, label, 1.0, whole_words(re.escape(p).replace("\\ ", " "))) for p, label in (phrases or {}).items()]
    # One JSON literal, which Spark turns into a constant, stands for thousands of small ones.
    known = F.from_json(F.lit(json.dumps([dict(zip(RULE_FIELDS, r, strict=True)) for r in rules + wanted])), RULE)
    keywords = F.from_json(F.lit(json.dumps(list(dict.fromkeys(r[0] for r in rules + wanted)))), "array<string>")
    body = F.translate(F.concat(F.lit(" "), F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(" ")), UPPER, LOWER)
    plain = F.regexp_replace(body, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")

    def window(words: Column, k: Column) -> Column:
        first = F.greatest(F.lit(0), k * OWN - REACH)
        near = F.slice(words, first + 1, F.lit(OWN + 2 * REACH))
        return F.struct((k * OWN).alias("own"), first.alias("first"), F.array_intersect(keywords, near).alias("keywords"),
                        F.concat(F.lit(" "), F.array_join(near, " "), F.lit(" ")).alias("text"))

    def matches(w: Column) -> Column:
        at = lambda rule: places(w["text"], rule["pattern"], lambda a, b: F.struct(
            (w["first"] + a).alias("start"), (w["first"] + b).alias("end"), rule["rank"].alias("rank"),
            rule["label"].alias("label"), rule["trust"].alias("trust")))
        near = F.filter(known, lambda rule: F.array_contains(w["keywords"], rule["keyword"]))
        return F.struct(w["own"].alias("own"), F.flatten(F.transform(near, at)).cast(HIT).alias("hits"))

    def kept(w: Column) -> Column:
        inside = lambda h: F.exists(w["hits"], lambda g: (g["rank"] >= 0) & (g["rank"] < h["rank"]) & (g["start"] <= h["start"]) & (g["end"] >= h["end"]))
        return F.filter(w["hits"], lambda h: (h["start"] >= w["own"]) & (h["start"] < w["own"] + OWN) & ~inside(h))

    windows = F.transform(F.sequence(F.lit(0), F.floor((F.size("_words") - 1) / OWN).cast("int")), lambda k: window(F.col("_words"), k))
    cut = F.filter(windows, lambda w: F.size(w["keywords"]) > 0)
    rest = [c for c in docs.columns if c not in ("n_words", "licenses", "phrases")]
    found = (docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("_row"), plain.alias("_plain"))
             .select("_row", F.split(F.btrim("_plain"), " ").alias("_words"))
             .select("_row", F.when(F.col("_words")[0] == "", 0).otherwise(F.size("_words")).cast("bigint").alias("n_words"),
                     F.when(F.arrays_overlap("_words", keywords), F.col("_words")).alias("_words"))
             .select("_row", "n_words", F.coalesce(F.flatten(F.transform(F.transform(cut, matches), kept)), F.array().cast(HIT)).alias("_hits")))
    licenses = F.transform(F.filter("_hits", lambda h: h["rank"] >= 0), lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end"), h["label"].alias("label"), h["trust"].alias("trust")))
    named = F.transform(F.filter("_hits", lambda h: h["rank"] < 0), lambda h: F.struct(h["start"].alias("start"), h["label"].alias("label")))
    return found.select(*[F.col(f"_row.`{c}`") for c in rest], "n_words", licenses.alias("licenses"), named.alias("phrases"))
