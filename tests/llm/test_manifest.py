"""Merkle manifests, licence scans and periodic runs against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from emporia.llm import licenses, merkle
from emporia.llm.licenses import REACH, parse_rules, scan_licenses
from emporia.llm.merkle import merkle_proofs, row_digest
from emporia.llm.periodic import find_runs, periodic_runs

# Made up: the extra columns clash with names that the operators use themselves.
SCHEMA = "doc_id bigint, source string, text string, tree string, at int, leaf_ string, licenses int, runs int, _words int"


def frame(spark, rows):
    return spark.createDataFrame([(i, s, t, "x", 1, "y", 2, 3, 4) for i, s, t in rows], SCHEMA)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_proofs(rows):
    """(id, leaf, subroot, root, proof, folded root) by hashing every node anew; texts are changed where ids are even."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups, ways = defaultdict(list), defaultdict(list)
    for k, (i, s, t) in enumerate(rows):
        groups[s].append(((i is not None, i or 0, digest(field(i), field(s), field(t))), k))

    def top(nodes, members):
        while len(nodes) > 1:
            runs = [range(a, min(a + 3, len(nodes))) for a in range(0, len(nodes), 3)]
            for run in runs:
                for n in run:
                    for k in members[n]:
                        ways[k].append(([nodes[m] for m in run if m < n], [nodes[m] for m in run if m > n]))
            nodes, members = [digest(*[nodes[n] for n in run]) for run in runs], [sum((members[n] for n in run), []) for run in runs]
        return nodes[0], members[0]

    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: top([x[2] for x, _ in sorted(groups[s])], [[k] for _, k in sorted(groups[s])]) for s in names}
    root = top([subroots[s][0] for s in names], [subroots[s][1] for s in names])[0]
    for k, (i, s, t) in enumerate(rows):
        now = digest(field(i), field(s), field(t + "!" if t and i and i % 2 == 0 else t))
        for left, right in ways[k]:
            now = digest(*left, now, *right)
        yield (i, digest(field(i), field(s), field(t)), subroots[s][0], root, digest(*[d for way in ways[k] for d in way[0] + way[1]]), now, now == root)


@pytest.mark.parametrize("depth", [1, 2, 8])
def test_proofs_equal_plain_hashing(spark, monkeypatch, depth):
    # Low subtrees make several layers of them necessary.
    monkeypatch.setattr(merkle, "DEPTH", depth)
    monkeypatch.setattr(merkle, "SPAN", 3 ** depth)
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "Ä", "", None]), rng.choice([None, "", "text", "täxt\n"])) for i in range(60)]
    rows += [(None, "a", "x"), (7, "b", "twice"), (7, "b", "twice"), (900, "alone", "y" * 5000)]
    from pyspark.sql import functions as F
    leaf = lambda text: row_digest("doc_id", "source", text)
    docs = frame(spark, rows).select("*", leaf("text").alias("leaf"), leaf(F.when((F.col("doc_id") % 2 == 0) & (F.col("text") != ""), F.concat("text", F.lit("!")))
                                                                      .otherwise(F.col("text"))).alias("now"))
    got = merkle_proofs(docs).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain_proofs(rows), key=repr)
    assert 0 < sum(r.verified for r in got) < len(got)
    assert merkle_proofs(docs.limit(0)).count() == 0


def test_folding_resumes_the_stored_state():
    leaves = np.arange(80, dtype=np.uint32).reshape(10, 8)
    nodes, before = merkle.grow(leaves, 3)
    way = merkle.paths(nodes, before)
    # Siblings to the left are not read: without them the fold still ends at the root.
    for level in range(3):
        for k in range(2):
            way["siblings"][k < way["place"][:, level], level, k] = 0
    assert (merkle.fold(leaves, way) == nodes[3]).all()


def plain_words(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))


def plain_licenses(text):
    words = plain_words(text)
    line, hits = " " + " ".join(words) + " ", []
    for keyword, rank, label, trust, pattern in parse_rules():
        if keyword in words:
            for m in re.finditer(pattern, line):
                first = line[:m.start()].count(" ") - 1
                hits.append((first, first + m[0].count(" "), rank, label))
    return sorted((a, b, label) for a, b, rank, label in hits if not any(r < rank and c <= a and b <= d for c, d, r, _ in hits))


def test_licenses_equal_a_plain_scan(spark):
    filler = "plain words without any claim " * 120
    texts = [None, "", " \n ", "Licensed under the MIT License.", "(under the mit  LICENSE) Apache License, Version 2.0; CC-BY-NC 4.0",
             f"{filler} Licensed under the Apache License, Version 2.0 {filler} GNU GPL v3 {filler}cc by nc cc by nc",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
             "GNU General Public License version 3 and GNU Lesser General Public License version 2.1", "Alle Rechte vorbehalten. SPDX-License-Identifier: MIT",
             ("x " * 250) + "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"]
    rows = [(i, "s", t) for i, t in enumerate(texts)] + [(3, "s", texts[3])]
    phrases = {"under the mit license": "mit", "cc by nc": "cc-by-nc"}
    got = scan_licenses(frame(spark, rows), phrases=phrases).collect()
    assert len(got) == len(rows)
    for r in got:
        words = plain_words(r.text)
        assert r.n_words == len(words)
        assert sorted((h.start, h.end, h.label) for h in r.licenses) == plain_licenses(r.text)
        assert sorted((p.start, p.label) for p in r.phrases) == sorted(
            (i, label) for p, label in phrases.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split())
    assert {h.label for r in got if r.doc_id == 5 for h in r.licenses} == {"apache-2", "gpl-3", "cc-by-nc"}
    assert scan_licenses(frame(spark, [])).count() == 0


def test_rules_are_many_and_short_enough():
    rules = parse_rules()
    assert len(rules) > 200 and len({r[4] for r in rules}) > 195
    sample = "gnu general public license version 3"
    assert any(re.search(r[4], f" {sample} ") for r in rules)
    assert licenses.OWN > REACH


def plain_runs(words):
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            a = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i > a and i + q - a >= max(6, 4 * q):
                found.setdefault((a, i + q), q)
            i += i == a
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_runs_of_numbers():
    rng = random.Random(1)
    for _ in range(400):
        kinds, n = rng.choice([1, 2, 2, 3, 5]), rng.randrange(1, 130)
        words = [rng.randrange(kinds) for _ in range(n)]
        if rng.random() < 0.5:
            a, p = rng.randrange(n), rng.randrange(1, 12)
            words = [w if i < a else words[min(n - 1, a + (i - a) % p)] for i, w in enumerate(words)]
        assert list(map(tuple, find_runs(np.array(words), n).tolist())) == plain_runs(words)


def test_runs_of_words(spark):
    loop = lambda n, times: " ".join(f"w{i}" for i in range(n)) + (" " + " ".join(f"w{i}" for i in range(n))) * (times - 1)
    texts = [None, "", "  ", "no no no no no no", "no no no no no", f"Well:\n{loop(3, 5)} w0 end", loop(300, 4) + "\t" + loop(1, 7), "a b " * 9, "ä ö " * 8]
    rows = [(i, "s", t) for i, t in enumerate(texts)] + [(3, "s", texts[3])]
    got = periodic_runs(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = plain_runs(words)
        assert [tuple(x) for x in r.runs] == runs
        again = {i for a, n, q in runs for i in range(a + q, a + n)}
        assert r.kept == " ".join(w for i, w in enumerate(words) if i not in again)
    assert periodic_runs(frame(spark, [])).count() == 0
