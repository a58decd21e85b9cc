"""Document operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from emporia.llm import repeats
from emporia.llm.encoding import TextEncoder
from emporia.llm.mixing import labelled_sample, mixing_rates
from emporia.llm.packing import pack_documents, plan_sequences
from emporia.llm.quality import score_quality
from emporia.llm.repeats import remove_repeats
from emporia.llm.simhash import simhash_groups
from emporia.llm.token_counts import count_tokens
from emporia.llm.token_files import compress, expand, expansion_lengths, read_token_files, write_token_files
from emporia.llm.toxicity import ToxicityModel, fit, tag, tag_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up: the extra columns clash with names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, key string, ids int, fp int, tokens string, row int, words string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", "k", 1, 2, "t", 3, "w") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["the", "of", "Ärger", "data", "x1", "naïve", "end.", "(see", "a", "b,"]
    make = lambda n: " ".join(rng.choice(words) + str(rng.randrange(60)) for _ in range(n))
    shared = make(50)
    rows = [make(rng.randrange(1, 120)) for _ in range(30)]
    rows += [rows[3], rows[3] + " more", make(20) + "\n" + shared + "  " + make(7), shared + "\t" + make(40), "same " * 90]
    rows += ["", None, "   ", " a  b   \n\n c ", "one <|endoftext|>  two", "　wide   space", make(9000)]
    return [*enumerate(rows), (None, rows[0]), (None, None), (5, rows[5]), (900, "last")]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return path, lambda t: Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer_on_odd_borders(tokenizer):
    path, _ = tokenizer
    from tokenizers import Tokenizer

    # Made up: words, marks and white space in any order, with the encoder's own border among them.
    rng, whole = random.Random(5), Tokenizer.from_file(path)
    bits = [*"  \n\t\x1f\x85.,#'$é×中", "\n\n", "'s", "The", "word", "Ġ", "12", "\r\n", "　", "<|endoftext|>", "<|"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(12))) for _ in range(20_000)] + [None]
    encoder = TextEncoder(path, remember=1000)
    for a in range(0, len(texts), 3000):
        ids, lengths = encoder.ids(pa.array(texts[a:a + 3000], pa.string()), 2)
        expected = [whole.encode(t or "", add_special_tokens=False).ids + [2] for t in texts[a:a + 3000]]
        assert lengths.tolist() == [*map(len, expected)]
        assert ids.tolist() == sum(expected, [])


def test_a_word_is_encoded_once_whatever_marks_follow(tokenizer):
    encoder = TextEncoder(tokenizer[0])
    words, marks = ["thing", "other", "naïve", "Ärger"], ["", ".", "!!", "###", ".\nThen", ")"]
    encoder.counts(pa.array(["so " + " ".join(w + m for w in words for m in marks)]))
    # The words, "so", "Then", a line break and the marks, not every word with every mark.
    assert len(encoder.known) <= len(words) + len(marks) + 4


def test_token_counts(spark, texts, tokenizer):
    path, encode = tokenizer
    got = Counter(map(tuple, count_tokens(frame(spark, texts), path).collect()))
    assert got == Counter((i, len((t or "").encode()), len(encode(t))) for i, t in texts)
    assert count_tokens(frame(spark, []), path).count() == 0


def test_packing_keeps_every_id_once_in_gapless_sequences(spark, texts, tokenizer):
    path, encode = tokenizer
    texts = [(i, t) for i, t in texts if i is not None and (i, t) != (5, texts[5][1])]
    pieces = pack_documents(frame(spark, texts), path, end_id=1).collect()
    whole, filled = defaultdict(dict), defaultdict(list)
    for p in pieces:
        whole[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        filled[p.sequence_id].append((p.offset, p.length, p.context))
    for i, t in texts:
        assert sum((whole[i][k] for k in sorted(whole[i])), []) == encode(t) + [1]
    for parts in filled.values():
        assert [o for o, *_ in sorted(parts)] == [sum(n for _, n, _ in sorted(parts)[:k]) for k in range(len(parts))]
        assert sum(n for _, n, _ in parts) <= parts[0][2]


def test_sequences_are_full_but_for_one():
    rng = np.random.default_rng(1)
    for lengths in (rng.integers(1, 9000, 400), np.array([1]), np.array([2048]), np.array([2049, 255]), np.ones(3000, int)):
        p = plan_sequences(lengths)
        filled = np.bincount(p["sequence"], p["length"])
        context = np.zeros(len(filled))
        context[p["sequence"]] = p["context"]
        assert (filled < context).sum() <= 1 and p["length"].sum() == lengths.sum()


def test_token_files_round_trip(spark, texts, tokenizer, tmp_path):
    path, encode = tokenizer
    write_token_files(frame(spark, texts), str(tmp_path / "files"), path, end_id=2)
    got = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    ids = lambda r: (r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()))
    assert Counter(map(ids, got)) == Counter((i, (*encode(t), 2)) for i, t in texts)


def test_grammar_expands_any_document_alone():
    ids = np.tile(np.array([5, 6, 7, 5, 6, 7, 7, 7, 7, 2], np.uint32), 300)
    for vocabulary in (10, 70_000):
        symbols, per_doc, rules = compress(ids, np.full(300, 10), vocabulary)
        assert len(symbols) < len(ids) / 2 and per_doc.sum() == len(symbols)
        at = per_doc[:7].sum()
        some = expand(symbols[at:at + per_doc[7]].astype(np.int64), rules, expansion_lengths(rules, vocabulary), vocabulary)
        assert some.tolist() == ids[70:80].tolist()


def test_repeated_windows(spark, texts):
    words = [WORD.findall(t or "") for _, t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    want = Counter()
    for (i, _), w in zip(texts, words, strict=True):
        gone = [any(seen[tuple(w[s:s + 35])] > 1 for s in range(max(0, k - 34), min(k, len(w) - 35) + 1)) for k in range(len(w))]
        want[i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g)] += 1
    got = remove_repeats(frame(spark, texts), tidy=True).select("row.doc_id", "n_words", "n_removed", "kept")
    assert Counter(map(tuple, got.collect())) == want
    plain = {r.doc_id: r.kept for r in remove_repeats(frame(spark, texts)).where("n_removed = 0").select("row.doc_id", "kept").collect()}
    assert plain and all(t == (dict(texts)[i] or "") for i, t in plain.items() if i is not None)
    assert remove_repeats(frame(spark, [])).count() == 0


def test_repeats_do_not_depend_on_the_number_of_groups(spark, texts, monkeypatch):
    """A large corpus meets in more groups than the session has shuffle partitions."""
    texts, few, many = [(k, t) for k, (_, t) in enumerate(texts)], [], []
    for rows, size in ((few, repeats.GROUP_BYTES), (many, 2000)):
        monkeypatch.setattr(repeats, "GROUP_BYTES", size)
        for keep_first in (False, True):
            cut = remove_repeats(frame(spark, texts), keep_first=keep_first)
            rows.append(sorted(cut.select("row.doc_id", "n_removed", "kept").collect()))
    assert few == many and any(r.n_removed for r in few[0])


def test_counts_above_16_bits(spark):
    # One word more than 16 bits hold comes from two long texts of equal words.
    rows = [(1, "same " * 65_553), (2, "same " * 65_570), (3, "other")]
    got = {r.doc_id: (r.n_words, r.n_removed) for r in remove_repeats(frame(spark, rows)).select("row.doc_id", "n_words", "n_removed").collect()}
    assert got == {1: (65_553, 65_553), 2: (65_570, 65_570), 3: (1, 0)}


def test_one_occurrence_of_each_repeated_window_stays(spark, texts):
    texts = [(k, t) for k, (_, t) in enumerate(texts)]
    windows = lambda t: [tuple(w[i:i + 35]) for w in [WORD.findall(t or "")] for i in range(len(w) - 34)]
    before = Counter(w for _, t in texts for w in windows(t))
    after = Counter(w for r in remove_repeats(frame(spark, texts), keep_first=True).select("kept").collect() for w in windows(r.kept))
    repeated = {w for w, n in before.items() if n > 1}
    assert repeated and all(after[w] == 1 for w in repeated)


def test_simhash_groups(spark, texts):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(3, len(words))
        h = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]), 42) for i in range(len(words) - k + 1)] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    fps = [fingerprint(t) for _, t in texts]
    group = list(range(len(fps)))
    for _ in fps:
        group = [min(group[j] for j, g in enumerate(fps) if (f ^ g).bit_count() <= 2) for f in fps]
    name = lambda k: min((i for (i, _), g in zip(texts, group, strict=True) if g == k and i is not None), default=None)
    want = Counter((i, f"{f:016x}", name(g)) for (i, _), f, g in zip(texts, fps, group, strict=True))
    assert Counter(map(tuple, simhash_groups(frame(spark, texts)).collect())) == want
    assert simhash_groups(frame(spark, [])).count() == 0


def made_up_labels(spark):
    """Made-up texts: label 1 marks a rare insult-like word in one table and plain prose in the other."""
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choice("abcdefghij") + rng.choice("klmnopqrst") * 3 for _ in range(40)).capitalize() + "."
    toxic = [plain() + (" Zwurbelt" + rng.choice("abcd") + " " + plain() if i % 4 == 0 else "") for i in range(400)]
    junk = [plain() if i % 4 else "!! ".join(plain().upper().split()) for i in range(400)]
    label = lambda flags: spark.createDataFrame([(i, int(f)) for i, f in enumerate(flags)], "doc_id bigint, y int")
    return toxic, label(i % 4 == 0 for i in range(300)), junk, label(i % 4 != 0 for i in range(300))


def test_classifiers_on_held_out_rows(spark):
    toxic, toxic_labels, junk, good_labels = made_up_labels(spark)
    odd = [(900, None), (901, ""), (None, "plain")]
    tagged = {r.doc_id: r for r in tag_toxicity(frame(spark, [*enumerate(toxic), *odd]), toxic_labels, label="y").collect()}
    assert len(tagged) == 403 and all((tagged[i].score >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    span = tagged[300].spans[0]
    assert toxic[300][span.start:span.end].startswith("Zwurbelt")
    assert tagged[900].score < 0.5 and tagged[900].spans == []
    score = {r.doc_id: r.score for r in score_quality(frame(spark, [*enumerate(junk), *odd]), good_labels, label="y").collect()}
    assert all((score[i] >= 0.5) == (i % 4 != 0) for i in range(300, 400)) and 0 <= score[900] <= 1
    none = spark.createDataFrame([], "doc_id bigint, y int")
    assert score_quality(frame(spark, odd), none, label="y").count() == tag_toxicity(frame(spark, odd), none, label="y").count() == 3


def test_toxic_words_late_in_long_texts_are_learned():
    # Made up: invented words stand for toxic ones; all but the first only come late.
    rng = random.Random(5)
    plain = lambda n: " ".join(rng.choice("abcdefghij") + rng.choice("klmnopqrst") * 2 + str(rng.randrange(90)) for _ in range(n))
    toxic = [f"Zwurbelt {plain(30)} Zwurbelt {plain(30)} Zwurbelt {plain(900)} Knorfzig {plain(900)} Blimpfrat {plain(900)} Quastrolm" for _ in range(30)]
    model = fit([t.encode() for t in toxic + [plain(3000) for _ in range(60)]], [1] * 30 + [0] * 60)
    scores, _ = tag(model, [f"{plain(20)} {word} {plain(20)}".encode() for word in ("Zwurbelt", "Knorfzig", "Blimpfrat", "Quastrolm", "plain")], 0.5)
    assert [s >= 0.5 for s in scores] == [True] * 4 + [False]


def test_marginals_equal_sums_over_all_taggings():
    from itertools import product

    step, lift = np.array([[1.0, 0.2], [0.7, 0.5]]), {1: 2.0, 4: 0.5}
    total, toxic = 0.0, np.zeros(6)
    for tags in product((0, 1), repeat=6):
        p = np.prod([step[a, b] * np.exp(lift.get(k, 0) * b) for k, (a, b) in enumerate(zip((0, *tags), tags, strict=False))])
        total, toxic = total + p, toxic + p * np.array(tags)
    model = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), step)
    assert np.allclose(model.marginals(np.array([1, 4]), np.array([2.0, 0.5]), 6), toxic[[1, 4]] / total)


def test_mixing_rates_meet_targets(spark):
    rng = random.Random(6)
    speak = {"en": ["the", "and", "with"], "de": ["und", "der", "mit"]}
    rows = [(i, " ".join(rng.choice(speak["de" if i % 5 == 0 else "en"]) for _ in range(30)), "de" if i % 5 == 0 else "en", "x", 1) for i in range(500)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None), (501, "", "en", "x", 1)], "doc_id bigint, text string, domain string, p string, rate int")
    got = mixing_rates(docs, docs, {"en": 0.5, "de": 0.5}).toPandas()
    used = got.tokens * got.rate
    german = got.doc_id % 5 == 0
    assert len(got) == 502 and abs(used[german].sum() / used.sum() - 0.5) < 0.02 and (got.rate >= 0).all()
    assert abs(used.sum() / got.tokens.sum() - 1) < 0.02
    assert mixing_rates(docs.limit(0), docs, {"en": 0.5, "de": 0.5}).count() == 0
    labels = spark.range(400).select(F.col("id").alias("doc_id"))
    known = labelled_sample(docs, labels, domain="domain", rows_per_domain=70).groupBy("domain").count().collect()
    assert {r.domain: r["count"] for r in known} == {"en": 70, "de": 70}
