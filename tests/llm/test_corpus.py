"""Corpus stages on small made-up documents whose ids are missing or repeated."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as corpus


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made up: "Zwurbelt" stands for a toxic word.
    rng, path = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    plain = lambda n=60: " ".join(rng.choice("abcdefghij") + rng.choice("klmnopqrst") * 3 + str(rng.randrange(50)) for _ in range(n))
    rows = [(i, plain() + (f" Zwurbelt {plain(9)}" if i % 4 == 0 else "")) for i in range(300)]
    twice, nameless, quoted = plain(), plain(), plain()
    rows += [(900, twice), (900, twice), (None, nameless), (None, nameless), (None, f"{plain()} Zwurbelt {plain()}")]
    rows += [(901, quoted), (902, f"{plain(200)} {quoted} {plain(200)}")]
    # Made up: the extra columns clash with names that the stages use themselves.
    spark.createDataFrame([(i, t, "en", len(t), 1, "x") for i, t in rows], "doc_id bigint, text string, lang string, n_chars bigint, "
                          "row_number_0 int, domain string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, twice, nameless, quoted


def test_one_of_repeated_rows_stays_and_toxic_rows_without_id_go(spark, folder):
    path, twice, nameless, quoted = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus.STAGES[:4]:
        docs = corpus.stored(stage(spark, docs, path), "stage")
    texts = [r.text for r in docs.collect()]
    assert docs.columns == columns
    assert texts.count(twice) == texts.count(nameless) == 1
    assert sum(quoted in t for t in texts) == 1
    assert not any("Zwurbelt" in t for t in texts)


def test_the_whole_pipeline_packs_every_token_once(spark, folder):
    pieces = corpus.run(spark, folder[0]).collect()
    whole = {}
    for p in pieces:
        whole.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, p.length))
    assert pieces and all(sum(n for _, n in parts) % tokens == 0 for (_, tokens), parts in whole.items())
    assert not {i for i in range(0, 300, 4)} & {p.doc_id for p in pieces}
