"""A training corpus from raw documents, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, passages that occur more
than once are cut out but for one occurrence, languages are brought closer to their target shares, and what is left is
packed into training sequences. Every stage takes ``(spark, docs, folder)`` and returns a table;
all but the last return the columns of ``documents``. As ids may be missing or repeated, the first
stage numbers the rows in a further column, by which stages tell them apart until the language mix
repeats some. ``run`` writes each stage's result below the shared checkpoint folder and reads it
back for the next.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.frames import stored
from emporia.llm.mixing import mixing_rates
from emporia.llm.packing import pack_documents
from emporia.llm.queries import byte_bpe, table
from emporia.llm.repeats import remove_repeats
from emporia.llm.simhash import simhash_groups
from emporia.llm.toxicity import tag_toxicity

LANGUAGES = {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}


def number_column(docs: DataFrame) -> str | None:
    """The column with the rows' numbers, known by a mark that Parquet files keep, whatever other columns are called."""
    return next((f.name for f in docs.schema if f.metadata.get("numbers_rows")), None)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique number for every row, and that column; stored, as a second reading could number them otherwise."""
    column = number_column(docs)
    if column:
        return docs, column
    taken = {c.lower() for c in docs.columns}
    column = next(c for c in (f"row_number_{k}" for k in count()) if c not in taken)
    number = F.monotonically_increasing_id().alias(column, metadata={"numbers_rows": True})
    return stored(docs.select("*", number), "numbered"), column


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxic word by the classifier's judgement go. It learns from the labelled raw documents."""
    docs, row = numbered(docs)
    rows = docs.select(F.col(row).alias("doc_id"), "text")
    toxic = tag_toxicity(rows, table(spark, folder, "labels"), source=table(spark, folder, "documents")).where("score >= 0.5")
    return docs.join(toxic.select(F.col("doc_id").alias(row)), row, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near duplicates, the document with the smallest id stays, or any one if none has an id."""
    docs, row = numbered(docs)
    groups = simhash_groups(docs, shingle=3, bits=2, id_column=row).join(docs.select(row, "doc_id"), row)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first"))
    return docs.join(first.select(f"first.{row}"), row, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of passages of 35 words that occur more than once, one occurrence stays; a document of which nothing is left goes."""
    docs, row = numbered(docs)
    cut = remove_repeats(docs, window=35, id_column=row, keep_first=True).where("n_removed = 0 OR n_removed < n_words")
    text = F.col("kept").alias("text")
    kept = {"text": text, "n_chars": F.length("kept").cast("bigint").alias("n_chars")}
    return cut.select([kept.get(c, F.col(f"row.`{c}`").alias(c, metadata=docs.schema[c].metadata)) for c in docs.columns])


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of languages below their target share are repeated; none is left out."""
    docs, row = numbered(docs)
    rates = mixing_rates(docs, docs, LANGUAGES, domain="lang", keep_all=True, id_column=row)
    more = rates.where("copies > 1").select(row, F.col("copies").alias("_copies"))
    times = F.expr("explode(sequence(1, coalesce(_copies, 1)))").alias("_copy")
    return docs.join(more, row, "left").select(*[c for c in docs.columns if c != row], times).drop("_copy")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return pack_documents(docs, byte_bpe(), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("language mix", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
