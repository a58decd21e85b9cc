"""Token counts of documents, without shipping a single token id."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.encoding import TextEncoder
from emporia.llm.frames import by_bytes

BATCH_BYTES = 8 << 20


def count_tokens(docs: DataFrame, tokenizer: str, *, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row of ``docs``, in one pass and without a shuffle.

    ``tokenizer`` is a file that every executor can open: a ``.json`` file of the tokenizers
    library or a ``.model`` file of sentencepiece. Texts are counted whole, without special
    tokens; texts are cut at safe places, so that a very long one costs no more per byte than
    short ones. A NULL or empty text has 0 tokens; repeated rows are counted each; an empty
    table gives an empty result."""
    def lengths(batches):
        if tokenizer.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=tokenizer)
            count = lambda texts: [len(x) for x in model.encode(pc.fill_null(texts, "").to_pylist(), num_threads=1)]
        else:
            count = TextEncoder.of(tokenizer).counts
        for batch in by_bytes(batches, "body", BATCH_BYTES):
            texts = batch.column("body")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pc.cast(pc.fill_null(pc.binary_length(texts), 0), pa.int64()),
                 pa.array(count(texts), pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).cast("string").alias("body"))
    return (rows.mapInArrow(lengths, "id bigint, n_bytes bigint, n_tokens bigint")
            .withColumnRenamed("id", id_column))
