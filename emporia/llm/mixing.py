"""Mixing rates that bring a corpus to target domain weights, with soft domain membership.

A classifier learned from labelled documents gives every document a probability for each
domain. The rates r, how often each document is used, solve a least-squares problem by
projected gradient steps: the expected tokens of each domain, summed over r * tokens *
probability, should match the target, while r >= 0 stays near ``usual``. A round needs only the
sums of the last one, one number per domain, so a rate is an expression over these numbers and
no per-document state is stored between rounds. All of it runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.frames import stored

FEATURES = 1 << 14
SPACE = " \t\n\x0b\f\r"
PULL = 1e-3


def with_words(docs: DataFrame, text: str) -> DataFrame:
    """Adds ``words`` and ``tokens``, the words' number, in place of the text."""
    body = F.btrim(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(SPACE))
    return (docs.withColumn("words", F.split(body, "[ \t-\r]+"))
            .withColumn("tokens", F.when(F.col("words")[0] == "", 0).otherwise(F.size("words")).cast("bigint")).drop(text))


def domain_probabilities(docs: DataFrame, labelled: DataFrame, domains: list[str], training_rows: int) -> DataFrame:
    """(id, tokens, p) for ``docs`` (id, body); ``labelled`` has (id, body, domain)."""
    def vectors(df: DataFrame) -> DataFrame:
        counts = HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="counts").transform(with_words(df, "body"))
        return Normalizer(p=2.0, inputCol="counts", outputCol="features").transform(counts).drop("words", "counts")

    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    sample = labelled.where(F.col("domain").isin(domains)).select("body", number.cast("double").alias("label"))
    share = min(1.0, training_rows / max(1, sample.count()))
    known = stored(vectors(sample.sample(share, 11)), "labelled")
    seen = [int(r.label) for r in known.select("label").distinct().orderBy("label").collect()]
    if len(seen) < 2:
        even = F.array(*[F.lit(1.0 / len(domains) if not seen else float(d in seen)) for d in range(len(domains))])
        return with_words(docs, "body").select("id", "tokens", even.alias("p"))
    model = LogisticRegression(maxIter=30, regParam=1e-4, family="multinomial").fit(known)
    p = vector_to_array("probability")
    # Domains behind the last one seen have no probability of their own.
    found = F.concat(p, F.array_repeat(F.lit(0.0), len(domains) - max(seen) - 1))
    return model.transform(vectors(docs)).select("id", "tokens", found.alias("p"))


def labelled_sample(docs: DataFrame, labels: DataFrame, *, domain: str, rows_per_domain: int = 2_500,
                    id_column: str = "doc_id") -> DataFrame:
    """The documents of ``docs`` that train the classifier: labelled ones, at most ``rows_per_domain`` of each domain.

    They are chosen by a hash of the id, so rare domains are as well known as large ones, and joining
    the bounded list of ids never moves the texts."""
    known = docs.select(id_column, domain).join(labels.select(id_column), id_column, "left_semi").where(F.col(domain).isNotNull())
    first = Window.partitionBy(domain).orderBy(F.xxhash64(id_column), id_column)
    chosen = known.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= rows_per_domain).select(id_column).distinct()
    return docs.join(F.broadcast(chosen), id_column, "left_semi")


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], *, keep_all: bool = False,
                 tolerance: float = 0.002, training_rows: int = 10_000, domain: str = "domain", text: str = "text",
                 id_column: str = "doc_id") -> DataFrame:
    """(id, tokens, p, rate, copies) of every row of ``docs``.

    ``targets`` gives each domain's share of all tokens; ``p`` follows its order. ``labelled``
    has texts with their ``domain``; at most about ``training_rows`` of them train the classifier.
    The total number of tokens stays as it is, or, with ``keep_all``, grows until the largest
    surplus of any domain is gone, so that hardly any document is used less than once.
    ``copies`` is the rate as a whole number: its fraction decides by a hash of the id whether
    there is one more. Domains that no document belongs to are missed. NULL and empty texts have
    0 tokens and the usual rate; repeated rows get equal rates; an empty table gives an empty result."""
    domains = list(targets)
    aim = [targets[d] / sum(targets.values()) for d in domains]
    pick = lambda df: df.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("body"),
                                *([F.col(domain).alias("domain")] if df is labelled else []))
    profile = stored(domain_probabilities(pick(docs), pick(labelled), domains, training_rows), "domains")
    weighed = lambda rate: [F.sum(F.col("tokens") * rate * F.col("p")[d]).alias(f"d{d}") for d in range(len(domains))]
    now = [x or 0.0 for x in profile.agg(*weighed(F.lit(1.0))).first()]
    total = sum(now)
    share = [max(x / total, 1e-9) if total else 1.0 for x in now]
    usual = max((s / a for s, a in zip(share, aim, strict=True) if a), default=1.0) if keep_all and total else 1.0
    gradients: list[Column] = []

    def rate() -> Column:
        """``usual``, moved by all gradient steps so far and kept at 0 or more."""
        def move(r: Column, e: Column) -> Column:
            slope = sum((F.col("p")[d] * e[d] for d in range(len(domains))), F.lit(0.0))
            return F.greatest(F.lit(0.0), r - (slope + PULL * (r - usual)) / (1 + PULL))

        return F.aggregate(F.array(*gradients), F.lit(float(usual)), move) if gradients else F.lit(float(usual))

    # Misses are taken relative to each domain's size, which bounds the curvature by 1 + PULL.
    now, last = [x * usual for x in now], None
    while total:
        miss = [x / total - usual * a for x, a in zip(now, aim, strict=True)]
        loss = sum(m * m / s for m, s in zip(miss, share, strict=True))
        if all(abs(m) <= tolerance * usual * a for m, a in zip(miss, aim, strict=True)) or (last is not None and loss > 0.99 * last):
            break
        last = loss
        gradients.append(F.array(*[F.lit(m / s) for m, s in zip(miss, share, strict=True)]))
        now = list(profile.agg(*weighed(rate())).first())
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    return (profile.withColumn("rate", F.when(F.col("tokens") > 0, rate()).otherwise(F.lit(float(usual))))
            .withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))
            .withColumnRenamed("id", id_column))
