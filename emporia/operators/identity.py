"""Customer identity resolution: accounts linked by a shared email, and accounts with nearly the same name and email.

Accounts that share an email, directly or transitively, are connected components, found by
iterative minimum-label propagation with pointer jumping: each round every email takes the
smallest label of its accounts, every account the smallest label of its emails, and then
every account jumps to its label's label.
Jumping halves chain lengths, so long re-registration chains converge in a
logarithmic number of rounds. Each round is checkpointed to the shared checkpoint
folder, which cuts the lineage and survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, link: str) -> DataFrame:
    """Component label (the smallest node id) of every node.

    ``nodes`` has one column ``node``; ``edges`` has (``node``, ``link``): two nodes are
    connected when they share a link value. Labels only ever fall, so the rounds come to an end.
    Both sides of every join have about a row per node, so none is gathered on the driver to be broadcast."""
    ensure_checkpoint_dir(nodes.sparkSession)
    links = edges.select(node, link).distinct().checkpoint()
    labels = nodes.select(node).distinct().withColumn("label", F.col(node)).checkpoint()
    while True:
        per_link = links.join(labels.hint("merge"), node).groupBy(link).agg(F.min("label").alias("_m"))
        offer = links.join(per_link.hint("merge"), link).groupBy(node).agg(F.min("_m").alias("_offer"))
        stepped = (labels.join(offer.hint("merge"), node, "left")
                   .select(node, F.least(F.col("label"), F.coalesce(F.col("_offer"), F.col("label"))).alias("label")))
        target = stepped.select(F.col(node).alias("_t"), F.col("label").alias("_tl"))
        jumped = (stepped.join(target.hint("merge"), stepped["label"] == target["_t"], "left")
                  .select(node, F.least(F.col("label"), F.coalesce(F.col("_tl"), F.col("label"))).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "_old").hint("merge"), node)
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster id (smallest member id) and size for every distinct customer id."""
    c = customers.where(F.col("customer_id").isNotNull())
    edges = (c.where(F.col("email").isNotNull() & (F.col("email") != ""))
             .select("customer_id", "email"))
    labels = connected_components(c.select("customer_id"), edges, "customer_id", "email")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes.hint("merge"), "label").select(
        "customer_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint"))


def deletion_keys(text: Column, prefix: int, most: int = 2) -> Column:
    """Hashes of the first ``prefix`` characters of ``text`` with up to ``most`` of them, one or two, left out.

    Texts at most that many edits apart always share such a hash: where one has a character more, the other's
    prefix reaches one further, and leaving out either evens that out."""
    head = F.substring(text, 1, prefix)
    size = F.length(head)

    def without(i: Column, j: Column) -> Column:
        return F.xxhash64(F.concat(F.substr(head, F.lit(1), i - 1), F.substr(head, i + 1, F.greatest(j - i - 1, F.lit(0))),
                                   F.substr(head, j + 1)))

    one = F.sequence(F.lit(1), size)
    some = F.transform(one, lambda i: without(i, i)) if most == 1 else F.flatten(
        F.transform(one, lambda i: F.transform(F.sequence(i, size), lambda j: without(i, j))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(head)), some))


def shared_keys(people: DataFrame, keys: Column) -> DataFrame:
    """(person, age, key, size) of the keys that several people of one age have; ``size`` tells how many."""
    return (people.select("person", "age", F.explode(keys).alias("key"))
            .withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("age", "key"))).where("size > 1"))


def customer_duplicate_candidates(customers: DataFrame, prefix: int = 32, block: int = 1000) -> DataFrame:
    """Pairs of accounts of the same age whose name and email are at most two edits apart in all.

    Such accounts have the same name, or emails at most one edit apart, which then share a hash with up to one
    character left out. People who meet so are compared, unless more than ``block`` do: those of a common name or
    email meet where email and name, written one after the other, share a hash with up to two characters left
    out. That takes hundreds of hashes each, but brings only those together who are much alike. Neither way
    misses a pair, and results do not depend on ``prefix``, the characters that are hashed, or ``block``."""
    ensure_checkpoint_dir(customers.sparkSession)
    rows = customers.where("customer_id IS NOT NULL AND age IS NOT NULL AND full_name != '' AND email != ''").select(
        "customer_id", "age", F.lower("full_name").alias("name"), "email").distinct()
    person = ["age", "name", "email"]
    # Every row becomes dozens of hashes, so few rows are already worth all tasks.
    tasks = int(customers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    people = (rows.select(*person).distinct().repartition(tasks, *person)
              .withColumn("person", F.monotonically_increasing_id()).checkpoint())
    keys = F.concat(F.array(F.xxhash64(F.lit("name"), "name")), deletion_keys(F.col("email"), prefix, most=1))
    blocks = shared_keys(people, keys).checkpoint()
    crowd = people.join(blocks.where(F.col("size") > block).select("person").distinct(), "person", "left_semi")
    met = blocks.where(F.col("size") <= block).unionByName(shared_keys(crowd, deletion_keys(F.concat_ws(" ", "email", "name"), prefix)))
    met = met.select("person", "key").join(people, "person")
    sides = [met.select("age", "key", F.col("person").alias(s), F.col("name").alias(f"name_{s}"), F.col("email").alias(f"email_{s}")) for s in "ab"]
    names, emails = F.levenshtein("name_a", "name_b", 2), F.levenshtein("email_a", "email_b", 2)
    # Spark takes the hashes for as small as the rows that they come from, and would broadcast them.
    near = (sides[0].join(sides[1].hint("merge"), ["age", "key"]).where("a < b").where((names >= 0) & (emails >= 0) & (names + emails <= 2))
            .select("a", "b", (names + emails).alias("edits")).distinct())
    same = people.select(F.col("person").alias("a"), F.col("person").alias("b"), F.lit(0).alias("edits"))
    accounts = rows.join(people, person).select("person", "customer_id")
    return (near.unionByName(same)
            .join(accounts.select(F.col("person").alias("a"), F.col("customer_id").alias("one")), "a")
            .join(accounts.select(F.col("person").alias("b"), F.col("customer_id").alias("other")), "b")
            .where("one != other")
            .groupBy(F.least("one", "other").alias("customer_a"), F.greatest("one", "other").alias("customer_b"))
            .agg(F.min("edits").alias("edits")))
