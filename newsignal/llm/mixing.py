"""Mixing sources to target weights by Poisson replication.

A source's target share of the mix, over its share of the corpus, is the mean
number of times that its documents should appear.  Each document's own number
is drawn from a Poisson distribution with that mean, by inverting the
distribution at a uniform value hashed from the document and a seed: a rerun
or a recomputed partition draws the same numbers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsignal.session import cut_lineage


MAX_BROADCAST_SOURCES = 200_000


def repetition_rates(
    docs: DataFrame, source_col: str = "source", text_col: str = "text", weights: Mapping[str, float] | None = None, exponent: float = 0.5, epochs: float = 1.0
) -> DataFrame:
    """source, chars, target_share and rate for each source of ``docs``.

    ``weights`` gives the sources' relative target weights, 0 for those that it
    lacks.  Without it a source weighs its number of characters to the power
    ``exponent``, which lifts small sources.  The mix is ``epochs`` times as
    long as the corpus.  Documents without a source form one source, null.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(F.coalesce(F.length(text_col), F.lit(0))).alias("chars"))
    if weights is None:
        weight = F.pow(F.col("chars"), F.lit(exponent))
    elif weights:
        table = F.create_map(*[F.lit(x) for k, w in weights.items() for x in (k, float(w))])
        weight = F.coalesce(F.when(F.col("source").isNotNull(), table[F.col("source")]), F.lit(0.0))
    else:
        weight = F.lit(0.0)
    sizes = sizes.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0))
    total = sizes.agg(F.sum("weight").alias("all_weight"), F.sum("chars").alias("all_chars"))
    share = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight")).otherwise(0.0)
    return sizes.crossJoin(F.broadcast(total)).select(  # one row
        "source", "chars", share.alias("target_share"),
        F.when(F.col("chars") > 0, share * F.col("all_chars") * epochs / F.col("chars")).otherwise(0.0).alias("rate"),
    )


def poisson_count(uniform: Column, mean: Column) -> Column:
    """The smallest k whose cumulative Poisson probability at ``mean`` reaches ``uniform`` (in [0, 1)).

    Probabilities are summed as logarithms, so large means don't underflow; the
    sum goes on until the rest can't be told from 0.
    """
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log_p"), F.exp(-mean).alias("below"), F.when(F.exp(-mean) >= uniform, 0).alias("k"))

    def step(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(mean) - F.log(k.cast("double"))
        below = acc["below"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), below.alias("below"), F.coalesce(acc["k"], F.when(below >= uniform, k)).alias("k"))

    drawn = F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: F.coalesce(acc["k"], last))
    return F.when(mean > 0, drawn).otherwise(0)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """The columns of ``docs`` with mix_copy (1, 2, ...) and mix_order, one row for each copy, in random order.

    Rows are dealt to partitions and sorted in them by mix_order, a hash of the
    document, the copy and ``seed``.  Rows that are equal in id and text draw
    the same number; documents of a source without any text don't appear.  Null
    texts have no length but are drawn like others of their source; an empty table
    gives an empty mix.  Columns named mix_copy and mix_order are replaced.
    """
    rates = cut_lineage(repetition_rates(docs, source_col, text_col, weights, exponent, epochs).select(
        F.col("source").alias("__mix_source"), F.col("rate").alias("__mix_rate")
    ))
    if rates.count() <= MAX_BROADCAST_SOURCES:
        rates = F.broadcast(rates)  # else the join would shuffle all texts once more
    key = [F.col(id_col), F.col(text_col)]
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / float(1 << 53)
    drawn = docs.join(rates, docs[source_col].eqNullSafe(rates["__mix_source"])).withColumn("__mix_n", poisson_count(uniform, F.col("__mix_rate")))
    copies = drawn.where("__mix_n > 0").select(*[docs[c] for c in docs.columns if c not in ("mix_copy", "mix_order")], F.explode(F.sequence(F.lit(1), "__mix_n")).alias("mix_copy"))
    ordered = copies.withColumn("mix_order", F.xxhash64(F.lit(seed + 1), *key, "mix_copy"))
    return ordered.repartition("mix_order").sortWithinPartitions("mix_order")
