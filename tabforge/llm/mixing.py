"""Mixing sources to target weights.

Source weights are token shares raised to an exponent: 1 keeps the corpus mix, 0 gives every
source the same weight.  The exponent is bisected to the largest value that
reaches a target entropy, or the smallest that keeps every source within a
limit of repetitions.  The weights are realised by spending each source's token
budget on its documents in permuted blocks: whole passes first, then whole
blocks, then part of one block.

Every document is used at least as often as its source's whole passes.  Null
sources form a source of their own; null and empty texts cost no tokens and are
used or left out with the documents around them.  Ties in the permutation follow
the key.  Added columns replace input columns of the same name.

There may be any number of sources: what the search for the exponent needs of
them is added up in Spark, and only the sums reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import checkpointed, work_path
from tabforge.sources.sinks import write_table

WORD = r"[^\x20\x09-\x0D]+"


#: The exponent is found to 2**-40; one pass over the sources serves five halvings.
HALVINGS = 40
HALVINGS_A_PASS = 5


class TemperedShares:
    """What weights in proportion to ``share ** exponent`` would look like, for any exponent."""

    def __init__(self, tokens_by_source: DataFrame):
        # Sources of one size are alike.
        self.sizes = checkpointed(tokens_by_source.where("tokens > 0").groupBy("tokens").agg(
            F.count(F.lit(1)).alias("sources")))
        sources, tokens, smallest = self.sizes.agg(
            F.sum("sources"), F.sum(F.col("sources") * F.col("tokens")), F.min("tokens")).first()
        self.sources, self.tokens = sources or 0, tokens or 0
        self.smallest = smallest / tokens if tokens else 1.0
        self.sums = {}

    def measure(self, exponents: list[float]) -> None:
        """Add up the powers of all shares, and their products with the shares' logarithms."""
        share = F.col("tokens") / F.lit(float(self.tokens or 1))
        power = F.col("sources") * F.pow(share, F.col("exponent"))
        rows = (self.sizes.withColumn("exponent", F.explode(F.array(*map(F.lit, exponents))))
                .groupBy("exponent").agg(F.sum(power), F.sum(power * F.ln(share))).collect())
        self.sums.update({e: (0.0, 0.0) for e in exponents} | {r[0]: (r[1], r[2]) for r in rows})

    def total(self, exponent: float) -> float:
        """The sum of all powers, which makes weights of them."""
        return self.sums[exponent][0] or 1.0

    def entropy(self, exponent: float) -> float:
        """Entropy of the weights as a share of the largest one possible."""
        if self.sources < 2:
            return 1.0
        logs = self.sums[exponent][1]
        return (math.log(self.total(exponent)) - exponent * logs / self.total(exponent)) / math.log(self.sources)

    def passes(self, exponent: float) -> float:
        """How often the smallest source, which is repeated most, is used in a mix of the corpus' size."""
        return self.smallest ** (exponent - 1) / self.total(exponent)

    def bisect(self, holds_low) -> float:
        """The least exponent in [0, 1] for which ``holds_low`` is false, or 1."""
        low, high = 0.0, 1.0
        for _ in range(HALVINGS):
            middle = (low + high) / 2
            if middle not in self.sums:
                parts = 2 ** HALVINGS_A_PASS
                self.measure([low + (high - low) * i / parts for i in range(1, parts)])
            low, high = (middle, high) if holds_low(middle) else (low, middle)
        return high


def mixing_exponent(shares: TemperedShares, target_entropy: float, max_passes: float,
                    budget_ratio: float = 1.0) -> float:
    """Bisect the exponent in [0, 1]: the largest with at least the target entropy, raised
    where needed so that no source is used more than ``max_passes`` times.

    The repetition limit wins if the two conflict.  If even exponent 1 breaks it
    (``budget_ratio`` above ``max_passes``), the result is 1.
    """
    exponent = 1.0
    shares.measure([exponent])
    if shares.entropy(exponent) < target_entropy:
        exponent = shares.bisect(lambda a: shares.entropy(a) >= target_entropy)
    if budget_ratio * shares.passes(exponent) > max_passes:
        exponent = max(exponent, shares.bisect(lambda a: budget_ratio * shares.passes(a) > max_passes))
    return exponent


def source_plan(tokens_by_source: DataFrame, target_entropy: float, max_passes: float,
                budget_ratio: float, block_tokens: int) -> DataFrame:
    """Weight, token budget, whole passes and block count of every source."""
    shares = TemperedShares(tokens_by_source)
    exponent = mixing_exponent(shares, target_entropy, max_passes, budget_ratio)
    tokens, all_tokens = F.col("tokens"), float(shares.tokens or 1)
    weight = F.when(tokens > 0, F.pow(tokens / F.lit(all_tokens), F.lit(exponent)) / F.lit(shares.total(exponent)))
    return (tokens_by_source
            .withColumn("weight", F.coalesce(weight, F.lit(0.0)))
            .withColumn("budget", F.round(F.col("weight") * F.lit(all_tokens * budget_ratio)).cast("long"))
            .withColumn("_passes", F.when(tokens > 0, F.floor(F.col("budget") / tokens)).otherwise(1).cast("long"))
            .select(F.col("source").alias("_source"), "weight",
                    F.when(F.col("budget") > 0, tokens / F.col("budget")).otherwise(1.0).alias("_scale"), "_passes",
                    (F.col("budget") - F.col("_passes") * tokens).alias("_rest"),
                    F.greatest(F.lit(1), F.ceil(tokens / F.lit(block_tokens))).cast("long").alias("_blocks")))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                target_entropy: float = 0.9, max_passes: float = 4.0, budget_ratio: float = 1.0,
                block_tokens: int = 1_000_000, seed: int = 17) -> DataFrame:
    """The documents of the mix, one row per use, with every input column and

    ``pass`` (0 for the first use), ``block`` (of the source's permutation),
    ``weight`` (of the source) and ``mix_order``: sorted by it, every long
    stretch of the mix holds the sources near their weights.
    """
    added = ["n_tokens", "pass", "block", "weight", "mix_order"]
    counted = (docs.drop(*added)
               .withColumn("n_tokens", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))
               .withColumn("_source", F.col(source).cast("string")))
    sizes = checkpointed(counted.select(F.col(key).alias("_key"), "_source", "n_tokens"))
    totals = sizes.groupBy(F.col("_source").alias("source")).agg(F.sum("n_tokens").alias("tokens"))
    plan = stored(source_plan(checkpointed(totals), target_entropy, max_passes, budget_ratio, block_tokens))

    def permuted(rows: DataFrame, by: str) -> DataFrame:
        return (rows.join(plan.withColumnRenamed("_source", "_plan_source"),
                          F.col("_source").eqNullSafe(F.col("_plan_source"))).drop("_plan_source")
                .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), "_passes")))
                .withColumn("_draw", F.xxhash64(F.lit(seed), "pass", by))
                .withColumn("block", F.pmod("_draw", "_blocks")))

    cuts = stored(last_pass_cuts(permuted(sizes, "_key").where(F.col("pass") == F.col("_passes"))))
    uses = permuted(counted, key).join(
        cuts, F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
    within = ((F.col("pass") < F.col("_passes")) | (F.col("block") < F.col("_cut_block"))
              | ((F.col("block") == F.col("_cut_block")) & (F.col("_draw") <= F.col("_cut_draw"))))
    place = F.col("_draw") / 2.0 ** 64 + 0.5
    order = (F.col("pass") + (F.col("block") + place) / F.col("_blocks")) * F.col("_scale")
    kept = [c for c in counted.columns if c not in ("_source", "n_tokens")]
    return uses.where(within).withColumn("mix_order", order).select(*kept, *added)


def stored(by_source: DataFrame) -> DataFrame:
    """A table with a row per source, written so that Spark knows its size when it joins it to
    documents: small ones are broadcast, others shuffled."""
    return write_table(by_source, work_path(by_source.sparkSession, "source_mix"))


def last_pass_cuts(uses: DataFrame) -> DataFrame:
    """Where each source's last, partial pass ends: a block and the last draw inside it.

    Blocks are summed first; only the block that holds the end is put in order.
    """
    blocks = uses.groupBy("_source", "block").agg(
        F.sum("n_tokens").alias("tokens"), F.first("_rest").alias("_rest"))
    before = F.sum("tokens").over(Window.partitionBy("_source").orderBy("block")) - F.col("tokens")
    ends = (blocks.withColumn("_before", before).where(F.col("_before") <= F.col("_rest"))
            .groupBy("_source").agg(F.max(F.struct("block", "_before")).alias("_end"))
            .select(F.col("_source").alias("_cut_source"), F.col("_end.block").alias("_cut_block"),
                    F.col("_end._before").alias("_cut_before")))
    inside = uses.join(stored(ends), F.col("_source").eqNullSafe(F.col("_cut_source"))
                       & (F.col("block") == F.col("_cut_block")))
    spent = F.sum("n_tokens").over(Window.partitionBy("_source").orderBy("_draw"))
    fits = F.col("_cut_before") + spent <= F.col("_rest")
    return (inside.withColumn("_fits", fits).groupBy("_cut_source", "_cut_block")
            .agg(F.max(F.when(F.col("_fits"), F.col("_draw"))).alias("_cut_draw")))
