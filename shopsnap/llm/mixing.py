"""Sampling documents so that sources, languages and topics reach target shares of the tokens.

Documents fall into cells by source, language and topic. Iterative proportional fitting rakes the cells'
token weights to the target shares of each of the three in turn until all hold. A document's chance of being
kept is its cell's weight over the cell's tokens, scaled so that the wanted part of all tokens remains in
expectation. No cell can give more than it has: full cells are held there while the others are raked on, and if
the targets are still out of reach, a smaller part of the tokens is kept, which is logged. A hash of its id and text decides, so reruns keep the same rows and repeated rows stay together.

Null sources and languages are values of their own. Empty texts count as one token. An empty table stays
empty. A target that no document can meet is left out, and the others are scaled up.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.llm.frames import quoted, stored

#: Shares are observed shares to this power: below one, large groups shrink and small ones grow.
FLATTEN = {"source": 0.8, "lang": 0.8, "topic": 1.0}
KEPT_SHARE = 0.8
ROUNDS = 20
TOLERANCE = 0.005


def text_topic(text: Column) -> Column:
    """A coarse subject by form: data with many digits or table bars, questions, long reads or notes."""
    share = lambda signs: F.length(F.regexp_replace(text, f"[^{signs}]+", "")) / F.greatest(F.length(text), F.lit(1))
    return (
        F.when(share("0-9|") > 0.02, "data").when(share("?") > 0.002, "questions")
        .when(F.length(text) > 5000, "long reads").otherwise("notes")
    )


def flattened_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target share of each value: its share of the tokens to a power, scaled to sum to one."""
    totals = cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens"))
    whole = totals.agg(F.sum(F.pow("tokens", F.lit(power)))).first()[0] or 1.0
    return totals.select(dimension, (F.pow("tokens", F.lit(power)) / F.lit(whole)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], kept_share: float) -> tuple[DataFrame, float]:
    """``cells`` with ``weight``, and the part of all tokens that can be kept, at most ``kept_share``.

    Weights are shares of what is kept. They meet each target's ``share`` by its value, and no cell needs more
    tokens than it has.
    """
    for dimension, target in targets.items():
        held = target.join(cells.select(dimension).distinct(), dimension, "left_semi")
        whole = held.agg(F.sum("share")).first()[0] or 1.0
        goal = held.select(dimension, (F.col("share") / F.lit(whole)).alias(f"__{dimension}"))
        cells = cells.join(goal, dimension, "left").fillna(0.0, [f"__{dimension}"])
    cells = stored(cells.withColumn("weight", F.col("tokens").cast("double")), "mixing-cells")
    whole = cells.agg(F.sum("tokens")).first()[0] or 1
    for dimension in targets:  # no value can give more than all its tokens
        need = F.col("goal") - TOLERANCE / 2
        sums = cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens"), F.max(f"__{dimension}").alias("goal"))
        most = sums.where(need > 0).agg(F.min(F.col("tokens") / F.lit(float(whole)) / need)).first()[0]
        kept_share = min(kept_share, most if most is not None else kept_share)
    rounds = 0
    while True:
        rounds += 1
        full = F.col("tokens") / F.lit(kept_share * whole)
        for dimension in targets:
            sums = cells.groupBy(dimension).agg(F.sum("weight").alias("__sum"))
            cells = cells.join(sums, dimension)
            goal = F.col(f"__{dimension}")
            weight = F.least(full, F.col("weight") * goal / F.col("__sum"))
            cells = cells.withColumn("weight", F.when(F.col("__sum") > 0, weight).otherwise(0.0))
            cells = cells.withColumnRenamed("__sum", f"__sum_{dimension}")
        cells = stored(cells, "mixing-cells")
        gaps = [F.max(F.abs(F.col(f"__sum_{d}") - F.col(f"__{d}"))) for d in targets]
        worst, held = cells.agg(F.greatest(*gaps, F.lit(0.0)), F.max(F.col("weight") >= full)).first()
        cells = cells.drop(*(f"__sum_{d}" for d in targets))
        if worst is None or worst < TOLERANCE:
            break
        if rounds % ROUNDS == 0:
            if not held:  # the targets contradict one another
                break
            kept_share *= 0.9
    return cells.drop(*(f"__{d}" for d in targets)), kept_share


def mix_sources(
    docs: DataFrame, targets: dict[str, DataFrame] | None = None, kept_share: float = KEPT_SHARE, topic: Column | None = None
) -> DataFrame:
    """A sample of the rows of ``docs`` that meets the targets, with ``topic`` and ``chance`` added.

    ``kept_share`` of all tokens remain, or as many as the targets allow.

    ``targets`` maps ``source``, ``lang`` and ``topic`` to tables of a value and its ``share`` of the tokens.
    """
    text = F.coalesce("text", F.lit(""))
    marked = docs.withColumn("__topic", topic if topic is not None else text_topic(text))
    named = {"source": F.coalesce("source", F.lit("")), "lang": F.coalesce("lang", F.lit("")), "topic": F.col("__topic")}
    tokens = F.size(F.split(text, r"\s+")).cast("long")
    cells = stored(
        marked.select(*(c.alias(n) for n, c in named.items()), tokens.alias("tokens"))
        .groupBy(*named).agg(F.sum("tokens").alias("tokens")),
        "mixing-tokens",
    )
    targets = targets or {d: flattened_targets(cells, d, power) for d, power in FLATTEN.items()}
    weighted, share = rake(cells, targets, kept_share)
    if share < kept_share:
        logging.getLogger(__name__).warning("the targets allow to keep %.3f of the tokens, not %.3f", share, kept_share)
    whole = cells.agg(F.sum("tokens")).first()[0] or 1
    chance = F.least(F.lit(1.0), F.col("weight") / F.col("tokens") * F.lit(share * whole))
    chances = weighted.select(*(F.col(n).alias(f"__in_{n}") for n in named), chance.alias("__chance"))
    same = [marked_column.eqNullSafe(F.col(f"__in_{n}")) for n, marked_column in named.items()]
    joined = marked.join(chances, [s for s in same])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    others = [F.col(quoted(c)) for c in docs.columns if c not in ("topic", "chance")]
    return joined.where(draw < F.col("__chance")).select(
        *others, F.col("__topic").alias("topic"), F.col("__chance").alias("chance")
    )


def sample_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the default mixture keeps, with their columns, whatever their names."""
    packed = docs.select(F.struct("*").alias("__document"), "doc_id", "text", "source", "lang")
    return mix_sources(packed).select("__document.*")


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that the mixture keeps, with their cell and chance."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "lang", "topic", "chance")
