"""Sampling a corpus to target weights of its sources, languages and topics.

Each document falls into one cell per combination of source, language and
topic.  Iterative proportional fitting rakes the cells' token weights: it
scales them to the target share of each source, then of each language, then of
each topic, and starts over until all three marginals hold at once.  A cell's
sampling rate is its raked weight over its tokens, and each document is drawn
by a hash of its id.

No document is repeated, so no rate exceeds 1.  The sample is as large as it
can be while the cells too small for their weight lack at most
``MAX_SHORTFALL`` of it.  Those cells are taken whole and the others are raked
again to make up for them.  A rare category thus never decides how much is
kept of the large ones.

Everything is DataFrame operations.  Documents are summed up into cells before
any shuffle; a round works on the cells alone and is written to the shared
folder.  The cells then meet the documents in a join that Spark broadcasts if
the cells are small, and splits at hot cells if they are not.

Targets default to tempered shares: a category's share of all tokens to the
power of ``temperature``, which lifts small categories without giving
them the weight of large ones.

Defined results: null and empty categories are one category.  A document
without text has no tokens and is never drawn.  If the targets contradict each
other on the cells that exist, raking ends at the closest fit it reaches.
Rows without an id are drawn by a hash of their text.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.session import run_dir
from utxolake.sinks.tables import stored
from utxolake.sources.tables import read_table

TEMPERATURE = 0.8
#: Largest relative deviation of a category's weight from its target.
TOLERANCE = 0.001
#: Largest share of the sample that cells with too few tokens may lack before the others are raked again.
MAX_SHORTFALL = 0.01
#: Bytes of UTF-8 text per token, for estimating tokens without encoding.
BYTES_PER_TOKEN = 4

#: A text's topic is the first one whose pattern occurs in it.
TOPIC_PATTERNS = {
    "legal": r"(?i)licensed under|copyright|all rights reserved",
    "contact": r"[\w.]@[\w-]+\.\w",
    "catalogue": r" \| ",
}
OTHER_TOPIC = "general"


def text_topic(text: Column) -> Column:
    topic = F.lit(OTHER_TOPIC)
    for name, pattern in reversed(TOPIC_PATTERNS.items()):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def estimated_tokens(text: Column) -> Column:
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0)).cast("double")


def tempered_targets(cells: DataFrame, dimension: str, temperature: float) -> DataFrame:
    """(dimension, target): shares of the categories, which add up to 1."""
    powers = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(temperature)).alias("power"))
    total = powers.agg(F.sum("power")).first()[0]
    return powers.select(dimension, (F.col("power") / F.lit(total)).alias("target"))


def rake(
    cells: DataFrame, targets: dict[str, DataFrame], path: str, tolerance: float = TOLERANCE, size: float | None = None
) -> DataFrame:
    """``cells`` with a ``weight`` whose sums per category meet ``targets``.

    ``cells`` has a column per key of ``targets`` and ``tokens`` above 0;
    ``targets`` holds (category, target) tables.  ``path`` is a new folder for
    the rounds.  Categories without a target get weight 0.

    With a ``size``, ``cells`` already has weights from raking.  They are scaled
    to that sum, and a cell whose weight reaches its tokens stays there while
    the others of its categories are raked to what is left of the targets.
    """
    start = F.col("tokens") if size is None else F.least("tokens", F.col("weight") * F.lit(size))
    held = F.lit(False) if size is None else F.col("weight") >= F.col("tokens")
    limit = F.lit(float("inf")) if size is None else F.col("tokens")
    cells = stored(cells.withColumn("weight", start), f"{path}/round-0")
    targets = {dimension: stored(table, f"{path}/target-{dimension}") for dimension, table in targets.items()}
    before = float("inf")
    for i in itertools.count(1):
        raked = cells.withColumn("off", F.lit(0.0))
        for dimension, table in targets.items():
            sums = raked.groupBy(dimension).agg(
                F.sum(F.when(held, 0.0).otherwise(F.col("weight"))).alias("sum"), F.sum(F.when(held, F.col("weight")).otherwise(0.0)).alias("held")
            )
            left = F.greatest(F.col("target") * F.lit(size or 1.0) - F.col("held"), F.lit(0.0))
            scale = sums.join(table, dimension, "left").select(
                dimension, F.coalesce(F.try_divide(left, "sum"), F.lit(0.0)).alias("scale")
            )
            raked = raked.join(scale, dimension).select(
                *targets, "tokens",
                F.when(held, F.col("weight")).otherwise(F.least(F.col("weight") * F.col("scale"), limit)).alias("weight"),
                F.greatest("off", F.when((F.col("scale") > 0) & ~held, F.abs(F.col("scale") - 1)).otherwise(0.0)).alias("off"),
            )
        raked = stored(raked, f"{path}/round-{i}")
        off = raked.agg(F.max("off")).first()[0] or 0.0
        cells = raked.drop("off")
        if off <= tolerance or (i > 2 and off > 0.99 * before):
            return cells
        before = off


def sample_size(cells: DataFrame, max_shortfall: float = MAX_SHORTFALL) -> float:
    """Tokens of the largest sample of which the cells lack at most the share ``max_shortfall``.

    The shortfall is piecewise linear in the size, so Newton steps down from
    the size at which every cell is short end at the exact solution.
    """
    size, short = float("inf"), F.col("weight") > 0
    while True:
        tokens, weight = cells.agg(
            F.sum(F.when(short, F.col("tokens"))), F.sum(F.when(short, F.col("weight"))) - F.lit(max_shortfall) * F.sum("weight")
        ).first()
        smaller = tokens / weight if tokens and weight > 0 else 0.0
        if smaller >= size * (1 - 1e-9) or not smaller:
            return min(size, smaller)
        size, short = smaller, F.col("weight") * F.lit(smaller) > F.col("tokens")


def sampled_to_targets(
    docs: DataFrame,
    categories: dict[str, Column],
    tokens: Column,
    draw_by: Column,
    targets: dict[str, DataFrame] | None = None,
    temperature: float = TEMPERATURE,
    name: str = "mixing",
) -> DataFrame:
    """``docs`` with a struct column ``name``: tokens, probability, sampled.

    ``categories`` names the dimensions and how to read them from a row;
    ``targets`` replaces the tempered shares of any of them.
    """
    path = run_dir(docs.sparkSession, "mixing")
    cell = [F.coalesce(column.cast("string"), F.lit("")).alias(key) for key, column in categories.items()]
    cells = docs.select(*cell, tokens.alias("tokens")).filter("tokens > 0").groupBy(*categories).agg(F.sum("tokens").alias("tokens"))
    cells = stored(cells, f"{path}/cells")
    aims = {key: tempered_targets(cells, key, temperature) for key in categories} | (targets or {})
    raked = rake(cells, aims, f"{path}/free")
    rates = rake(raked, aims, f"{path}/bounded", size=sample_size(raked))
    rates = rates.select(F.struct(*categories).alias("rated_cell"), (F.col("weight") / F.col("tokens")).alias("rate"))
    ticket = F.pmod(F.xxhash64(draw_by, F.lit("mixing")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    rows = docs.select(F.struct("*").alias("document"), F.struct(*cell).alias("cell"), tokens.alias("tokens"), ticket.alias("ticket"))
    joined = rows.join(rates, F.col("cell") == F.col("rated_cell"), "left")
    probability = F.when(F.col("tokens") > 0, F.coalesce("rate", F.lit(0.0))).otherwise(0.0)
    result = F.struct("tokens", probability.alias("probability"), (F.col("ticket") < probability).alias("sampled"))
    return joined.select("document.*", result.alias(name))


def mixed_documents(docs: DataFrame, name: str = "mixing") -> DataFrame:
    """``docs`` (doc_id, text, lang, source) with the sampling column ``name``."""
    text = F.col("text")
    return sampled_to_targets(
        docs,
        {"source": F.col("source"), "lang": F.col("lang"), "topic": text_topic(text)},
        estimated_tokens(text),
        F.coalesce(F.col("doc_id").cast("string"), text),
        name=name,
    )


def document_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling decision on every document."""
    return mixed_documents(read_table(spark, folder, "documents")).select("doc_id", "mixing.*")
