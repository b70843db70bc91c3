"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written before the next stage reads it.  All but the last keep the columns of
``documents`` and only take rows away:

* language: documents without a recognisable language go;
* near duplicates: of each group of similar documents one stays;
* benchmark leaks: documents that contain benchmark items go;
* mixing: documents are drawn to target weights of source, language and topic;
* token files: the rest is encoded, written, and listed as read from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.llm import decontaminate, language_id, mixing, near_dedup, token_files
from utxolake.llm.bitmap import marked_members
from utxolake.session import run_dir
from utxolake.sinks.tables import stored
from utxolake.sources.tables import read_table

#: Where the lowest accepted language score lies between chance (0) and the score that nearly all labelled documents reach (1).
LANGUAGE_LIMIT = 0.9


def lowest_language_score(predicted: DataFrame, languages: int) -> float:
    """Lowest score at which a document counts as written in the predicted language.

    Scores depend on the number of languages and on how well they were learned,
    so the limit comes from all labelled documents that the model has not seen:
    99 % of those it gets right score higher.
    """
    chance = 1 / languages
    right = predicted.filter(language_id.is_held_out(F.col("document.doc_id"))).filter("prediction.lang_pred = document.lang")
    usual = right.agg(F.percentile_approx("prediction.score", 0.01)).first()[0]
    return chance if usual is None else chance + LANGUAGE_LIMIT * (usual - chance)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each text is scored once, into a table that both the limit and the choice are read from."""
    model = language_id.fit_language_model(docs.filter(~F.coalesce(language_id.is_held_out(F.col("doc_id")), F.lit(False))))
    if model is None:
        return docs
    predicted = docs.select(F.struct("*").alias("document"), language_id.predicted_language(F.col("text"), model).alias("prediction"))
    predicted = stored(predicted, f"{run_dir(spark, 'languages')}/predicted")
    prediction, lowest = F.col("prediction"), lowest_language_score(predicted, len(model.classes))
    known = (prediction["lang_pred"] != language_id.UNDETERMINED) & (prediction["score"] >= lowest)
    return predicted.filter(known).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rows count as the same only if both id and text are equal, as ids may be missing or repeated.

    Of the rows with equal id and text one stays.  Rows with an id come first
    when a group's document is chosen.  Most rows are no copies, which a filter
    of the copies' hashes tells on the spot; only the others meet the list of
    copies.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    judged = near_dedup.near_duplicates(docs.select(key.alias("key"), "text"), id_col="key")
    rows = judged.groupBy(F.col("doc_id").alias("special")).agg(F.every("kept").alias("kept"), F.count(F.lit(1)).alias("times"))
    base = run_dir(spark, "near-duplicate-rows")
    special = stored(rows.filter("NOT kept OR times > 1").drop("times"), f"{base}/special")
    hashes = special.select(F.xxhash64("special").alias("hash"))
    rows = marked_members(docs.select(F.struct("*").alias("document"), key.alias("key")), F.xxhash64("key"), hashes, f"{base}/filter")
    met = rows.filter("listed").join(special, F.col("key").eqNullSafe(F.col("special")), "left")
    stay = met.filter("special IS NULL OR kept").select("document", "key", "listed").dropDuplicates(["key"])
    return rows.filter("NOT listed").unionByName(stay).select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    leaks = decontaminate.leaked_items(docs, read_table(spark, folder, "benchmark"))
    return docs.filter(F.size(leaks) == 0)


def draw_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "text", "lang", "source")
    return mixing.mixed_documents(rows).filter("mixing.sampled").select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return token_files.tokenize_to_files(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", draw_mixture),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the listing of the token files."""
    base = run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"{base}/{i}")
    return docs
