"""From raw documents to a deduplicated, clean, mixed and tokenized corpus.

Each stage gets the documents that its predecessor kept and returns documents
with the same columns; the last returns token ids. Every stage's result is
written to the shared folder before the next one reads it, so a lost executor
costs at most part of one stage; what a stage has written on its way is deleted
when the next one starts.

Null and empty texts pass every stage as they are. Rows without an id stay; rows
that repeat an id are kept, dropped or copied together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectpanel.llm.bloom import join_few
from effectpanel.llm.byte_bpe import encode_texts, read_ranks
from effectpanel.llm.mixing import mix_sources, take_copies
from effectpanel.llm.near_duplicates import near_duplicate_groups
from effectpanel.llm.queries import learning_labels
from effectpanel.llm.secret_scan import mask_secrets
from effectpanel.llm.stored import stored, tidy
from effectpanel.llm.toxicity import THRESHOLD, learn_toxicity, score_toxicity


@tidy
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = learn_toxicity(docs, learning_labels(spark, sf_dir))
    scored = score_toxicity(docs, model, score_col="_toxicity")
    return scored.filter(F.col("_toxicity") < THRESHOLD).select(docs.columns)


@tidy
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_duplicate_groups(docs).filter("NOT kept").select("doc_id").distinct()
    return join_few(docs, stored(dropped, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


@tidy
def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@tidy
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target weights."""
    return take_copies(docs, stored(mix_sources(docs).select("doc_id", "copies"), "mix"))


@tidy
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = read_ranks(spark)
    decoded = encode_texts(docs, ranks, decoded_col="decoded")
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    n_tokens = (F.length("ids") / 4).cast("long")
    return decoded.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"), "ids", same.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
