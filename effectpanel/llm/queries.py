"""The corpus jobs with their production parameters.

Each takes a session and the folder of the tables and returns the digest of its
operator's full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectpanel.llm.byte_bpe import encode_texts, read_ranks
from effectpanel.llm.fill_in_middle import fill_in_middle, frame_texts
from effectpanel.llm.lexical_search import search_documents
from effectpanel.llm.mixing import mix_sources
from effectpanel.llm.near_duplicates import near_duplicate_groups
from effectpanel.llm.quality_rules import judge_quality
from effectpanel.llm.repeated_passages import remove_repeated_passages
from effectpanel.llm.secret_scan import KINDS, find_secrets
from effectpanel.llm.stored import new_folder, stored
from effectpanel.llm.token_counts import count_tokens, read_model
from effectpanel.llm.toxicity import THRESHOLD, learn_toxicity, score_toxicity
from effectpanel.llm.url_filter import judge_urls
from effectpanel.llm.vector_search import top_products
from effectpanel.llm.web_archives import read_archives, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over shingles of four words, at a similarity of 0.8."""
    return near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages of fifty words are left to their first document."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def learning_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels to learn from; the other third is held out to measure accuracy."""
    return _table(spark, folder, "labels").filter(~_held_out())


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = learn_toxicity(docs, learning_labels(spark, folder))
    scores = score_toxicity(docs.select("doc_id", "text"), model)
    return scores.select(
        "doc_id",
        _held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and characters of every document under the unigram vocabulary."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, read_model(spark))
    n_chars = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", "n_tokens", n_chars.alias("n_chars"))


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the bytes they decode to, as digests."""
    ranks = read_ranks(spark)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    decoded = encode_texts(docs, ranks, decoded_col="decoded")
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


#: Hosts and folders with what is decided for them.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    listed = spark.createDataFrame(URL_RULES, "entry string, verdict string")
    judged = judge_urls(_table(spark, folder, "pages").select("page_id", "url"), listed)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, repeats counted."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind and the places of all."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    order = F.array_position(F.array(*[F.lit(k.name) for k in KINDS]), F.col("kind"))
    span = F.struct("start", order.alias("turn"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    base = F.when(~F.col("weak"), span)

    def listed(spans) -> Column:
        texts = F.transform(F.array_sort(F.collect_list(spans)), lambda s: s["span"])
        return F.array_join(texts, ",")

    found = (
        find_secrets(docs)
        .groupBy("doc_id")
        .agg(
            *[F.count_if((F.col("kind") == k) & ~F.col("weak")).alias(f"n_{k}") for k in ("assign", "access", "hex")],
            listed(base).alias("base"),
            listed(span).alias("spans"),
        )
    )
    counts = [F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return (
        docs.select("doc_id")
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            *counts,
            F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
            F.coalesce("spans", F.lit("")).alias("spans"),
        )
    )


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    judged = judge_quality(_table(spark, folder, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, in steps of 1/256."""
    vectors = _table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = vectors.select("vec_id", F.when(finite, steps).alias("vector"))
    return top_products(vectors.filter("vec_id % 50 = 0"), vectors)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    return search_documents(_table(spark, folder, "benchmark"), _table(spark, folder, "documents"), k=20)


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """A fill-in-the-middle example of every document, as digests of it and of the restored text."""
    framed = stored(frame_texts(_table(spark, folder, "documents")), "frames")
    return fill_in_middle(framed).drop("output")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is read back from web archives written of all pages."""
    archives = new_folder(spark, "archives")
    write_archives(_table(spark, folder, "pages"), archives)
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_archives(spark, archives).select(*names)
