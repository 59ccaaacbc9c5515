"""Queries that run each operator on the full tables of a corpus folder: `documents`, `pages`, `benchmark` and `labels`.

For operators with large outputs, the query returns sizes and digests that can be used to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import byte_bpe, classifier
from quotemill.llm.corpus import Corpus
from quotemill.llm.decontamination import find_contamination
from quotemill.llm.divergence import fit_profiles, evaluate_quality
from quotemill.llm.importance import resample
from quotemill.llm.licenses import scan_licenses
from quotemill.llm.minhash import MinHash
from quotemill.llm.near_duplicates import find_near_duplicates
from quotemill.llm.repeats import remove_repeats
from quotemill.llm.sharding import ShardTree, assign_shards
from quotemill.llm.site_templates import extract_main_text
from quotemill.llm.token_store import TokenStore
from quotemill.llm.tokenizing import resolve_vocabulary_path
from quotemill.runtime import create_scratch_folder


def document_shards(
    spark: SparkSession, sf_dir: str, num_shards: int = 24
) -> DataFrame:
    """Return each document's shard, slot, and shard after adding one more. Only the id is used, so `law` is `key`."""
    text = F.coalesce("text", F.lit(""))
    stats_df = (
        Corpus(spark, sf_dir)
        .documents()
        .select(
            "doc_id",
            (F.octet_length(text).cast("long") + 8).alias("size"),
            F.crc32(text).alias("text_crc32"),
        )
    )
    sharded_df = assign_shards(
        stats_df.withColumn("law", F.lit("key")), ShardTree.even(num_shards)
    )
    return sharded_df.withColumn(
        "grown_shard", ShardTree.even(num_shards + 1).shard_of(F.col("doc_id"))
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses declared in each document and how restrictive they are."""
    return scan_licenses(Corpus(spark, sf_dir).documents())


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the labels of the 20% holdout set."""
    corpus = Corpus(spark, sf_dir)
    documents_df = corpus.documents()
    return (
        classifier.train(documents_df, corpus.training_labels())
        .score(documents_df)
        .select(
            "doc_id",
            classifier.is_held_out(F.col("doc_id")).alias("held_out"),
            "score",
            (F.col("score") >= classifier.KEEP_THRESHOLD)
            .cast("int")
            .alias("predicted"),
        )
    )


def stored_token_ids(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, token count and token id checksum."""
    store = TokenStore(spark, create_scratch_folder(spark, "tokens"))
    store.write(
        Corpus(spark, sf_dir).documents(),
        resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts_df = extract_main_text(Corpus(spark, sf_dir).pages())
    return texts_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
    )


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and passages across the corpus and return each text with its removed spans."""
    deduplicated_df = remove_repeats(
        Corpus(spark, sf_dir).documents().select("doc_id", "text")
    )
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return deduplicated_df.withColumn("n_removed_chars", removed_chars)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark items, with a count and digest of those items."""
    corpus = Corpus(spark, sf_dir)
    return find_contamination(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _array_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(
    spark: SparkSession, sf_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return find_near_duplicates(Corpus(spark, sf_dir).documents(), MinHash(threshold))


def byte_bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.multilingual_vocabulary(tokenizer_dir)
    return byte_bpe.encode(
        Corpus(spark, sf_dir).documents(), vocabulary, decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _array_digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, divergences from its language's profile in this corpus, and quality verdict."""
    documents_df = Corpus(spark, sf_dir).documents().select("doc_id", "lang", "text")
    return evaluate_quality(documents_df, fit_profiles(documents_df)).drop(
        "lang", "text"
    )


def importance_sample(spark: SparkSession, sf_dir: str, percent: int = 25) -> DataFrame:
    """Return each document's importance weight, with the benchmark as the target, and its rank if sampled."""
    corpus = Corpus(spark, sf_dir)
    return resample(corpus.documents(), corpus.benchmark(), percent)


def _array_digest(values: Column) -> Column:
    return F.sha2(F.concat_ws(",", values), 256)
