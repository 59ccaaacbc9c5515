"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage consumes the previous stage's output. All but the last preserve their input columns, regardless of the names
or contents of any extra columns, and all accept empty input. Near-duplicate removal runs before substring
deduplication, which would otherwise leave fragments of the duplicates behind. No stage truncates long texts.
"""

import argparse
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import byte_bpe, classifier
from quotemill.llm.corpus import Corpus
from quotemill.llm.decontamination import drop_contaminated
from quotemill.llm.near_duplicates import drop_near_duplicates
from quotemill.llm.repeats import drop_repeats
from quotemill.llm.tokenizing import resolve_vocabulary_path
from quotemill.runtime import create_scratch_folder
from quotemill.session import build_session
from quotemill.sources import files
from quotemill.sources.tables import claim, write_dataset


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop the documents it rejects.

    Rows are classified by text only, with null treated as empty, so duplicate rows get the same result.
    If there are no labels, all rows are kept. Very long texts are processed in chunks.
    """
    return classifier.train(docs, Corpus(spark, sf_dir).training_labels()).keep(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest id per group.

    Only one row is kept per id. Rows with a null id or no words are never treated as near-duplicates.
    Very long texts are compared on all of their shingles.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines and passages that also occur in a document with a lower id, and recompute `n_chars`.

    Documents that become empty are dropped; those already null or empty are kept. Rows with the same id are not
    deduplicated against each other. A very long text needs about twenty times its size in memory.
    """
    deduped_df = drop_repeats(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, regardless of id.

    Null and empty texts are kept. Very long texts are searched in chunks.
    """
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return `doc_id`, `token_ids`, `n_tokens` and the SHA-256 of the decoded tokens.

    The digest matches that of the original text. Each input row produces one output row. Null text is treated as
    empty and has no tokens. Long texts are not truncated.
    """
    return byte_bpe.encode(
        docs, byte_bpe.multilingual_vocabulary(), decoded=True
    ).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each to `<output>/<name>` and reading it back for the next.

    Without `output`, results go to a scratch folder on shared storage. With it, an interrupted run resumes after its
    last completed stage, and rerunning a stage reruns all downstream stages. If `output` was built from different
    documents, labels, benchmark items or BPE ranks, it is left unchanged and `ForeignFolder` is raised.
    """
    corpus = Corpus(spark, sf_dir)
    output = output or create_scratch_folder(spark, "corpus")
    ranks_checksum = zlib.crc32(
        resolve_vocabulary_path(byte_bpe.MULTILINGUAL_RANKS).read_bytes()
    )
    claim(
        spark,
        output,
        f"the corpus version {corpus.version('documents', 'labels', 'benchmark')}-{ranks_checksum:X}",
    )
    docs, is_complete = corpus.documents(), True
    for name, stage in STAGES:
        is_complete = is_complete and files.exists(spark, f"{output}/{name}/_SUCCESS")
        if not is_complete:
            write_dataset(stage(spark, docs, sf_dir), output, name)
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus",
        help="a folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output", help="where the result of each stage goes")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
