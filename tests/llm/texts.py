"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.schemas import LONG, TEXT, schema
from tests.feeds import make_df

DOCUMENTS = schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
BENCHMARK = schema(item_id=LONG, text=TEXT)

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row shard slot part order offset count score kept removed units place cut text_hash content group label learner "
    "key position sentence known licenses n_words spans item_id token_ids class_shares host counts dotted.name"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ÄÖ İ ẞ Straße 🪙🪙 漢字かな é    x\u0085 　 y",
    "it's  we'LL\n\n\n  <|endoftext|> 12345 \0 end \n",
    "a " * 300,
    "x" * 3000,
]

_STOP_WORDS = "the of and to in is it was for on".split()
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wa zö".split()


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def make_prose(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def spark_hash(*values: int | str) -> int:
    """Compute Spark's `xxhash64` of long and string values as a signed 64-bit integer."""
    digest = 42
    for value in values:
        data = (
            value.encode()
            if isinstance(value, str)
            else value.to_bytes(8, "little", signed=True)
        )
        digest = xxhash.xxh64_intdigest(data, digest)
    return digest - (digest >> 63 << 64)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` or `(doc_id, text, lang)` tuples."""
    return make_df(spark, DOCUMENTS, rows).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))
