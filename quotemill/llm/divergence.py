"""Quality rules by distribution divergence, in built-in expressions only.

Prose in one language has a steady mix of letters, spaces and punctuation, and of its most common words. Lists, tables,
shouting and keyword spam do not. Each document's two histograms are compared with its language's by the Jensen-Shannon
distance, which runs from 0 for equal distributions to 1 for disjoint ones.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.arrays import let
from quotemill.llm.rows import pack_rows
from quotemill.operators.skew import broadcast_if_small
from quotemill.runtime import checkpoint

CHARACTER_CLASSES = (
    "small letter",
    "white space",
    "capital",
    "digit",
    "punctuation",
    "symbol",
)
COMMON_WORDS = 16
# Every language's character mix is blended with the whole corpus's, as if it had so many documents more of that.
POOLED_DOCUMENTS = 10
# The pooled profile has the common words of so many of the largest languages.
POOLED_LANGUAGES = 8

# Capitals, digits and the punctuation of prose. Letters without case count as small, and whatever is left as symbols.
_RARER_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:!?'"()\p{Pd}\p{Pi}\p{Pf}¡¿…。、，""",
)
_LATIN_SMALL = "".join(filter(str.islower, map(chr, range(256))))
_LOW_32_BITS_MASK = 2**32 - 1
# A document's weight, which its words share as whole numbers, so that no sum depends on the order of its terms.
_WEIGHT_SCALE = 2**24
_OUTPUT_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept character_distance word_distance"
).split()


@dataclass(frozen=True)
class QualityThresholds:
    """A text fails the base rules with under `min_words`, or over `max_repeat_percent` of them in repeated windows.

    Short texts stray further by chance. So the words are judged only from `min_words_for_histogram` on, and both
    distances may exceed their limits by twice what a random sample of as many words adds on average.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_words_for_histogram: int = 80
    max_character_distance: float = 0.18
    max_word_distance: float = 0.17

    def fails_base_rules(self, n_words: Column, n_repeat_words: Column) -> Column:
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def fit_profiles(
    documents: DataFrame,
    common_words: int = COMMON_WORDS,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """What is usual for each `lang`, from all `documents` that pass the base rules: `class_shares` and `vocabularies`.

    Every document has the same say, however long. A class's share is its median over them. A vocabulary has the
    `words` of letters alone, as written, that most documents have, and their mean `shares`, followed by that of all
    other words. The row whose `lang` is null is the pooled profile, of all languages together. There is no least
    number of documents: a small language just stays closer to that. Without a `lang` column, every `lang` is null.
    """
    tallies = checkpoint(_aggregate_profile_entries(documents, common_words, limits))
    number, share = (
        F.split_part("entry", F.lit(" "), F.lit(part)).cast("int") for part in (2, 3)
    )
    of_each_class = (
        F.when(number == at, share) for at in range(len(CHARACTER_CLASSES))
    )
    medians = [
        F.percentile(shares, 0.5, F.col("documents")) for shares in of_each_class
    ]
    usual = _normalize_counts(F.array(medians)).alias("own"), F.sum(
        F.when(number == 0, F.col("documents"))
    ).alias("documents")
    classes = tallies.filter(_is_class_entry())
    pooled, n_documents = classes.agg(*usual).first()

    def blended(own: Column, common: Column) -> Column:
        return (F.col("documents") * own + POOLED_DOCUMENTS * common) / (
            F.col("documents") + POOLED_DOCUMENTS
        )

    top = F.sort_array(F.collect_list(F.struct("rank", "entry", "weight"))).alias("top")
    word_shares = _normalize_counts(
        _append_remainder(F.col("top.weight"), F.col("documents") * _WEIGHT_SCALE)
    )
    vocabulary = F.struct(
        F.col("top.entry").alias("words"), word_shares.alias("shares")
    )
    pooled_shares = F.lit(pooled).cast("array<double>")
    languages = (
        classes.dropna(subset=["lang"])
        .groupBy("lang")
        .agg(*usual)
        .join(
            tallies.filter(~_is_class_entry()).groupBy("lang").agg(top), "lang", "left"
        )
        .withColumn("class_shares", F.zip_with("own", pooled_shares, blended))
        .withColumn(
            "vocabularies", F.when(F.col("top").isNotNull(), F.array(vocabulary))
        )
    )
    largest = languages.orderBy(F.desc("documents"), "lang").limit(POOLED_LANGUAGES)
    pool = largest.agg(
        F.lit(None),
        pooled_shares,
        F.sort_array(F.flatten(F.collect_list("vocabularies"))),
    )
    profiles = languages.select("lang", "class_shares", "vocabularies")
    return profiles.union(pool) if n_documents else profiles


def evaluate_quality(
    documents: DataFrame,
    profiles: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add each whole text's counts, `base_failed`, `kept`, `character_distance` and `word_distance`.

    Words are runs of anything but ASCII white space. The counts are `n_words`; `word_chars`, their code points;
    `n_symbols`, the characters among `#*$%&|<>`; `n_dup_lines`, the lines with a word that equal an earlier one; and
    `n_repeat_words`, the words in three-word windows that occur more than once.

    Every row is returned and judged on its own, whatever its id. A null text is empty, and so fails the base rules.
    One whose `lang` is null, missing or has no profile is judged by the pooled one, and by the nearest vocabulary in
    it. A distance is null, and counts for nothing, if the text has no words or there is nothing to compare it with.
    A text right on a limit is kept. Columns with the added names are replaced; no rows give no rows.
    """
    profiles = broadcast_if_small(profiles)
    usual = ["class_shares", "vocabularies"]
    rows = pack_rows(documents.drop(*_OUTPUT_COLUMNS), lang=_language(documents)).join(
        profiles, "lang", "left"
    )
    for (pooled,) in (
        profiles.filter(F.col("lang").isNull())
        .select(F.to_json(F.struct(*usual)))
        .take(1)
    ):
        pool = F.from_json(F.lit(pooled), profiles.select(usual).schema)
        rows = rows.withColumns({name: F.coalesce(name, pool[name]) for name in usual})
    text = F.coalesce("row.text", F.lit(""))
    # Coming out of a generator, the measures are computed once, however a caller filters on them.
    measured = _with_text_features(rows, text).select(
        "row", F.inline(F.array(_quality_metrics(text)))
    )

    n_words = F.col("n_words")
    base_failed = limits.fails_base_rules(n_words, F.col("n_repeat_words"))
    odd_characters = _exceeds_threshold(
        "character_distance", limits.max_character_distance, len(CHARACTER_CLASSES)
    )
    odd_words = _exceeds_threshold(
        "nearest.distance", limits.max_word_distance, F.col("nearest.bins")
    )
    kept = ~(
        base_failed
        | odd_characters
        | (odd_words & (n_words >= limits.min_words_for_histogram))
    )
    verdicts = {
        "base_failed": base_failed,
        "kept": kept,
        "word_distance": F.col("nearest.distance"),
    }
    return measured.withColumns(verdicts).select("row.*", *_OUTPUT_COLUMNS)


def jensen_shannon_distance(one: Column, other: Column) -> Column:
    """Between two arrays of shares that each sum to 1."""

    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    return F.sqrt(
        F.greatest(
            F.lit(0.0),
            _array_sum(F.zip_with(one, other, lambda p, q: term(p, q) + term(q, p)))
            / 2,
        )
    )


def _language(documents: DataFrame) -> Column:
    return F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")


def _is_class_entry() -> Column:
    return F.col("entry").startswith(" ")


def _aggregate_profile_entries(
    documents: DataFrame, common_words: int, limits: QualityThresholds
) -> DataFrame:
    """Per language, the `documents` and `weight` of each `entry`: a common word, or a class and its share per mille.

    The latter begin with a space, which no word does. So one pass and one aggregation serve both.
    """
    words = F.col("words")
    n_words = F.col("n_words")
    is_occurrence = F.col("at") < F.col("n_words")
    shares = F.transform(
        _normalize_counts(F.col("class_counts")),
        lambda share: F.rint(share * 1000).cast("int"),
    )
    classes = F.transform(
        shares, lambda share, at: F.concat_ws(" ", F.lit(""), at, share)
    )
    fails = limits.fails_base_rules(
        n_words, _count_repeated_words(words, F.col("windows")).cast("long")
    )
    counted = (
        _with_text_features(
            documents.select(_language(documents).alias("lang"), "text"), F.col("text")
        )
        .withColumn("n_words", F.size(words).cast("long"))
        .select(
            "lang",
            n_words,
            F.when(~fails, F.concat(words, F.array_distinct(words), classes)).alias(
                "entries"
            ),
        )
        .select("lang", n_words, F.posexplode_outer("entries").alias("at", "entry"))
        .groupBy("lang", "entry")
        .agg(
            F.count_if(~is_occurrence).alias("documents"),
            F.sum(F.when(is_occurrence, F.floor(_WEIGHT_SCALE / n_words))).alias(
                "weight"
            ),
        )
    )
    # A filter on the entry alone would be pushed below the count, and would test every occurrence.
    is_eligible = (
        F.when(
            _is_class_entry() | F.col("entry").rlike(r"^[\p{L}\p{M}]+\z"),
            F.col("documents"),
        )
        > 0
    )
    rivals = Window.partitionBy("lang", F.when(_is_class_entry(), F.col("entry")))
    rank = F.row_number().over(
        rivals.orderBy(F.desc("documents"), F.desc("weight"), "entry")
    )
    return (
        counted.filter(is_eligible)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= common_words)
    )


def _exceeds_threshold(distance: str, limit: float, bins: Column | int) -> Column:
    by_chance = F.try_divide(F.lit(bins) - 1, 8 * math.log(2) * F.col("n_words"))
    return F.coalesce(F.col(distance) > F.sqrt(limit**2 + 2 * by_chance), F.lit(False))


def _with_text_features(rows: DataFrame, text: Column) -> DataFrame:
    """Add the text's `words`, `word_chars`, `rare` characters, `class_counts` and sorted `windows`.

    These are columns of their own because only what stands outside a lambda is compiled; a sort within one is boxed.
    """
    words = F.col("words")
    word_chars = F.col("word_chars")
    rare = F.col("rare")
    # A plain list of characters is matched fastest, so it takes out the bulk of small letters and white space.
    bulk = f"[{_LATIN_SMALL}{string.whitespace}]+"
    other_small = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
    named = F.array(
        *(
            F.length(F.regexp_replace(rare, f"[^{members}]+", ""))
            for members in _RARER_CLASSES
        )
    )
    plain = F.array(word_chars - F.length(rare), F.length(text) - word_chars)

    def window(word: Column, at: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)), 32
            )
            + at
        )

    return (
        rows.withColumn("words", F.array_remove(F.split(text, r"\s+"), ""))
        .withColumn(
            "rare", F.regexp_replace(F.regexp_replace(text, bulk, ""), other_small, "")
        )
        .withColumn("word_chars", F.length(F.concat_ws("", words)))
        .withColumn(
            "class_counts", F.concat(plain, _append_remainder(named, F.length(rare)))
        )
        .withColumn("windows", F.sort_array(F.transform(words, window)))
    )


def _quality_metrics(text: Column) -> Column:
    words = F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.length(F.regexp_replace("rare", "[^#*$%&|<>]+", "")),
        "n_dup_lines": let(
            lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(words, F.col("windows")),
    }

    def by_words(vocabulary: Column) -> Column:
        distance = jensen_shannon_distance(
            _normalize_counts(_word_counts(words, vocabulary.words)), vocabulary.shares
        )
        return F.struct(
            distance.alias("distance"), F.size(vocabulary.shares).alias("bins")
        )

    by_characters = jensen_shannon_distance(
        _normalize_counts(F.col("class_counts")), F.col("class_shares")
    )
    is_defined = F.col("class_shares").isNotNull() & (F.size(words) > 0)
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.when(is_defined, by_characters).alias("character_distance"),
        F.when(is_defined, F.array_min(F.transform("vocabularies", by_words))).alias(
            "nearest"
        ),
    )


def _word_counts(words: Column, common: Column) -> Column:
    def ranks_in(listed: Column) -> Column:
        return F.array_remove(
            F.transform(words, lambda word: F.find_in_set(word, listed)), 0
        )

    def counts(ranks: Column) -> Column:
        return F.transform(
            common,
            lambda _word, at: F.size(ranks) - F.size(F.array_remove(ranks, at + 1)),
        )

    return _append_remainder(
        let(let(F.array_join(common, ","), ranks_in), counts), F.size(words)
    )


def _count_repeated_words(words: Column, windows: Column) -> Column:
    """`windows` has a short hash of each window above its place. The few with equal hashes are compared by words."""

    def spelled(window: Column) -> Column:
        at = window.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        spelling = F.concat_ws(" ", *(F.get(words, at + step) for step in range(3)))
        return F.struct(spelling.alias("words"), at.alias("at"))

    def covered(ordered: Column) -> Column:
        def is_repeated(own: Column, at: Column) -> Column:
            return (own.words == F.get(ordered, at - 1).words) | (
                own.words == F.get(ordered, at + 1).words
            )

        return F.flatten(
            F.transform(
                F.filter(ordered, is_repeated),
                lambda own: F.sequence(own.at, own.at + 2),
            )
        )

    seconds = F.sequence(F.lit(1), F.size(windows) - 1)
    equal = F.filter(
        seconds,
        lambda at: F.shiftright(windows[at].bitwiseXOR(windows[at - 1]), 32) == 0,
    )
    suspects = F.array_distinct(
        F.flatten(F.transform(equal, lambda at: F.array(windows[at - 1], windows[at])))
    )
    repeated = F.array_distinct(
        let(F.sort_array(F.transform(suspects, spelled)), covered)
    )
    return F.when(F.size(words) > 3, F.size(repeated)).otherwise(0)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, number: total + number)


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts.cast("array<double>"),
        lambda counts: F.array_append(counts, total - _array_sum(counts)),
    )


def _normalize_counts(counts: Column) -> Column:
    return let(
        counts,
        lambda own: let(
            _array_sum(own),
            lambda total: F.transform(own, lambda n: F.try_divide(n, total)),
        ),
    )
