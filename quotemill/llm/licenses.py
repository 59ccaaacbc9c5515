"""Rule-based licence detection using only built-in Spark expressions.

Texts are split into sentences, which are normalised and looked up in a catalogue. This reduces each document to a short
sequence of sentence ids, and the rules are applied to it in order. A rule consumes the sentences it matches, so a
licence is not also reported as a shorter one that it contains (German, Manabe and Inoue, "A sentence-matching method
for automatic license identification of source code files", 2010).
"""

import json
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.arrays import let
from quotemill.llm.license_catalogue import (
    CATEGORIES,
    UNKNOWN,
    LicenseCatalogue,
    LicenseRule,
    build_standard_catalogue,
)
from quotemill.llm.rows import document_id, text_hash

# Maximum number of unmatched sentences (e.g. clause numbers, headings) between two sentences of the same licence.
MAX_GAP = 5

# Phrases that precede the licence name in a one-line notice.
_SUBJECT = r"(?:(?:this|the|all) (?:\w+ ){1,3}?(?:is|are) )?"
_LEAD_IN = (
    rf"{_SUBJECT}(?:licen[sc]ed|released|distributed|published|available) under(?: the terms of)?"
    r"|spdx licen[sc]e identifier|licen[sc]e"
)
# Prefixes that mark a sentence as a licence notice or grant, even if its wording is not in the catalogue.
_LICENSE_STATEMENT = (
    rf"{_SUBJECT}(?:licen[sc]ed under|\w+ under\b.*?\b(?:licen[sc]e|terms))|spdx licen[sc]e|licen[sc]e:\s*\w"
    r"|permission (?:is (?:hereby )?granted|to use)|redistribution and use|this \w+ is free software"
)
# Delimiters that can start trailing text after a notice, and the maximum number of them within a licence name.
_TAIL = r"(?=[(;,\n]|\s\p{Pd}+\s|\s(?i:see)\s)"
_NAME_PARTS = 10
# Normalisation rules, applied in order to both lower-cased input sentences and catalogue wordings.
_REWRITES = (
    (r"(?<=\d)\.0\b", ""),
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\p{N}]+", " "),
    (rf"^ ?(?:{_LEAD_IN})\b", "under"),
    (
        r"^ ?neither the name of .* nor the names",
        "neither the name of holder nor the names",
    ),
    (r"\b(?:the|an?|licen[sc]e|version|v|only|international|unported)\b|v(?=\d)| ", ""),
)
_MARGIN = r"[^\p{L}\p{N}\n]*+"
# Applied in order, these rewrites split an SPDX expression into one tag per licence and strip `WITH` exceptions.
_TERM = r" [ (]*+[\w.+-]++"
_EXCEPTION = r" ++WITH ++[\w.-]++"
_JOINT = r"[ )]++(?i:and|or(?! later))(?= )"
_SPDX_REWRITES = (
    (
        rf"(SPDX-License-Identifier:|\G(?!\A))({_TERM})(?:{_EXCEPTION})?{_JOINT}",
        "$1$2. License:",
    ),
    (rf"(License(?:-Identifier)?:{_TERM}){_EXCEPTION}", "$1"),
)


def scan_licenses(
    documents: DataFrame,
    catalogue: LicenseCatalogue | None = None,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Return `doc_id`, the detected `licenses` in rule order, their most restrictive `category`, and `sentence_ids`.

    The full text is scanned, ignoring case, punctuation, line wrapping and comment markers. Only known sentences
    are shuffled. A text with no known sentences, including a null or empty one, gets no licences and the category
    `none`. If its sentences satisfy no rule, the category is `unknown`. A notice, grant or SPDX id missing from the
    catalogue gets the sentence id `unknown`, which makes the category at least as restrictive as `unknown`. A notice
    may be followed by trailing text or another line. Every licence in an SPDX expression counts, including `OR`
    alternatives and licences that have a `WITH` exception.

    Rows are deduplicated on id and text; every other row gets its own result, even if its id is null.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    catalogue = catalogue or build_standard_catalogue()
    prefix_pattern = _build_prefix_pattern(catalogue.sentences.values())
    start_pattern = _build_prefix_pattern(
        wordings
        for name, wordings in catalogue.sentences.items()
        if name not in catalogue.titles
    )
    sentences = documents.select(
        document_id(),
        text_hash(),
        _split_sentences(F.col("text"), start_pattern).alias("sentences"),
    )
    sentences = sentences.select(
        "doc_id",
        "text_hash",
        F.posexplode_outer("sentences").alias("position", "sentence"),
    )

    # Only normalise sentences with a known prefix. Always keep the first sentence so that no document is dropped.
    has_known_prefix = _starts_with_pattern(F.col("sentence"), prefix_pattern)
    candidates = sentences.filter((F.zeroifnull("position") == 0) | has_known_prefix)
    sentence_id = _lookup_sentence_id(
        F.col("sentence"), _build_sentence_lookup(documents.sparkSession, catalogue)
    )
    matched = candidates.withColumn(
        "sentence_id", F.when(has_known_prefix, sentence_id)
    )
    known_sentences = F.collect_set(
        F.when(F.col("sentence_id").isNotNull(), F.struct("position", "sentence_id"))
    )
    doc_matches = matched.groupBy("doc_id", "text_hash").agg(
        F.sort_array(known_sentences).alias("known")
    )

    classified = doc_matches.withColumn(
        "licenses", _apply_rules(F.col("known"), catalogue, max_gap)
    )
    levels = {
        license: CATEGORIES.index(category)
        for license, category in catalogue.categories.items()
    }
    max_level = F.array_max(
        F.transform(
            "licenses",
            lambda license: _typed_literal(levels, "map<string, int>")[license],
        )
    )
    is_unknown = F.array_contains("known.sentence_id", UNKNOWN) | (
        (F.size("known") > 0) & max_level.isNull()
    )
    level = F.greatest(max_level, F.when(is_unknown, CATEGORIES.index(UNKNOWN)))
    category = F.coalesce(F.get(F.lit(list(CATEGORIES)), level), F.lit("none")).alias(
        "category"
    )
    return classified.select(
        "doc_id", "licenses", category, F.col("known.sentence_id").alias("sentence_ids")
    )


def normalize_sentence(sentence: Column) -> Column:
    """Lower-case a sentence and strip punctuation, stop words and copyright holder names for comparison."""
    return _apply_rewrites(F.lower(sentence), _REWRITES)


def _lookup_sentence_id(sentence: Column, sentence_lookup: Column) -> Column:
    """Return the id of the full sentence, falling back to the longest known notice that it starts with.

    An unmatched sentence returns `unknown` if it looks like a licence statement, and null otherwise.
    """

    def lookup_id(text: Column) -> Column:
        return F.try_element_at(sentence_lookup, normalize_sentence(text))

    def lookup_prefix_ids(parts: Column) -> Column:
        lengths = F.sequence(F.size(parts) - 1, F.lit(0), F.lit(-1))
        return F.array_compact(
            F.transform(
                lengths, lambda n: lookup_id(F.array_join(F.slice(parts, 1, n), ""))
            )
        )

    notice_ids = let(F.split(sentence, _TAIL, _NAME_PARTS + 1), lookup_prefix_ids)
    return F.coalesce(
        lookup_id(sentence),
        F.when(
            _starts_with_pattern(sentence, _to_lenient_pattern(_LEAD_IN)),
            F.get(notice_ids, 0),
        ),
        F.when(
            _starts_with_pattern(sentence, _to_lenient_pattern(_LICENSE_STATEMENT)),
            UNKNOWN,
        ),
    )


def _starts_with_pattern(sentence: Column, pattern: str) -> Column:
    return sentence.rlike(rf"^[^\p{{L}}\p{{N}}]*+{pattern}")


def _to_lenient_pattern(pattern: str) -> str:
    """Make a regex case-insensitive and let each space match any run of non-alphanumeric characters."""
    return "(?iu:" + pattern.replace(" ", r"[^\p{L}\p{N}]++") + ")"


def _apply_rewrites(text: Column, rewrites: Iterable[tuple[str, str]]) -> Column:
    for pattern, replacement in rewrites:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _build_prefix_pattern(sentences: Iterable[Iterable[str]]) -> str:
    """Build a regex that matches a notice lead-in or the first words of any of the given wordings."""
    wordings = (wording for wordings in sentences for wording in wordings)
    prefixes = sorted(
        {" ".join(re.findall(r"[^\W_]+", wording.lower())[:3]) for wording in wordings}
    )
    other_prefixes = [prefix for prefix in prefixes if not re.match(_LEAD_IN, prefix)]
    return _to_lenient_pattern("|".join([_LEAD_IN, *other_prefixes]))


def _split_sentences(text: Column, start_pattern: str) -> Column:
    """Split text into sentences.

    Licence texts can wrap at any word, so a line break alone ends a sentence only in the cases below.
    """
    name_continuation = rf"(?<=Public\s{{1,3}}){_MARGIN}Licen[sc]e\b(?!:)"
    delimiters = (
        r"\.(?<!\b[vV]\.)\s",
        r"[!?]\s",
        rf":\s[^\p{{L}}]{{0,40}}+(?=\p{{Lu}})(?={start_pattern})",
        # A blank line, or a line that starts with the capitalised prefix of a known sentence.
        rf"\n(?!{name_continuation}){_MARGIN}(?:\n|(?=\p{{Lu}})(?={start_pattern}))",
    )
    spdx_expanded = F.when(
        text.contains("SPDX-"), _apply_rewrites(text, _SPDX_REWRITES)
    ).otherwise(text)
    # Treat a licence tag line as a complete sentence.
    tags_terminated = F.regexp_replace(
        spdx_expanded, r"(Licen[sc]e(?:-Identifier)?: [^\n]*+)", "$1. "
    )
    text = F.when(text.contains("Licen"), tags_terminated).otherwise(text)
    return F.split(text, "(?=[.!?:\n])(?:" + "|".join(delimiters) + ")")


def _build_sentence_lookup(spark: SparkSession, catalogue: LicenseCatalogue) -> Column:
    """Build a map literal from normalised wording to sentence id.

    Collecting is safe because the catalogue is defined in code and does not grow with the data.
    """
    rows = [
        {"id": name, "wording": wording}
        for name, wordings in catalogue.sentences.items()
        for wording in wordings
    ]
    wordings = spark.createDataFrame(pa.Table.from_pylist(rows))
    sentence_ids = wordings.groupBy(
        normalize_sentence(F.col("wording")).alias("key")
    ).agg(F.min("id"))
    return _typed_literal(dict(sentence_ids.collect()), "map<string, string>")


def _apply_rules(
    sentences: Column, catalogue: LicenseCatalogue, max_gap: int
) -> Column:
    """Return the licences whose rules match a document's known sentences.

    Sentence ids are encoded as `<a><b> <c>`, with a space at each gap over `max_gap`, and rules are matched as regexes.
    """

    def encode_sentence(sentence: Column, index: Column) -> Column:
        exceeds_max_gap = (
            sentence.position - F.get(sentences, index - 1).position > max_gap + 1
        )
        return F.concat(
            F.when(exceeds_max_gap, " <").otherwise("<"),
            sentence.sentence_id,
            F.lit(">"),
        )

    def apply_rule(state: Column, rule: Column) -> Column:
        updated = _state(
            F.regexp_replace(state.rest, rule.pattern, F.lit(" ")),
            F.array_append(state.found, rule.license),
        )
        return F.when(
            state.rest.contains(rule.needs) & F.rlike(state.rest, rule.pattern), updated
        ).otherwise(state)

    schema = "array<struct<license: string, needs: string, pattern: string>>"
    rules = _typed_literal([*map(_compile_rule, catalogue.rules)], schema)
    empty = F.array().cast("array<string>")
    initial = _state(F.array_join(F.transform(sentences, encode_sentence), ""), empty)
    return F.when(
        F.size(sentences) > 0,
        F.array_distinct(F.aggregate(rules, initial, apply_rule).found),
    ).otherwise(empty)


def _state(remaining: Column, licenses: Column) -> Column:
    return F.struct(remaining.alias("rest"), licenses.alias("found"))


def _compile_rule(rule: LicenseRule) -> dict[str, str]:
    tokens = [
        (f"<{name.removesuffix('?')}>", name.endswith("?"))
        for name in rule.sentences.split()
    ]
    pattern = "".join(
        rf"(?:\Q{token}\E)" + "?" * is_optional for token, is_optional in tokens
    )
    return {
        "license": rule.license,
        "needs": next(token for token, is_optional in tokens if not is_optional),
        "pattern": f"^(?: ?{pattern})++$" if rule.alone else pattern,
    }


def _typed_literal(value: list | dict, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
