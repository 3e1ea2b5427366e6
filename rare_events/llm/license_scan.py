"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), in pure Spark SQL.

Each text is split into sentences, which are normalised and mapped to known licence sentence ids.
Ordered rules are then matched against the id sequence. The scan is a single column expression, so
it needs no shuffle.
"""

import re
from itertools import starmap

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from rare_events.llm.license_catalog import (
    CATALOG,
    FAMILIES,
    LicenseCatalog,
    LicenseRule,
)
from rare_events.llm.text import bind

UNKNOWN = "unknown"

# Sentences end at a full stop or blank line (also inside code comments), not at a single newline.
_SENTENCE_END_PATTERN = r"\.(?<!\bv\.)\s|\n[ \t\r*#/;]*+\n"
_LEGAL_KEYWORD_PATTERN = "licens|warrant|redistribut"


def scan_licenses(text: Column, catalog: LicenseCatalog = CATALOG) -> Column:
    """Return a struct describing the licences declared in a text.

    - `licenses`: the distinct licences, in order of appearance.
    - `family`: the most restrictive of their families. If no licence matches, it is `unknown` when
      the text contains a legal sentence, and null otherwise.
    - `sentence_ids`: the ids of the legal sentences in order, with `unknown` for any not in the
      catalogue. An unknown sentence breaks a rule match, while ordinary prose does not.

    Null and empty texts have no sentences, and long texts are not truncated. No other column is
    read, so duplicate rows get identical results and names cannot collide.
    """
    family_ranks = {rule.license: FAMILIES.index(rule.family) for rule in catalog.rules}
    rank_map = map_from_arrays(
        lit(list(family_ranks)), lit(list(family_ranks.values()))
    )

    def build_result(sentence_ids: Column, licenses: Column) -> Column:
        max_rank = array_max(transform(licenses, lambda name: rank_map[name]))
        fallback_family = when(size(sentence_ids) > 0, UNKNOWN)
        return struct(
            licenses.alias("licenses"),
            coalesce(get(lit(list(FAMILIES)), max_rank), fallback_family).alias(
                "family"
            ),
            sentence_ids.alias("sentence_ids"),
        )

    return bind(
        identify_sentences(text, catalog),
        lambda ids: bind(
            match_rules(ids, catalog), lambda licenses: build_result(ids, licenses)
        ),
    )


def identify_sentences(text: Column, catalog: LicenseCatalog = CATALOG) -> Column:
    """Return the ids of a text's legal sentences, in order of appearance."""

    def has_keyword(passage: Column) -> Column:
        return exists(
            lit(catalog.cues.split()), lambda keyword: passage.contains(keyword)
        )

    def match_sentence(sentence: Column) -> Column:
        def locate_pattern(sentence_id: str, pattern: str) -> Column:
            position = regexp_instr(sentence, lit(rf"\b{pattern}\b"))
            return struct(position.alias("at"), lit(sentence_id).alias("id"))

        def mark_unknown(matched_ids: Column) -> Column:
            is_unknown = (size(matched_ids) == 0) & sentence.rlike(
                _LEGAL_KEYWORD_PATTERN
            )
            return when(is_unknown, lit([UNKNOWN])).otherwise(matched_ids)

        # Headings and list items often lack a full stop, so a sentence may match several patterns.
        matches = array(*starmap(locate_pattern, catalog.sentences.items()))
        return bind(
            sort_array(F.filter(matches, lambda m: m["at"] > 0))["id"], mark_unknown
        )

    # Most texts contain no keyword, so filter first to avoid splitting them.
    candidates = F.filter(array(lower(text)), has_keyword)
    segments = flatten(
        transform(candidates, lambda doc: split(doc, _SENTENCE_END_PATTERN))
    )
    sentences = F.filter(segments, has_keyword)
    return flatten(transform(transform(sentences, _normalise_sentence), match_sentence))


def match_rules(sentence_ids: Column, catalog: LicenseCatalog = CATALOG) -> Column:
    """Return the distinct matching licences. Rules run in order and consume matched sentences."""
    sequence = concat(lit(" "), array_join(sentence_ids, " "), lit(" "))
    for rule in catalog.rules:
        sequence = regexp_replace(
            sequence, _rule_pattern(rule, catalog), f"<{rule.license}> "
        )
    return array_distinct(regexp_extract_all(sequence, lit("<([^>]+)>")))


def _normalise_sentence(sentence: Column) -> Column:
    words = trim(regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    return replace(words, lit("licenc"), lit("licens"))


def _rule_pattern(rule: LicenseRule, catalog: LicenseCatalog) -> str:
    terms = re.findall(r"(\w+)(\??)", rule.sentences)
    if missing := [name for name, _ in terms if name not in catalog.sentences]:
        raise ValueError(
            f"The rule for {rule.license} names unknown sentences: {missing}."
        )
    return "(?<= )" + "".join(f"(?:{name} ){optional}" for name, optional in terms)
