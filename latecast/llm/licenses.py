"""Detect licence statements in documents using prioritised signature rules.

A single keyword pass over each text selects the rules whose regexes need to be evaluated. The scan
uses only row-level expressions, so it requires no shuffle.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
    zip_with,
)

from latecast.llm.arrays import count_below, let, literal_array
from latecast.llm.license_rules import RULES, Rule
from latecast.llm.rows import unique_column_name
from latecast.operators.frames import with_column_once

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = "struct<rule int, label string, keywords array<string>, regex string, confidence double>"


def with_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` and ``license_score`` to ``documents``.

    Each detection holds the match's zero-based word offsets (``start`` and exclusive ``end``), its
    ``rule`` index, ``label`` and ``confidence``, and a ``suppressed`` flag. A match is suppressed
    if a longer match contains it, or if it overlaps an earlier rule's match that is not itself
    contained in a longer one. ``licenses`` holds the sorted, distinct labels of the unsuppressed
    detections, and ``license_score`` is their maximum confidence.

    Null or empty text has no words and a score of 0. Each text is scanned in full and
    independently, so ids are ignored and duplicate rows get identical results.
    """
    lowercase_text = translate(
        coalesce("text", lit("")), ascii_uppercase, ascii_lowercase
    )
    scan = let(
        array_remove(split(lowercase_text, _SEPARATORS), ""),
        lambda words: struct(
            size(words).cast("long").alias("n_words"),
            let(sort_array(_match_rules(words, rules)), _resolve_overlaps).alias(
                "detections"
            ),
        ),
    )
    scan_col = unique_column_name(documents, "scan")
    result = col(scan_col)
    unsuppressed = F.filter(
        result["detections"], lambda detection: ~detection["suppressed"]
    )
    outputs = {
        "n_words": result["n_words"],
        "detections": result["detections"],
        "licenses": sort_array(array_distinct(unsuppressed["label"])),
        "license_score": zeroifnull(array_max(unsuppressed["confidence"])),
    }
    return (
        with_column_once(documents, scan_col, scan).withColumns(outputs).drop(scan_col)
    )


def _match_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches of the rules that have at least one keyword in ``words``."""
    rule_table = literal_array(
        (
            {
                "rule": index,
                "label": rule.label,
                "keywords": rule.keywords.split(),
                "regex": f" ({rule.pattern})(?= )",
                "confidence": rule.confidence,
            }
            for index, rule in enumerate(rules)
        ),
        _RULE_SCHEMA,
    )
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords.split()})

    def select_rules(keyword_hits: Column) -> Column:
        selected = F.filter(
            rule_table, lambda rule: arrays_overlap(rule["keywords"], keyword_hits)
        )
        return when(size(keyword_hits) > 0, selected).otherwise(
            F.slice(rule_table, 1, 0)
        )

    candidate_rules = let(
        array_intersect(words, literal_array(keywords, "string")), select_rules
    )

    def apply_rules(text: Column) -> Column:
        matching_rules = F.filter(
            candidate_rules, lambda rule: regexp_like(text, rule["regex"])
        )
        return flatten(
            transform(matching_rules, lambda rule: _find_match_spans(text, rule))
        )

    return let(concat(lit(" "), array_join(words, " "), lit(" ")), apply_rules)


def _find_match_spans(text: Column, rule: Column) -> Column:
    """Return the word spans matched by one rule.

    Matches are wrapped in brackets, which cannot occur in a word, to recover their word offsets.
    """

    def extract_spans(marked_words: Column) -> Column:
        starts = transform(
            marked_words, lambda word, i: when(word.startswith("["), i - 1)
        )
        ends = transform(marked_words, lambda word, i: when(word.endswith("]"), i))
        rule_fields = [
            rule[name].alias(name) for name in ("rule", "label", "confidence")
        ]
        return zip_with(
            F.filter(starts, lambda start: start.isNotNull()),
            F.filter(ends, lambda end: end.isNotNull()),
            lambda start, end: struct(
                start.alias("start"), end.alias("end"), *rule_fields
            ),
        )

    return let(
        split(regexp_replace(text, rule["regex"], lit(" [$1]")), " "), extract_spans
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Add a ``suppressed`` flag to each match. ``matches`` must be sorted by start offset."""

    def span_length(match: Column) -> Column:
        return match["end"] - match["start"]

    def contains(other: Column, match: Column) -> Column:
        encloses = (other["start"] <= match["start"]) & (other["end"] >= match["end"])
        return encloses & (span_length(other) > span_length(match))

    def takes_priority(other: Column, match: Column) -> Column:
        overlaps = other["end"] > match["start"]
        return overlaps & ~other["suppressed"] & (other["rule"] < match["rule"])

    def resolve(starts: Column, max_length: Column) -> Column:
        def is_suppressed(candidates: Column, match: Column, suppresses) -> Column:
            """Check only candidates that start near ``match``, which keeps the work linear."""
            first = count_below(starts, match["start"] - max_length)
            nearby = F.slice(
                candidates, first + 1, count_below(starts, match["end"]) - first
            )
            return exists(nearby, lambda other: suppresses(other, match))

        def suppress_by_priority(flagged: Column) -> Column:
            return transform(
                flagged,
                lambda m: m.withField(
                    "suppressed",
                    m["suppressed"] | is_suppressed(flagged, m, takes_priority),
                ),
            )

        flagged = transform(
            matches,
            lambda m: m.withField("suppressed", is_suppressed(matches, m, contains)),
        )
        return let(flagged, suppress_by_priority)

    max_length = array_max(transform(matches, span_length))
    return let(
        matches["start"],
        lambda starts: let(max_length, lambda length: resolve(starts, length)),
    )
