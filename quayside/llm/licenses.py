"""License detection using the Dice coefficient of word bigrams, with built-in functions and no shuffle.

Each text is split into sentences, lines and paragraphs, which are compared with the templates both
individually and as contiguous spans. Two filters prune most comparisons without false negatives.
Size filter: sets with a coefficient of ``t`` differ in size by a factor of at most ``(2 - t) / t``.
Overlap filter: a match shares enough bigrams with its template that it must contain one of a few
keywords, so texts with no keyword, or too few shared bigrams, are skipped before segmentation.
"""

import json
import math
import re
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    transform,
    when,
)

from quayside.llm.documents import texts
from quayside.llm.license_templates import Template, build_standard_templates

# Limit the total size because the templates are embedded in the query plan.
MAX_TEMPLATE_CHARS = 8 * 2**20

_SPELLINGS = {"licence": "license", "https": "http"}
_SEPARATORS = "[^a-z0-9]+"
_COPYRIGHT = r"copyright\s+(?:\(c\)\s*|©\s*)?\d{4}[^.\n]{0,80}?(?=[.\n]|all rights|$)"
_SENTENCE_BREAK = r"(?<=[.!?])\s+"
_LINE_BREAK = r"[\r\n]+"
# A line without letters or digits, such as a blank line in a comment block.
_PARAGRAPH_BREAK = r"\n[^a-z0-9\n]*\n"
_EPSILON = 1e-9
_TEMPLATES_TYPE = "array<struct<license: string, bigrams: array<string>, smallest: int, largest: int, longest: int>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, the best ``license`` with its ``dice`` score, and all matched ``licenses`` sorted by name.

    Case, punctuation, layout and copyright lines are ignored. Each segment of a text is assigned to
    its most similar template, with ties broken by longest template and then by name. Null, empty or
    unlicensed texts get a null ``license`` and ``dice`` and an empty ``licenses`` array. Each row is
    scanned independently, regardless of its id or other columns.

    A span of lines or sentences is compared only with templates whose size bounds it satisfies, for both
    total and distinct bigram counts. It is dropped if a better-matching span covers at least half of it.
    """
    templates = build_standard_templates() if templates is None else templates
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates may hold {MAX_TEMPLATE_CHARS} characters in all; scan with a part at a time"
        )
    matches = _find_matches(col("text"), templates, min_dice)
    # Using a generator (explode) stops Spark from re-evaluating the search for each column below.
    matches_df = texts(documents).select(
        "doc_id", explode(array(matches)).alias("matches")
    )
    return matches_df.select(
        "doc_id",
        array_min("matches")["license"].alias("license"),
        (-array_min("matches")["negated_dice"]).alias("dice"),
        array_sort(array_distinct("matches.license")).alias("licenses"),
    )


def _find_matches(
    text: Column, templates: Sequence[Template], min_dice: float
) -> Column:
    """Return the best match for each segment of ``text`` that scores at least ``min_dice``."""
    min_size_ratio = min_dice / (2 - min_dice)
    entries, keywords, vocabulary, max_paragraphs = [], set(), set(), 1
    for template in templates:
        normalised = _normalise_template(template.text)
        bigrams = list(pairwise(filter(None, re.split(_SEPARATORS, normalised))))
        if bigram_set := set(bigrams):
            min_size = math.ceil(len(bigram_set) * min_size_ratio - _EPSILON)
            max_size = math.floor(len(bigram_set) / min_size_ratio + _EPSILON)
            bigram_strings = sorted(map(" ".join, bigram_set))
            max_length = math.floor(len(bigrams) / min_size_ratio + _EPSILON)
            bounds = {"smallest": min_size, "largest": max_size, "longest": max_length}
            entries.append(
                {"license": template.license, "bigrams": bigram_strings, **bounds}
            )
            vocabulary.update(bigram_strings)
            keywords |= _select_keywords(bigram_set, len(bigram_set) - min_size + 1)
            max_paragraphs = max(
                max_paragraphs, len(re.split(_PARAGRAPH_BREAK, normalised))
            )
    template_array = from_json(lit(json.dumps(entries)), _TEMPLATES_TYPE)

    def has_keyword(segment: Column) -> Column:
        return exists(
            split(segment, _SEPARATORS), lambda word: word.isin(sorted(keywords))
        )

    def meets_threshold(match: Column) -> Column:
        return -match["negated_dice"] >= min_dice - _EPSILON

    def search(normalised: Column) -> Column:
        def match_candidates(
            bigrams: Column, shared_bigrams: Column, candidates: Column
        ) -> Column:
            segments = array_distinct(
                F.filter(_parts(normalised, max_paragraphs), has_keyword)
            )
            segment_matches = F.filter(
                transform(
                    segments,
                    lambda segment: _best_match(_extract_bigrams(segment), candidates),
                ),
                meets_threshold,
            )
            spans = _let(
                _segment_offsets(normalised),
                lambda offsets: _find_span_matches(
                    bigrams, shared_bigrams, offsets, candidates, meets_threshold
                ),
            )
            return when(
                F.size(candidates) > 0,
                concat(
                    segment_matches,
                    _suppress_overlapping_matches(
                        spans, array_max(candidates["longest"])
                    ),
                ),
            )

        def prefilter_and_match(bigrams: Column) -> Column:
            def match_shared_bigrams(shared_bigrams: Column) -> Column:
                return _let(
                    _filter_candidate_templates(shared_bigrams, template_array),
                    lambda candidates: match_candidates(
                        bigrams, shared_bigrams, candidates
                    ),
                )

            return _let(
                transform(
                    bigrams,
                    lambda bigram: when(bigram.isin(sorted(vocabulary)), bigram),
                ),
                match_shared_bigrams,
            )

        return coalesce(
            when(
                has_keyword(normalised),
                _let(_extract_bigrams(normalised), prefilter_and_match),
            ),
            array(),
        )

    return _let(_normalise(text), search)


def _filter_candidate_templates(shared_bigrams: Column, templates: Column) -> Column:
    """Return the templates that overlap ``shared_bigrams`` enough for a match to be possible."""

    def filter_by_overlap(bigrams: Column) -> Column:
        size_filtered = F.filter(
            templates, lambda entry: F.size(bigrams) >= entry["smallest"]
        )
        return F.filter(
            size_filtered,
            lambda entry: F.size(array_intersect(bigrams, entry["bigrams"]))
            >= entry["smallest"],
        )

    return _let(
        array_distinct(F.filter(shared_bigrams, lambda bigram: bigram.isNotNull())),
        filter_by_overlap,
    )


def _find_span_matches(
    bigrams: Column,
    shared_bigrams: Column,
    offsets: Column,
    templates: Column,
    meets_threshold: Callable[[Column], Column],
) -> Column:
    """For each line or sentence, return the matching spans that start there, with their word offsets.

    ``shared_bigrams`` is ``bigrams`` with nulls in place of those not found in any template. An all-null
    segment can only lower a span's score, so it is skipped as a starting point.
    """

    def find_spans_from(start: Column, segment_index: Column) -> Column:
        def slice_from_start(values: Column, count: Column) -> Column:
            return F.slice(values, start + 1, count)

        def match_spans(candidates: Column) -> Column:
            def score_span(end: Column) -> Column:
                size_filtered = F.filter(
                    candidates,
                    lambda entry: (end - start - 1).between(
                        entry["smallest"], entry["longest"]
                    ),
                )
                match = _best_match(
                    slice_from_start(bigrams, end - start - 1), size_filtered
                )
                return struct(
                    match.alias("match"), start.alias("start"), end.alias("end")
                )

            max_length = array_max(candidates["longest"])
            ends = F.filter(
                F.slice(offsets, segment_index + 2, max_length + 1),
                lambda end: end - start - 1 <= max_length,
            )
            return F.filter(
                transform(ends, score_span), lambda span: meets_threshold(span["match"])
            )

        has_shared_bigram = exists(
            slice_from_start(shared_bigrams, get(offsets, segment_index + 1) - start),
            lambda bigram: bigram.isNotNull(),
        )
        candidates = _filter_candidate_templates(
            slice_from_start(shared_bigrams, array_max(templates["longest"])), templates
        )
        return coalesce(when(has_shared_bigram, _let(candidates, match_spans)), array())

    return transform(offsets, find_spans_from)


def _suppress_overlapping_matches(
    spans_by_segment: Column, max_length: Column
) -> Column:
    """Drop matches at least half covered by a better one, since part of one license may resemble another."""

    def suppress_overlaps(all_spans: Column) -> Column:
        def filter_matches(spans: Column, segment_index: Column) -> Column:
            def should_keep(span: Column) -> Column:
                def is_suppressed_by(other: Column) -> Column:
                    overlap = least(span["end"], other["end"]) - greatest(
                        span["start"], other["start"]
                    )
                    return (2 * overlap >= span["end"] - span["start"]) & (
                        other["match"] < span["match"]
                    )

                nearby_spans = F.slice(
                    all_spans,
                    greatest(segment_index - max_length, lit(0)) + 1,
                    2 * max_length + 1,
                )
                return ~exists(
                    nearby_spans, lambda others: exists(others, is_suppressed_by)
                )

            return F.filter(spans, should_keep)["match"]

        return flatten(transform(all_spans, filter_matches))

    return _let(spans_by_segment, suppress_overlaps)


def _best_match(bigrams: Column, templates: Column) -> Column:
    def select_best(bigram_set: Column) -> Column:
        candidates = F.filter(
            templates,
            lambda entry: F.size(bigram_set).between(
                entry["smallest"], entry["largest"]
            ),
        )
        return array_min(
            transform(candidates, lambda entry: _score_template(bigram_set, entry))
        )

    return _let(array_distinct(bigrams), select_best)


def _score_template(bigrams: Column, template: Column) -> Column:
    """Score ``bigrams`` against a template, returning a struct that sorts better matches first."""
    size = F.size(template["bigrams"])
    dice = (
        2
        * F.size(array_intersect(bigrams, template["bigrams"]))
        / (F.size(bigrams) + size)
    )
    return struct(
        (-dice).alias("negated_dice"),
        (-size).alias("negated_size"),
        template["license"].alias("license"),
    )


def _select_keywords(bigrams: set[tuple[str, str]], min_covered: int) -> set[str]:
    """Select keywords covering at least ``min_covered`` bigrams, preferring long words because they are rarer."""
    keywords, covered = set(), set()
    for word in sorted(
        {word for bigram in bigrams for word in bigram},
        key=lambda word: (-len(word), word),
    ):
        if len(covered) >= min_covered:
            break
        keywords.add(word)
        covered.update(bigram for bigram in bigrams if word in bigram)
    return keywords


def _normalise(text: Column) -> Column:
    text = regexp_replace(lower(text), _COPYRIGHT, "")
    for variant, standard in _SPELLINGS.items():
        text = replace(text, lit(variant), lit(standard))
    return text


def _normalise_template(text: str) -> str:
    text = re.sub(_COPYRIGHT, "", text.lower())
    for variant, standard in _SPELLINGS.items():
        text = text.replace(variant, standard)
    return text


def _parts(text: Column, max_paragraphs: int) -> Column:
    """Return the full text, its sentences, its lines and all spans of up to ``max_paragraphs`` paragraphs."""

    def build_spans(paragraphs: Column) -> Column:
        def build_spans_from(_: Column, index: Column) -> Column:
            lengths = sequence(
                lit(1), least(lit(max_paragraphs), F.size(paragraphs) - index)
            )
            return transform(
                lengths,
                lambda length: array_join(F.slice(paragraphs, index + 1, length), " "),
            )

        return flatten(transform(paragraphs, build_spans_from))

    paragraph_spans = _let(split(text, _PARAGRAPH_BREAK), build_spans)
    return concat(
        array(text),
        split(text, _SENTENCE_BREAK),
        split(text, _LINE_BREAK),
        paragraph_spans,
    )


def _segment_offsets(text: Column) -> Column:
    """Return the starting word offset of each line or sentence, followed by the total word count."""
    segments = split(text, f"{_SENTENCE_BREAK}|{_LINE_BREAK}")
    start_flags = flatten(
        transform(
            segments,
            lambda segment: transform(
                _split_words(segment), lambda _, index: index == 0
            ),
        )
    )
    offsets = transform(
        concat(start_flags, array(lit(True))),
        lambda is_start, index: when(is_start, index),
    )
    return F.filter(offsets, lambda offset: offset.isNotNull())


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _SEPARATORS), "")


def _extract_bigrams(text: Column) -> Column:
    """Return the word bigrams in order, including duplicates."""

    def join_adjacent_words(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return transform(
            next_words, lambda word, index: concat_ws(" ", get(words, index), word)
        )

    return _let(_split_words(text), join_adjacent_words)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return get(transform(array(value), body), 0)
