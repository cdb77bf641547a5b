"""Detect licence statements with prioritized regex rules, using only built-in Spark functions.

Each text is tokenized once for a keyword prefilter, and only rules whose keywords occur in it are
evaluated. Most texts trigger none. The scan is a single per-row expression, so it needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsieve.llm.expressions import (
    bound,
    prefix_scan,
    sanitized_text,
    with_struct_fields,
)
from gelsieve.llm.license_rules import RULES, Rule
from gelsieve.operators.frames import alias_columns

# Matches a run of ASCII letters, digits and non-ASCII characters. Expects lower-cased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

LICENSE_COLUMNS = ("n_words", "matches", "detections", "licenses", "score")

_RULE_TYPE = "array<struct<rule: int, priority: int, label: string, keywords: array<string>, regex: string>>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, ``matches``, ``detections``, ``licenses`` and ``score`` to every row.

    ``matches`` lists every rule match with its zero-based ``first_word`` and ``last_word``, ``rule``
    index, ``priority`` and ``label``. ``detections`` holds the matches left after overlap resolution.
    Matches contained in another match are dropped first; identical spans are resolved by highest
    priority, then earliest rule. A remaining match is also dropped if it overlaps one of higher
    priority. ``licenses`` holds the sorted distinct labels of the detections, and ``score`` is their
    maximum priority divided by 100, or 0 if there are none.

    Null or empty texts have no words and no matches. Texts are never truncated, and duplicate rows
    are preserved.
    """

    def scan(text: Column, words: Column) -> Column:
        keywords = F.split(
            F.lit(" ".join(sorted({word for rule in rules for word in rule.keywords}))),
            " ",
        )
        matches_expr = bound(
            F.array_intersect(words, keywords),
            lambda keyword_hits: _find_matches(text, keyword_hits, rules),
        )
        return bound(
            matches_expr,
            lambda matches: bound(
                _resolve_overlaps(matches),
                lambda detections: build_result(words, matches, detections),
            ),
        )

    def build_result(words: Column, matches: Column, detections: Column) -> Column:
        licenses = F.array_sort(F.array_distinct(detections["label"]))
        score = F.coalesce(F.array_max(detections["priority"]) / 100, F.lit(0.0))
        values = (F.size(words).cast("long"), matches, detections, licenses, score)
        return F.struct(*alias_columns(dict(zip(LICENSE_COLUMNS, values))))

    # Full Unicode lower-casing is faster than ASCII-only, and it preserves word boundaries and keyword hits.
    result = bound(
        sanitized_text(),
        lambda text: bound(
            _extract_words(F.lower(text)), lambda words: scan(text, words)
        ),
    )
    return with_struct_fields(docs, result, LICENSE_COLUMNS)


def _extract_words(lowercase_text: Column) -> Column:
    return F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)


def _tag_word_positions(text: Column) -> Column:
    """Tag each word with its index, as in `` gnu@0 general@1 ``, so a regex match includes its position."""
    words = _extract_words(F.translate(text, ascii_uppercase, ascii_lowercase))
    tagged_words = F.transform(
        words, lambda word, index: F.concat(word, F.lit("@"), index.cast("string"))
    )
    return F.concat(F.lit(" "), F.array_join(tagged_words, " "))


def _rule_table(rules: Sequence[Rule]) -> Column:
    def build_regex(pattern: str) -> str:
        return r" (?:{})@\d++".format(
            pattern.replace(" ", r"@\d++ ").replace("_", "[^@]++")
        )

    table = [
        rule._asdict() | {"rule": index, "regex": build_regex(rule.pattern)}
        for index, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(table)), _RULE_TYPE)


def _find_matches(text: Column, keywords: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches of the rules selected by ``keywords``, with enclosing matches sorted before nested ones."""

    def to_sortable_match(rule: Column, match: Column) -> Column:
        last_word = F.substring_index(match, "@", -1).cast("int")
        length = F.regexp_count(match, F.lit("@"))
        span = {"first_word": last_word - length + 1, "last_word": last_word}
        match_struct = F.struct(
            *alias_columns(
                span | {name: rule[name] for name in ("rule", "priority", "label")}
            )
        )
        sort_fields = {
            "first": span["first_word"],
            "shortness": -length,
            "rank": -rule["priority"],
            "found": match_struct,
        }
        return F.struct(*alias_columns(sort_fields))

    def apply_rules(candidates: Column, tagged_text: Column) -> Column:
        def match_rule(rule: Column) -> Column:
            return F.transform(
                F.regexp_extract_all(tagged_text, rule["regex"], 0),
                lambda match: to_sortable_match(rule, match),
            )

        return F.sort_array(F.flatten(F.transform(candidates, match_rule)))["found"]

    rule_table = F.when(F.size(keywords) > 0, _rule_table(rules)).otherwise(F.array())
    return bound(
        F.filter(rule_table, lambda rule: F.arrays_overlap(rule["keywords"], keywords)),
        lambda candidates: bound(
            F.when(F.size(candidates) > 0, _tag_word_positions(text)),
            lambda tagged_text: apply_rules(candidates, tagged_text),
        ),
    )


def _resolve_overlaps(matches: Column) -> Column:
    def drop_nested(running_max_end: Column) -> Column:
        return F.filter(
            matches,
            lambda match, index: (index == 0)
            | (match["last_word"] > F.get(running_max_end, index - 1)),
        )

    def resolve_by_priority(outer_matches: Column) -> Column:
        def has_top_priority(match: Column, index: Column) -> Column:
            # Starts and ends are now strictly increasing, so a match overlaps fewer neighbours per side than it has words.
            length = match["last_word"] - match["first_word"] + 1
            neighbours = F.slice(
                outer_matches, F.greatest(index - length, F.lit(0)) + 1, 2 * length + 1
            )
            return ~F.exists(
                neighbours,
                lambda other: (other["priority"] > match["priority"])
                & (other["first_word"] <= match["last_word"])
                & (other["last_word"] >= match["first_word"]),
            )

        return F.filter(outer_matches, has_top_priority)

    return bound(
        bound(prefix_scan(matches["last_word"], F.greatest), drop_nested),
        resolve_by_priority,
    )
