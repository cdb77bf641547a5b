from __future__ import annotations

import random
import re
from re import _parser

from gelsieve.llm.license_rules import RULES, Rule
from gelsieve.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
)

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of "
    "the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "Licensed under CC BY-NC 4.0.\nAll rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc-4.0",
    ],
    "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "see https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "MIT\n  License": ["mit"],
    "Tous droits réservés.": ["all-rights-reserved"],
    "submit license, apache licenseé, acc by the gnu": [],
}


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate random text that matches a rule's pattern."""

    def expand_nodes(nodes) -> str:
        return "".join(map(expand_node, nodes))

    def expand_node(node) -> str:
        match str(node[0]), node[1]:
            case "LITERAL", code_point:
                return chr(code_point)
            case "IN", options:
                return expand_node(rng.choice(options))
            case "BRANCH", (_, options):
                return expand_nodes(rng.choice(options))
            case "MAX_REPEAT", (min_repeats, max_repeats, subpattern):
                return "".join(
                    expand_nodes(subpattern)
                    for _ in range(rng.randint(min_repeats, max_repeats))
                )
            case "SUBPATTERN", (*_, subpattern):
                return expand_nodes(subpattern)

    return expand_nodes(_parser.parse(pattern)).replace("_", "word")


def reference_scan(text: str | None, rules=RULES) -> tuple[int, list, list]:
    """Apply every rule without the keyword prefilter and resolve overlaps by pairwise comparison."""
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    normalized = f" {' '.join(words)} "
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            -normalized.count(" ", 0, match.end()) + 1,
            -rule.priority,
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            f" (?:{rule.pattern.replace('_', '[^ ]+')})(?= )", normalized
        )
    )
    matches = [
        (first, -last, rule_index, -priority)
        for first, last, priority, rule_index in matches
    ]
    outermost = [
        match
        for index, match in enumerate(matches)
        if all(previous[1] < match[1] for previous in matches[:index])
    ]
    detections = [
        a
        for a in outermost
        if not any(b[3] > a[3] and b[0] <= a[1] and a[0] <= b[1] for b in outermost)
    ]
    return len(words), matches, detections


def scanned(spark, texts, rules=RULES):
    docs = with_conflicting_columns(
        documents(spark, list(enumerate(texts))), "SCORE", "matches", "rule"
    )
    return scan_licenses(docs, rules).orderBy("doc_id").collect()


def test_keyword_prefilter_has_no_false_negatives():
    rng = random.Random(1)
    assert len(RULES) > 200
    for rule in RULES:
        for text in {generate_matching_text(rule.pattern, rng) for _ in range(40)}:
            assert set(rule.keywords) & set(text.split()), (rule, text)
            assert text.split(" ") == re.findall(WORD_PATTERN, text), (rule, text)


def test_scan_matches_brute_force(spark):
    rng = random.Random(2)
    examples = [generate_matching_text(rule.pattern, rng) for rule in RULES]
    mixed_texts = [
        rng.choice([" ", ", ", " @7 "]).join(rng.sample(examples, 6)).upper()
        for _ in range(60)
    ]
    texts = [*NOTICES, *EDGE_CASE_TEXTS, *examples, *mixed_texts, mixed_texts[0]]
    rows = scanned(spark, texts)
    for text, row in zip(texts, rows, strict=True):
        actual = [
            [tuple(match)[:4] for match in row[column]]
            for column in ("matches", "detections")
        ]
        assert (row.n_words, *actual) == reference_scan(text), text
        assert (
            row.score
            == max((match.priority for match in row.detections), default=0) / 100
        )
    assert [row.licenses for row in rows[: len(NOTICES)]] == list(NOTICES.values())
    assert rows[0]["rule"] == rows[0]["odd.`name"] == "other"


def test_resolves_overlaps_by_containment_then_priority_then_rule_order(spark):
    rules = [
        Rule(10, "weak", ["b"], "a b"),
        Rule(50, "strong", ["b"], "b c"),
        Rule(50, "twin", ["b"], "b c"),
        Rule(90, "inner", ["y"], "y"),
        Rule(20, "outer", ["y"], "x y z"),
        Rule(20, "peer", ["z"], "z w"),
    ]
    rows = scanned(spark, ["a b c", "x y z", "x y z w", "y a b"], rules)
    assert [row.licenses for row in rows] == [
        ["strong"],
        ["outer"],
        ["outer", "peer"],
        ["inner", "weak"],
    ]


def test_scans_long_text_with_many_matches_without_truncation(spark):
    (row,) = scanned(
        spark, ["CC BY-SA, " * 20_000 + generate_text(1, 100_000) + " MIT license"]
    )
    assert len(row.detections) == 20_001
    assert (row.n_words, row.detections[-1].first_word, row.licenses) == (
        160_002,
        160_000,
        ["cc-by-sa", "mit"],
    )


def test_scans_empty_input_without_python_udfs_or_shuffle(spark, capsys):
    result_df = scan_licenses(spark.range(0).selectExpr("string(id) text"))
    result_df.explain()
    assert not re.search("EvalPython|InArrow|Exchange", capsys.readouterr().out)
    assert result_df.count() == 0
