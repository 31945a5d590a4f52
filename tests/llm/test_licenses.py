"""Tests that license rules assign the expected labels and the keyword prefilter has no false negatives."""

import re
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import create_df, generate_text, with_clashing_columns
from tripledger.llm import queries, queries_sql
from tripledger.llm.license_rules import RULES, Priority, Rule
from tripledger.llm.licenses import LicenseScanner, scan_licenses

SCANNER = LicenseScanner(RULES)


def accepted_labels(text, scanner=SCANNER):
    return [
        label
        for _, _, label, _, _, suppressed in scanner.scan(text.encode())[1]
        if not suppressed
    ]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
        ("CC BY-SA, or else CC BY", ["cc-by-sa", "cc-by"]),
        ("https://creativecommons.org/licenses/by-nc-sa/4.0/", ["cc-by-nc-sa"]),
        ("the GNU General Public License, version 3.", ["gpl-3.0"]),
        ("GNU Lesser General Public License v2.1 or later", ["lgpl-2.1-or-later"]),
        ("GNU Affero General Public License version 3", ["agpl-3.0"]),
        (
            "GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the "
            "License, or\n * (at your option) any later version.",
            ["gpl-2.0-or-later"],
        ),
        (
            "// SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note",
            ["gpl-2.0-with-syscall-note"],
        ),
        ("Dual: MIT License / GPLv3", ["mit", "gpl-3.0"]),
        ("Apache License, Version 2.0", ["apache-2.0"]),
        (
            "Copyright © 2019. Tous droits réservés.",
            ["copyright-notice", "all-rights-reserved"],
        ),
        ("Wir kommen mit. Submit license forms; an apache helicopter; acc by", []),
    ],
)
def test_most_specific_rule_determines_label(text, labels):
    assert accepted_labels(text) == labels


def test_resolves_overlaps_by_priority_then_containment_then_rule_order():
    def build_scanner(*rules):
        return LicenseScanner(
            [
                Rule(priority, label, pattern[0], pattern)
                for priority, label, pattern in rules
            ]
        )

    low, high = Priority.NAME, Priority.TAG
    assert accepted_labels(
        "a b c d", build_scanner((low, "long", "a b c"), (high, "short", "c d"))
    ) == ["short"]
    assert accepted_labels(
        "a b c d", build_scanner((low, "left", "a b c"), (low, "right", "c d"))
    ) == ["left", "right"]
    assert accepted_labels(
        "a b c b", build_scanner((low, "inner", "b"), (low, "outer", "a b c"))
    ) == ["outer", "inner"]
    assert accepted_labels(
        "a a", build_scanner((low, "first", "a"), (low, "second", "a"))
    ) == ["first", "first"]


def expand_pattern(parsed):
    """Return strings matching a parsed regex, using one character per class and at most one extra repetition."""

    def expand_node(opcode, value):
        match opcode.name:
            case "LITERAL":
                return [chr(value)]
            case "BRANCH":
                return [text for branch in value[1] for text in expand_pattern(branch)]
            case "MAX_REPEAT":
                return [
                    text * repeats
                    for text in expand_pattern(value[2])
                    for repeats in (value[0], value[0] + 1)
                ]
            case "IN":
                return expand_node(*value[0])
        return ["0"]

    return {
        "".join(parts) for parts in product(*(expand_node(*node) for node in parsed))
    }


def test_all_rule_variants_pass_keyword_prefilter():
    assert len(set(RULES)) == len(RULES) > 200
    for rule in RULES:
        for text in expand_pattern(re._parser.parse(rule.pattern)):
            assert rule.pattern in [
                detection[3] for detection in SCANNER.scan(text.encode())[1]
            ], text


def test_scans_edge_case_texts_without_truncation(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "MIT license"),
        (None, "MIT license"),
        (3, f"{generate_text(1, 200_000)} é😀 cc-by"),
    ]

    def scan_rows(rows):
        scans_df = with_clashing_columns(create_df(spark, rows), "scan").withColumn(
            "scan", scan_licenses(F.col("text"))
        )
        return collect_rows(scans_df.select("scan.n_words", "scan.detections.start"))

    assert scan_rows(rows)[:4] == [(0, []), (0, []), (2, [0]), (2, [0])]
    assert scan_rows(rows[4:])[0][1][-1] == 200_001
    assert scan_rows([]) == []


def test_common_phrase_detections_match_sql_on_sample_data(spark, data_root):
    actual = queries.license_labels(spark, f"{data_root}/sf0.01").toArrow()
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(Path(data_root, "sf0.01", "documents.parquet"))
        ).create_view("documents")
        expected = pa.table(connection.sql(queries_sql.COMMON_LICENSE_PHRASES))
    assert_same_rows(actual.select(expected.column_names), expected)
    for row in actual.to_pylist():
        assert not row["base_labels"] or set(row["base_labels"].split(",")) <= set(
            row["labels"].split(",")
        )
        assert (row["score"] > 0) == bool(row["labels"])
