import re
from re import _parser

import pytest
from pyspark.sql.functions import lit

from tablewright.llm.license_rules import STANDARD_LICENSES, LicenseCatalog, LicenseRule
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.queries import document_licenses
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_random_text
from tests.support import get_physical_plan, read_rows

# The copyright holders and surrounding text are synthetic; the license sentences come from the published licenses.
MIT_GRANT = """Copyright (c) 2020 Example Inc. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in the Software
without restriction, subject to the following conditions:
"""
MIT_NOTICE = """
The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
WARRANTY_DISCLAIMER = '\nTHE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.'
BSD_GRANT = """ * Copyright 2019 A. N. Other. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example nor the names of its contributors may be used to endorse or promote
 *    products derived from this software without specific prior written permission.
"""
GNU_HEADER = """# This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}
# General Public License as published by the Free Software Foundation; either version {} of the License."""

CASES = [
    (MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, [], "unknown"),
    (
        f"{BSD_GRANT}{BSD_SOURCE_CLAUSE} You must also pay us. {BSD_BINARY_CLAUSE}",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (GNU_HEADER.format("", "2"), ["GPL-2.0"], "copyleft"),
    (GNU_HEADER.format("Lesser", "2.1"), ["LGPL-2.1"], "weak_copyleft"),
    (GNU_HEADER.format("Affero", "3"), ["AGPL-3.0"], "copyleft"),
    (
        "Released under the GPLv3, and distributed under the GPL.",
        ["GPL-3.0", "GPL"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"], "permissive"),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    ("This file is subject to the GPLv3.", ["GPL-3.0"], "copyleft"),
    ("Use is subject to CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    ("Prices are subject to change. This is not subject to the GPL.", [], "none"),
    ("Heading\nRELEASED UNDER THE MIT LICENCE", ["MIT"], "permissive"),
    (
        "Licensed under CC BY 4.0. Text. Licensed under CC BY-NC-SA.",
        ["CC-BY-4.0", "CC-BY-NC-SA"],
        "restricted",
    ),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public_domain",
    ),
    (
        "License: MIT. A photo. © 2021 B. All rights reserved.",
        ["MIT", "All-Rights-Reserved"],
        "proprietary",
    ),
    (
        "All rights reserved. Text. All rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    (
        "They studied at MIT under a famous teacher, released under mitigating terms.",
        [],
        "none",
    ),
    (
        f"{generate_random_text(1, 200_000)}. Licensed under the ISC license.",
        ["ISC"],
        "permissive",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS * 2),
]


def test_detects_licenses_and_categories(spark):
    input_df = documents(spark, ((None, text) for text, *_ in CASES))
    result_df = scan_licenses(
        input_df.withColumns({"licenses": lit(1), "_matched": lit("mine")})
    )
    actual = result_df.collect()

    assert [(row.licenses, row.license_category) for row in actual] == [
        tuple(case[1:]) for case in CASES
    ]
    assert actual[1].license_sentences == [
        "copyright",
        "rights_reserved",
        "mit_grant",
        "as_is",
    ]
    assert {row["_matched"] for row in actual} == {"mine"}


def expand_pattern(pattern):
    """Expand a parsed regex into all its alternatives, omitting optional parts and using ``?`` for character classes."""
    expansions = [""]
    for opcode, value in pattern:
        match opcode.name:
            case "LITERAL":
                suffixes = [chr(value)]
            case "BRANCH":
                suffixes = [
                    expansion
                    for branch in value[1]
                    for expansion in expand_pattern(branch)
                ]
            case "SUBPATTERN" | "ASSERT":
                suffixes = expand_pattern(value[-1])
            case "ATOMIC_GROUP":
                suffixes = expand_pattern(value)
            case "MAX_REPEAT":
                suffixes = {
                    expansion * value[0] for expansion in expand_pattern(value[2])
                }
            case "ASSERT_NOT" | "AT":
                suffixes = [""]
            case _:
                suffixes = ["?"]
        expansions = [prefix + suffix for prefix in expansions for suffix in suffixes]
    return expansions


def test_every_sentence_pattern_expansion_contains_a_keyword():
    for pattern in STANDARD_LICENSES.sentences.values():
        for expansion in expand_pattern(_parser.parse(pattern)):
            assert any(
                keyword in expansion for keyword in STANDARD_LICENSES.keywords
            ), expansion


def test_earlier_rules_take_precedence(spark):
    rules = LicenseRule("Both", "copyleft", "share alike"), LicenseRule(
        "Share", "permissive", "share"
    )
    catalog = LicenseCatalog(
        ("you",), {"share": "you may share", "alike": "you must pass it on"}, rules
    )
    texts = [
        "You may share. You must pass it on.",
        "You must pass it on. You may share.",
    ]

    actual = scan_licenses(documents(spark, enumerate(texts)), catalog).collect()

    assert [row.licenses for row in actual] == [["Both"], ["Share"]]


def test_rejects_rule_referencing_unknown_sentence(spark):
    catalog = LicenseCatalog(
        ("you",),
        {"share": "you may share"},
        (LicenseRule("Odd", "permissive", "sell"),),
    )

    with pytest.raises(ValueError, match="unknown sentences: sell"):
        scan_licenses(documents(spark, []), catalog)


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_scans_sample_documents_without_python_udfs(spark, larger_sample_dir):
    license_by_notice = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "GNU General Public License, version 3.": "GPL-3.0",
        "Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    expected = {
        row["doc_id"]: {
            license_id
            for notice, license_id in license_by_notice.items()
            if notice.lower() in " ".join(row["text"].lower().split())
        }
        for row in read_rows(larger_sample_dir, "documents")
    }
    result_df = document_licenses(spark, larger_sample_dir)

    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert {
        row.doc_id: set(row.licenses.split(",")) - {""} for row in result_df.collect()
    } == expected
