"""Test license detection on common notices. Copyright holders and projects are fictional."""

from tailback.llm.license_rules import CATEGORIES, RULES, SENTENCE_PATTERNS, LicenseRule
from tailback.llm.license_scan import scan_licenses
from tests.llm.support import collect_by_doc_id, documents

COPYRIGHT_HEADER = "Copyright (c) 2020 Example Ltd. All rights reserved.\n"
BSD_GRANT = (
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions are met:\n *\n"
)
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above\n * copyright notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = (
    " * 3. Neither the name of Example Inc. nor the names of its contributors may be used to\n"
    " * endorse or promote products derived from this software without permission.\n"
)
MIT = (
    "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of it.\n"
    "# The above copyright notice and this permission notice shall be included in all copies."
)
LGPL_NOTICE = (
    "You can redistribute it under the terms of the GNU Lesser General Public\nLicense as published"
    " by the Free Software Foundation; either version 2.1 of the License, or (at your option) any"
    " later version. You should have received a copy of the GNU General Public License."
)
CASES = [
    (
        COPYRIGHT_HEADER
        + BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, [], "unknown"),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + "Licensees must pay a fee. "
        + BSD_BINARY_CLAUSE,
        [],
        "unknown",
    ),
    (COPYRIGHT_HEADER + MIT, ["MIT"], "permissive"),
    (COPYRIGHT_HEADER, ["All-Rights-Reserved"], "proprietary"),
    (LGPL_NOTICE, ["LGPL-2.1-or-later"], "weak_copyleft"),
    (
        "a | b |\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("RELEASED UNDER THE MIT LICENCE", ["MIT"], "permissive"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    ("Available under GPLv2+.", ["GPL-2.0-or-later"], "copyleft"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "Under a Creative Commons Attribution-ShareAlike 3.0 License",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "Licensed under CC BY-NC 4.0. "
        + "Words. " * 50_000
        + "Released under the MIT License.",
        ["CC-BY-NC-4.0", "MIT"],
        "noncommercial",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("They studied software at MIT. Er kommt mit Apache.", [], "none"),
    ("", [], "none"),
    (None, [], "none"),
]


def test_detects_licenses_by_sentence_sequence(spark):
    rows = (
        scan_licenses(documents(spark, [text for text, *_ in CASES]))
        .drop("text")
        .collect()
    )
    actual = [(row.licenses, row.license_category) for row in sorted(rows)]
    assert actual == [case[1:] for case in CASES]


def test_supports_custom_sentence_patterns_and_rules(spark):
    sentence_patterns = {
        "grant": "permission to read",
        "limit": "no permission to copy",
    }
    rules = [LicenseRule("Read-Only", "proprietary", "grant limit?")]
    texts = ["Permission to read! No permission to copy.", "No permission to copy."]
    scanned_df = scan_licenses(documents(spark, texts), sentence_patterns, rules)
    assert collect_by_doc_id(scanned_df, "licenses") == [["Read-Only"], []]


def test_rules_use_only_known_sentences_and_categories():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sequence.split()
    } <= set(SENTENCE_PATTERNS)
    assert {rule.category for rule in RULES} == set(CATEGORIES)
