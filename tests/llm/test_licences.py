"""Tests for licence detection on hand-labelled notices. Copyright holder names are fictitious."""

from tests.llm.corpus import make_documents, edge_case_rows, random_text
from tillhouse.llm import queries
from tillhouse.llm.licences import with_licences

BSD = """/* Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
ADVERTISING = " * 3. All advertising materials mentioning features or use of this software must display a notice.\n"
ENDORSEMENT = " * 4. Example Inc. may not be used to endorse or promote products derived from this software."
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in the Software.
"""
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies of the Software. "
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation{}."""
OR_LATER_CLAUSE = (
    "; either version 2.1 of the License, or\n# (at your option) any later version"
)

NOTICES = [
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    (BSD + ADVERTISING + ENDORSEMENT, ["BSD-4-Clause"], "permissive"),
    (MIT + MIT_NOTICE + AS_IS, ["MIT"], "permissive"),
    (MIT + AS_IS, ["MIT-0"], "permissive"),
    (MIT_NOTICE + MIT, [], "unknown"),
    (GNU.format("Lesser ", OR_LATER_CLAUSE), ["LGPL-2.1-or-later"], "weak-copyleft"),
    (
        GNU.format("Affero ", ", version 3 of the License"),
        ["AGPL-3.0-only"],
        "copyleft",
    ),
    (GNU.format("", ""), ["GPL"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    ("Name: tool\nLicence: GPLv3+\nSize: 3", ["GPL-3.0-or-later"], "copyleft"),
    (
        'Licensed under the Apache License, Version 2.0 (the "License"); see it.',
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    (
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 License.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "See https://creativecommons.org/licenses/by-nd/3.0/ too.",
        ["CC-BY-ND-3.0"],
        "no-derivatives",
    ),
    (
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "non-commercial",
    ),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public-domain",
    ),
    (
        "© 2021 Example. ALL RIGHTS RESERVED.",
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    (
        random_text(0, 40_000) + "\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("We compared the Apache License and the GPL.", [], "unknown"),
    ("The book was published by MIT and sold well.", [], "none"),
]


def test_classifies_labelled_notices(spark):
    result_df = with_licences(
        make_documents(
            spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(NOTICES)]
        )
    )
    actual = sorted(
        result_df.select("doc_id", "licences", "category", "evidence").collect()
    )
    assert [(row.licences, row.category) for row in actual] == [
        notice[1:] for notice in NOTICES
    ]
    assert actual[0].evidence == [
        "Copyright",
        "AllRightsReserved",
        "BsdPermission",
        "BsdSource",
        "BsdBinary",
    ]


def test_detects_no_licence_in_edge_case_rows(spark):
    for rows in (edge_case_rows(), []):
        actual = with_licences(
            make_documents(spark, rows).withColumnRenamed("total", "category")
        ).collect()
        assert [(row.licences, row.category, row.evidence) for row in actual] == [
            ([], "none", [])
        ] * len(rows)


def test_report_finds_exactly_the_documents_with_a_notice(spark, small):
    docs = queries.read_table(spark, small, "documents")
    expected = (
        docs.filter("text RLIKE '(?i)(licensed|released) under|rights reserved'")
        .select("doc_id")
        .collect()
    )
    actual = (
        queries.document_licences(spark, small)
        .filter("licences != ''")
        .select("doc_id")
        .collect()
    )
    assert expected and sorted(actual) == sorted(expected)
