"""Tests for licence detection. The notices quote public licences; copyright holders and projects are fictional."""

import textwrap

from tests.llm.corpus import (
    make_documents_df,
    has_efficient_native_plan,
    random_text,
    collect_and_check_passthrough,
)
from voxtriage.llm import queries
from voxtriage.llm.license_rules import PUBLIC_DOMAIN, ALL_RIGHTS_RESERVED
from voxtriage.llm.licenses import scan_licenses

MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
    " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and"
    " to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of"
    " the Software.",
]
BSD = [
    "Copyright (c) 2001 Nobody, Inc. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
    " following disclaimer in the documentation and/or other materials provided with the distribution.",
    "3. Neither the name of Nobody, Inc. nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission.",
]
LGPL = (
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General"
    " Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your"
    " option) any later version."
)
SHORT_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0-only",
        "copyleft",
    ),
    "All rights reserved.": (ALL_RIGHTS_RESERVED, "proprietary"),
    "Released under the MIT License.": ("MIT", "permissive"),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "restricted"),
    "Licensed under the Apache License, Version 2.0.": ("Apache-2.0", "permissive"),
    "// SPDX-License-Identifier: GPL-2.0-or-later": ("GPL-2.0-or-later", "copyleft"),
    "LICENCE: AGPLv3": ("AGPL-3.0-only", "copyleft"),
    "The text is available under a Creative Commons Attribution-ShareAlike licence": (
        "CC-BY-SA",
        "copyleft",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        "MPL-2.0",
        "copyleft",
    ),
    "This file is in the public domain!": (PUBLIC_DOMAIN, "public_domain"),
}


def _format_as_comment(paragraphs: list[str]) -> str:
    wrapper = textwrap.TextWrapper(47, initial_indent=" * ", subsequent_indent=" * ")
    return "\r\n *\r\n".join(map(wrapper.fill, paragraphs))


def test_detects_notices_and_handles_edge_case_rows(spark):
    cases = {
        **{
            f"{random_text(9, 0)}\n{line}\n{random_text(9, 1)}": ([name], category)
            for line, (name, category) in SHORT_NOTICES.items()
        },
        _format_as_comment(MIT): (["MIT"], "permissive"),
        _format_as_comment(BSD): (["BSD-3-Clause"], "permissive"),
        " ".join(BSD[1:4]).upper(): (["BSD-2-Clause"], "permissive"),
        _format_as_comment([*MIT, LGPL, *MIT]): (
            ["MIT", "LGPL-2.1-or-later"],
            "copyleft",
        ),
        _format_as_comment(MIT[::-1]): ([], "unknown"),
        f"{MIT[0]} One. Two. Three. Four. {MIT[1]}": ([], "unknown"),
        f"{random_text(100_000, 2)}{' ' * 50_000}{'Yes. ' * 20_000}Released under the MIT License": (
            ["MIT"],
            "permissive",
        ),
        "This work is not licensed under the MIT License.": ([], "none"),
        "They talked about the GNU General Public License, version 3, and whether all rights reserved": (
            [],
            "none",
        ),
        "Released under the mitigating circumstances.": ([], "none"),
        "": ([], "none"),
        None: ([], "none"),
    }
    scanned_df = scan_licenses(
        make_documents_df(
            spark,
            [(None, text) for text in [*cases] * 2],
            "licenses",
            "license_category",
        )
    )
    actual = collect_and_check_passthrough(scanned_df)
    assert has_efficient_native_plan(scanned_df)
    assert [(row.licenses, row.license_category) for row in actual] == [
        *cases.values()
    ] * 2
    assert actual[len(SHORT_NOTICES)].license_sentences == ["mit_grant", "mit_notice"]


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_query_detects_license_notices_in_corpus(spark, large_dir):
    texts = dict(
        queries.table(spark, large_dir, "documents").select("doc_id", "text").collect()
    )
    expected = {
        doc_id: {name for line, (name, _) in SHORT_NOTICES.items() if line in text}
        for doc_id, text in texts.items()
    }
    assert sum(map(bool, expected.values())) > 100
    assert {
        row.doc_id: set(row.licenses)
        for row in queries.license_scan(spark, large_dir).collect()
    } == expected
