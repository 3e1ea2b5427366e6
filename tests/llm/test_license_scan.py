"""Licence scanning tests. Notices use standard public licence wording with fictional owners."""

import pytest
from pyspark.sql.functions import col

from rare_events import cli
from rare_events.llm import jobs
from rare_events.llm.license_catalog import CATALOG, LicenseRule
from rare_events.llm.license_scan import scan_licenses
from tests.llm import corpus

PREAMBLE = """/* Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright\n * notice.\n"
)
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT = """# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
MPL = "This Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0."
GNU = """This program is free software; you can redistribute it and/or modify it under the terms
of the GNU {} Public License as published by the Free Software Foundation; either version {} of
the License, or (at your option) any later version."""

NOTICES = {
    PREAMBLE
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    PREAMBLE
    + SOURCE_CLAUSE
    + "Plain prose. "
    + BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    PREAMBLE
    + BINARY_CLAUSE
    + SOURCE_CLAUSE: (["LicenseRef-All-Rights-Reserved"], "proprietary"),
    PREAMBLE
    + SOURCE_CLAUSE
    + "No warranty. "
    + BINARY_CLAUSE: (["LicenseRef-All-Rights-Reserved"], "proprietary"),
    MIT: (["MIT"], "permissive"),
    GNU.format("General", "2"): (["GPL-2.0"], "copyleft"),
    GNU.format("Lesser General", "2.1"): (["LGPL-2.1"], "weak_copyleft"),
    GNU.format("Affero General", "3"): (["AGPL-3.0"], "copyleft"),
    MPL: (["MPL-2.0"], "weak_copyleft"),
    "// SPDX-License-Identifier: Apache-2.0\nint x;": (["Apache-2.0"], "permissive"),
    "RELEASED!! UNDER!! THE!! MIT!! LICENCE.!!": (["MIT"], "permissive"),
    "Released under GPLv3. Photos licensed under CC BY-NC-SA 4.0": (
        ["GPL-3.0", "CC-BY-NC-SA"],
        "non_commercial",
    ),
    "Available under a Creative Commons Attribution 4.0 License.": (
        ["CC-BY"],
        "permissive",
    ),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "She studied at MIT under a famous chemist, all right.": ([], None),
    corpus.generate_text(1, 60_000)
    + "\nDedicated to the public domain.": (
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
}
ONE_LINE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_detects_notices_and_handles_edge_cases(spark):
    rows = corpus.make_edge_case_rows() + list(enumerate(NOTICES))
    actual = (
        corpus.make_documents_df(spark, rows)
        .select("text", scan_licenses(col("text")))
        .collect()
    )
    assert len(actual) == len(rows)
    for text, result in actual:
        assert (result.licenses, result.family) == NOTICES.get(text, ([], None)), (
            text or ""
        )[-200:]
    assert dict(actual)[MIT].sentence_ids == [
        "mit_permission",
        "mit_condition",
        "as_is",
    ]


def test_job_detects_notices_without_false_positives(spark, medium_dir, documents):
    def normalise(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    actual = {
        row.doc_id: row.licenses
        for row in jobs.document_licenses(spark, medium_dir).collect()
    }
    assert set(ONE_LINE_NOTICES.values()) <= set(actual.values())
    for doc in documents:
        text, licenses = normalise(doc["text"]), actual[doc["doc_id"]]
        expected = {
            name
            for notice, name in ONE_LINE_NOTICES.items()
            if normalise(notice) in text
        }
        assert set(licenses.split(" AND ") if licenses else ()) == expected


def test_cli_runs_job(spark, small_dir, capsys):
    cli.main(["document_licenses", "--data-dir", small_dir], only=jobs.JOBS)
    assert "sentence_ids" in capsys.readouterr().out


def test_handles_empty_table_and_rejects_unknown_sentence_id(spark):
    assert (
        corpus.make_documents_df(spark, []).select(scan_licenses(col("text"))).collect()
        == []
    )
    with pytest.raises(ValueError, match="misspelt"):
        scan_licenses(
            col("text"),
            CATALOG._replace(rules=[LicenseRule("X", "permissive", "misspelt")]),
        )
