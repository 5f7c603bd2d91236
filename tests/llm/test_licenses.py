"""Notices of licences that differ in a word or a number only."""

import pytest

from cashtrail.llm import licenses

GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
       "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
NOTICES = [
    ("licensed under the GNU General Public License, version 2", ["gpl-2"]),
    ("licensed under the GNU General Public License, version 3", ["gpl-3"]),
    ("licensed under the GNU General Public License v3.0", ["gpl-3"]),
    ("licensed under the GNU General Public License", []),
    ("licensed under the GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
    ("licensed under the GNU Lesser General Public License, version 3", ["lgpl-3"]),
    ("licensed under the GNU Affero General Public License, version 3", ["agpl-3"]),
    (GNU.format("General", "2"), ["gpl-2"]),
    (GNU.format("General", "3"), ["gpl-3"]),
    (GNU.format("Lesser General", "2.1"), ["lgpl-2.1"]),
    (GNU.format("Lesser General", "3"), ["lgpl-3"]),
    ("Licensed under the Apache License, Version 1.1", []),
    *((f"This work is licensed under a Creative Commons {terms} 4.0 International License.", [label]) for terms, label in [
        ("Attribution", "cc-by"), ("Attribution-ShareAlike", "cc-by-sa"), ("Attribution-NonCommercial", "cc-by-nc"),
        ("Attribution-NonCommercial-ShareAlike", "cc-by-nc-sa"), ("Attribution-NoDerivatives", "cc-by-nd"),
        ("Attribution-NonCommercial-NoDerivatives", "cc-by-nc-nd")]),
]


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(i, f"Some words before. {text} Some words behind.") for i, (text, _) in enumerate(NOTICES)],
                                 "doc_id long, text string")
    return {r.doc_id: r.labels for r in licenses.license_notices(docs).collect()}


@pytest.mark.parametrize("number", range(len(NOTICES)), ids=lambda i: NOTICES[i][0][-60:])
def test_each_notice_gets_its_own_label_only(found, number):
    assert found[number] == NOTICES[number][1]
