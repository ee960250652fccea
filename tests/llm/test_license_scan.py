import random
import re

import pytest

from loanlens.llm import jobs, license_scan
from tests.llm.rows import documents, stored_texts

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def base_places(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(start, label) for phrase, label in PHRASES.items() for start in range(len(words))
              if words[start:start + len(phrase.split())] == phrase.split()]
    return len(words), places


def check(found, texts):
    for doc_id, text in texts:
        row = found[doc_id]
        n_words, places = base_places(text)
        starts, labels = [start for start, _ in places], sorted({label for _, label in places})
        assert (row.n_words, row.n_base) == (n_words, len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.base_labels == ",".join(labels)
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_base_phrases_of_a_table(spark, sf001):
    found = {row.doc_id: row for row in jobs.license_labels(spark, sf001).collect()}
    check(found, stored_texts(spark, sf001))
    assert any(row.n_base for row in found.values())


def test_odd_texts(spark, tmp_path):
    texts = [None, "", "CC-BY-NC cc by nc cc by nc-sa", "Under\x00the MIT license, under the mit license",
             "cc éby nc", "licensed under the Apache License, Version 2.0", "x " * 100_000 + "cc by nc",
             "cc by cc by nc by nc", "mit license license"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    check({row.doc_id: row for row in jobs.license_labels(spark, str(tmp_path)).collect()}, enumerate(texts))


def labels_of(text):
    return [rule.label for _, _, rule in license_scan.detections(license_scan.normalised_words(text.encode()))]


def test_overlapping_detections_are_resolved():
    assert labels_of("Licensed under the GNU General Public License version 3.0") == ["gpl-3"]
    assert labels_of("released under the terms of the CC BY-SA 4.0 license") == ["cc-by-sa"]
    assert labels_of("SPDX-License-Identifier: BSD-3-Clause") == ["bsd-3-clause"]
    assert labels_of("a limit licensed to nobody") == []


GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
              "as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
              "later version.")
BSD_NOTICE = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
              "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
              "notice, this list of conditions and the following disclaimer. ")


@pytest.mark.parametrize("label, notice", [
    ("gpl-3", GNU_NOTICE.format("General Public License", "3")),
    ("gpl-2", GNU_NOTICE.format("General Public License", "2")),
    ("lgpl-2.1", GNU_NOTICE.format("Lesser General Public License", "2.1")),
    ("lgpl-2", GNU_NOTICE.format("Library General Public License", "2")),
    ("lgpl-3", GNU_NOTICE.format("Lesser General Public License", "3")),
    ("agpl-3", GNU_NOTICE.format("Affero General Public License", "3")),
    ("gpl-2", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("gpl-2", "under the terms of version 2 of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl-2", "under the terms of the GNU General Public License as published by the Free Software Foundation; version 2."),
    ("gpl", "distributed under the terms of the GNU General Public License."),
    ("gpl-3", "Licensed under the GNU GPL v3.0"),
    ("gpl-2", "licensed under GPLv2"),
    ("lgpl-2.1", "licensed under the LGPLv2.1"),
    ("apache-2", "released under the Apache License 2.0 1 file"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"),
    ("mpl-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");"),
    ("epl-2", "are made available under the terms of the Eclipse Public License v. 2.0 which is available at"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except"),
    ("bsd-2-clause", BSD_NOTICE),
    ("bsd-3-clause", BSD_NOTICE + "Neither the name of the copyright holder nor the names of its contributors may be used "
                     "to endorse or promote products derived from this software"),
    ("bsd-4-clause", BSD_NOTICE + "All advertising materials mentioning features or use of this software must display"),
    ("boost-1", "Distributed under the Boost Software License, Version 1.0."),
    ("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
])
def test_standard_notices(label, notice):
    assert set(labels_of(notice)) == {label}


def test_there_are_hundreds_of_gated_rules():
    rules = license_scan.signature_rules()
    assert len(rules) > 200 and all(rule.keyword for rule in rules)


def test_overlaps_match_pairwise_comparison():
    rules = [license_scan.Rule(label, b"", None, priority, 1.0) for priority in (5, 3, 2, 1) for label in "ab"]
    rng = random.Random(3)
    for _ in range(300):
        spans = [(start, start + rng.randint(1, 9), rng.choice(rules)) for start in rng.choices(range(40), k=rng.randint(1, 14))]
        kept = []
        for start, end, rule in sorted(spans, key=lambda span: (-span[2].priority, span[0] - span[1], span[0], span[2].label)):
            if rule.priority == license_scan.BASE_PRIORITY or not any(
                    a <= start and end <= b or a < end and start < b and other.priority > rule.priority for a, b, other in kept):
                kept.append((start, end, rule))

        def order(span):
            return span[0], span[1], span[2].priority, span[2].label

        assert sorted(license_scan._resolved(spans), key=order) == sorted(kept, key=order)


def test_a_text_with_very_many_mentions():
    words = license_scan.normalised_words(b"under the MIT license, " * 100_000)
    found = license_scan.detections(words)
    assert len(found) == 100_000 and found[-1][:2] == (399_996, 400_000)
