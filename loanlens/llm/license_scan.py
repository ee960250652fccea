"""License mentions by ordered signature rules.

A rule is a pattern over normalised words with a license label, a priority and
the keyword without which it cannot match.  The keyword search is cheap, so
most texts never reach a pattern.  Where detections overlap, the one of higher
priority wins, and a detection inside a longer one of equal or higher priority
is suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, groupby

from pyspark.sql import DataFrame

from loanlens.llm.texts import byte_texts, id_and_text, map_tuples, schema_with_id

#: Phrases that always count, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Above all other rules; nothing suppresses these.
BASE_PRIORITY = 5

def _version(number: str) -> str:
    """A version as it follows a name: ``2 0``, ``v2``, ``v 2 0`` or ``version 2``; a final 0 may be missing."""
    major, minor = number.split()
    return f"(?: version)? ?v? ?{major}" + ("(?: 0|(?! 1 ))" if minor == "0" else f" {minor}")


def _gnu(names: str, number: str) -> list[str]:
    """A GNU license with its version behind it, before it, or later in the sentence."""
    digits = number.removesuffix(" 0")
    between = "(?: gpl| lgpl| agpl| license)?(?: as)?(?: published by the free software foundation(?: inc)?| published by the fsf)?"
    return [f"gnu {names}{between}(?: either| only| under| in| at)?{_version(number)}",
            f"version {digits}(?: 0)?(?: only| or later| or any later version)? of the gnu {names}{between}"]


#: Names under which licenses are mentioned, as patterns over normalised words, by label.
LICENSE_NAMES = {
    "mit": ["mit", "expat"],
    "apache-2": [f"apache{_version('2 0')}", f"apache license{_version('2 0')}", f"apache software license{_version('2 0')}",
                 f"apache public license{_version('2 0')}"],
    "apache-1.1": [f"apache{_version('1 1')}", f"apache license{_version('1 1')}", f"apache software license{_version('1 1')}"],
    "bsd": ["bsd", "bsd style"],
    "bsd-2-clause": ["bsd 2 clause", "2 clause bsd", "two clause bsd", "simplified bsd", "freebsd"],
    "bsd-3-clause": ["bsd 3 clause", "3 clause bsd", "three clause bsd", "new bsd", "modified bsd", "revised bsd"],
    "bsd-4-clause": ["bsd 4 clause", "4 clause bsd", "four clause bsd", "original bsd"],
    "gpl": ["gpl", "gnu gpl", "gnu general public license"],
    "gpl-2": [f"gpl{_version('2 0')}", *_gnu("(?:general public license|gpl)", "2 0")],
    "gpl-3": [f"gpl{_version('3 0')}", *_gnu("(?:general public license|gpl)", "3 0")],
    "lgpl": ["lgpl", "gnu lgpl", "gnu lesser general public license", "gnu library general public license"],
    "lgpl-2": [f"lgpl{_version('2 0')}", *_gnu("(?:(?:lesser|library) general public license|lgpl)", "2 0")],
    "lgpl-2.1": [f"lgpl{_version('2 1')}", *_gnu("(?:(?:lesser|library) general public license|lgpl)", "2 1")],
    "lgpl-3": [f"lgpl{_version('3 0')}", *_gnu("(?:lesser general public license|lgpl)", "3 0")],
    "agpl": ["agpl", "gnu agpl", "gnu affero general public license"],
    "agpl-3": [f"agpl{_version('3 0')}", *_gnu("(?:affero general public license|agpl)", "3 0")],
    "mpl": ["mpl", "mozilla public license"],
    "mpl-1.1": [f"mpl{_version('1 1')}", f"mozilla public license{_version('1 1')}"],
    "mpl-2": [f"mpl{_version('2 0')}", f"mozilla public license{_version('2 0')}"],
    "epl": ["epl", "eclipse public license"],
    "epl-1": [f"epl{_version('1 0')}", f"eclipse public license{_version('1 0')}"],
    "epl-2": [f"epl{_version('2 0')}", f"eclipse public license{_version('2 0')}"],
    "cddl-1": ["cddl( 1 [01])?", "common development and distribution license"],
    "isc": ["isc"],
    "zlib": ["zlib", "zlib libpng"],
    "boost-1": [f"boost software license(?:{_version('1 0')})?", "bsl 1 0"],
    "artistic-2": [f"artistic license{_version('2 0')}", "artistic 2 0"],
    "python-2": ["python software foundation license", f"psf license(?:{_version('2 0')})?"],
    "ofl-1.1": ["sil open font license", "ofl 1 1"],
    "unlicense": ["unlicense"],
    "wtfpl": ["wtfpl"],
    "cc0-1": ["cc0( 1 0)?", "creative commons zero"],
    "cc-by": ["cc by( \\d \\d)?", "creative commons attribution( \\d \\d)?"],
    "cc-by-sa": ["cc by sa( \\d \\d)?", "creative commons attribution share ?alike( \\d \\d)?"],
    "cc-by-nd": ["cc by nd( \\d \\d)?", "creative commons attribution no ?deriv\\w*( \\d \\d)?"],
    "cc-by-nc": ["cc by nc( \\d \\d)?", "creative commons attribution non ?commercial( \\d \\d)?"],
    "cc-by-nc-sa": ["cc by nc sa( \\d \\d)?", "creative commons attribution non ?commercial share ?alike( \\d \\d)?"],
    "cc-by-nc-nd": ["cc by nc nd( \\d \\d)?", "creative commons attribution non ?commercial no ?deriv\\w*( \\d \\d)?"],
}

#: How a name is used, with priority and confidence; the first is the most telling.
MENTIONS = [
    ("spdx license identifier {name}", 4, 1.0),
    ("(licensed|released|distributed|available|published) under (a |the )?(terms of )?(the )?{name}( license)?", 3, 0.95),
    ("(under|subject to|governed by|covered by) (the )?(terms( and conditions)? of )(the |a )?{name}( license)?", 3, 0.95),
    ("(under|see|by|subject to) the {name} license", 2, 0.9),
    ("{name} license(d)?", 1, 0.7),
]

#: The rest of a license text, up to the next one that starts alike.
_BSD_START = "redistribution and use in source and binary forms"
_BSD_REST = f"(?:(?! {_BSD_START}).)*?"
_BSD_NAMES = f"{_BSD_REST} (?:neither the names? of|may not be used to endorse|may be used to endorse)"
_BSD_ADVERTISING = f"{_BSD_REST} all advertising materials mentioning"

#: Sentences and titles of the license texts themselves.
SENTENCES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", 3, 0.95),
    ("isc", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee", 3, 0.95),
    ("bsd-2-clause", f"{_BSD_START}(?!{_BSD_NAMES})(?!{_BSD_ADVERTISING})", 3, 0.9),
    ("bsd-3-clause", f"{_BSD_START}(?={_BSD_NAMES})(?!{_BSD_ADVERTISING})", 3, 0.9),
    ("bsd-4-clause", f"{_BSD_START}(?={_BSD_ADVERTISING})", 3, 0.9),
    ("bsd-3-clause", "neither the name of [^|]{1,80} nor the names of its contributors may be used to endorse", 3, 0.9),
    ("apache-2", "apache license version 2 0 january 2004", 3, 1.0),
    ("gpl-2", "gnu general public license version 2 june 1991", 3, 1.0),
    ("gpl-3", "gnu general public license version 3 29 june 2007", 3, 1.0),
    ("lgpl-2", "gnu library general public license version 2 june 1991", 3, 1.0),
    ("lgpl-2.1", "gnu lesser general public license version 2 1 february 1999", 3, 1.0),
    ("lgpl-3", "gnu lesser general public license version 3 29 june 2007", 3, 1.0),
    ("agpl-3", "gnu affero general public license version 3 19 november 2007", 3, 1.0),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", 3, 1.0),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1", 3, 1.0),
    ("epl", "the accompanying program is provided under the terms of this eclipse public license", 3, 0.9),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be "
             "held liable for any damages arising from the use of this software", 3, 0.95),
    ("boost-1", "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license", 3, 0.95),
    ("wtfpl", "do what the fuck you want to public license", 3, 1.0),
    ("ofl-1.1", "this font software is licensed under the sil open font license version 1 1", 3, 1.0),
    ("cc0-1", "cc0 1 0 universal", 3, 0.95),
    ("unlicense", "this is free and unencumbered software released into the public domain", 3, 0.95),
    ("all-rights-reserved", "all rights reserved", 1, 0.4),
]

#: Bytes that separate words: ASCII other than digits and letters.  Upper case becomes lower case.
_WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 48 <= byte <= 57 or 97 <= byte <= 122 else 32
    for byte in range(256))


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    confidence: float


@cache
def signature_rules() -> tuple[Rule, ...]:
    """All rules, the highest priority first."""
    rules = [_rule(label, phrase, BASE_PRIORITY, 1.0) for phrase, label in BASE_PHRASES.items()]
    for label, names in LICENSE_NAMES.items():
        for name in names:
            rules += [_rule(label, mention.format(name=f"(?:{name})"), priority, confidence, name)
                      for mention, priority, confidence in MENTIONS]
    rules += [_rule(*sentence) for sentence in SENTENCES]
    return tuple(sorted(rules, key=lambda rule: -rule.priority))


def _rule(label: str, pattern: str, priority: int, confidence: float, keyed_by: str = "") -> Rule:
    literal = re.match(r"[a-z0-9 ]+(?![?*(])", keyed_by or pattern)[0]
    return Rule(label, literal.strip().encode(), re.compile(f"(?<= ){pattern}(?= )".encode()), priority, confidence)


def normalised_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of ASCII digits and letters and any non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


def detections(words: list[bytes]) -> list[tuple[int, int, Rule]]:
    """Detected spans (first word, end) with their rules, overlaps resolved."""
    text = b" " + b" ".join(words) + b" "
    found = []
    for keyword, rules in _rules_by_keyword().items():
        if keyword in text:
            found += [(*match.span(), rule) for rule in rules for match in rule.pattern.finditer(text)]
    if not found:
        return []
    starts = list(accumulate((len(word) + 1 for word in words), initial=1))
    return [(bisect_right(starts, start) - 1, bisect_left(starts, end), rule) for start, end, rule in _resolved(found)]


def _resolved(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Spans that no span of higher priority touches and no other of their own priority contains, in order.

    Spans of ``BASE_PRIORITY`` all stay.  Each priority takes one sweep over
    its sorted spans, so thousands of mentions in a text cost no more than sorting them.
    """
    found.sort(key=lambda span: (-span[2].priority, span[0], -span[1], span[2].label))
    kept: list[tuple[int, int, Rule]] = []
    for priority, spans in groupby(found, key=lambda span: span[2].priority):
        taken = _union(kept)
        begins = [start for start, _ in taken]
        reached = 0
        for start, end, rule in spans:
            before = bisect_left(begins, end) - 1
            outranked = before >= 0 and taken[before][1] > start
            if priority == BASE_PRIORITY or not (outranked or end <= reached):
                kept.append((start, end, rule))
                reached = max(reached, end)
    return sorted(kept, key=lambda span: span[:2])


def _union(spans: list[tuple[int, int, Rule]]) -> list[tuple[int, int]]:
    """The stretches that ``spans`` cover together, in order."""
    covered: list[tuple[int, int]] = []
    for start, end, _ in sorted(spans, key=lambda span: span[:2]):
        if covered and start <= covered[-1][1]:
            covered[-1] = covered[-1][0], max(covered[-1][1], end)
        else:
            covered.append((start, end))
    return covered


@cache
def _rules_by_keyword() -> dict[bytes, list[Rule]]:
    gates: dict[bytes, list[Rule]] = {}
    for rule in signature_rules():
        gates.setdefault(rule.keyword, []).append(rule)
    return gates


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License mentions in every whole text.

    Returns one row per input row: ``doc_id``, ``n_words``, ``mentions``
    (array of first word, end word, label, priority, confidence) with overlaps
    resolved.  Null and empty texts have no words and no mentions.
    """
    mention = "struct<first_word: long, end_word: long, label: string, priority: int, confidence: double>"
    names = ("first_word", "end_word", "label", "priority", "confidence")

    def rows_of(batches):
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                words = normalised_words(text)
                yield doc_id, len(words), [
                    dict(zip(names, (first, end, rule.label, rule.priority, rule.confidence)))
                    for first, end, rule in detections(words)]

    return map_tuples(id_and_text(docs), schema_with_id(docs, f"n_words long, mentions array<{mention}>"), rows_of)
