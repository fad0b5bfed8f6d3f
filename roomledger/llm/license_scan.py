"""Licences named in documents, recognised sentence by sentence.

A sentence is recognised by its words in their order, wherever it stands in the text, so it may be wrapped over lines,
indented or set in comment marks.  What remains of a document is a short sequence of sentence identifiers, and a licence
is found where the sentences of its rule follow each other in that sequence; other sentences may stand between them.
Where rules overlap, the one with more sentences counts, so a full licence text is not also reported as each of its parts;
the same sentence elsewhere in the document still counts by itself.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licences and of the usual notices, by identifier, in their standard wording.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-notice": "Released under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                 "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                 "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                     "portions of the Software",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                 "the following conditions are met:",
    "bsd-notice": "Use of this source code is governed by a BSD-style license",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-any-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                     "option) any later version",
    "agpl3-later": "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
                   "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3-notice": "Licensed under the GNU Affero General Public License, version 3",
    "lgpl3-later": "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                   "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl3-notice": "Licensed under the GNU Lesser General Public License, version 3",
    "lgpl2-later": "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                   "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl2-notice": "Licensed under the GNU Lesser General Public License, version 2.1",
    "gpl2-later": "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
                  "Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl2-notice": "Licensed under the GNU General Public License, version 2",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc-notice": "Licensed under the ISC License",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies",
    "cc0-notice": "Released under CC0 1.0 Universal",
    "cc0-waiver": "has waived all copyright and related or neighboring rights to this work",
    "unlicense-notice": "Released under the Unlicense",
    "public-domain": "This is free and unencumbered software released into the public domain",
    "reserved": "All rights reserved",
}

#: Terms of the Creative Commons licences as their short names have them, and whether they ask for attribution at most.
CC_TERMS = {"BY-NC-SA": False, "BY-NC-ND": False, "BY-SA": False, "BY-NC": False, "BY-ND": False, "BY": True}
CC_VERSIONS = ("4.0", "3.0")


def _cc_identifier(terms: str, version: str) -> str:
    return f"cc-{terms.lower()}-notice" if version == "4.0" else f"cc-{terms.lower()}-{version[0]}-notice"


SENTENCES |= {_cc_identifier(terms, version): f"Licensed under CC {terms} {version}" for terms in CC_TERMS for version in CC_VERSIONS}

#: Licence, whether it allows reuse for training with attribution at most, and its sentences in order.
RULES = (
    ("Apache-2.0", True, ("apache-notice", "apache-compliance", "apache-copy")),
    ("Apache-2.0", True, ("apache-notice",)),
    ("MIT", True, ("mit-grant", "mit-condition")),
    ("MIT", True, ("mit-notice",)),
    ("BSD", True, ("reserved", "bsd-grant")),
    ("BSD", True, ("bsd-grant",)),
    ("BSD", True, ("reserved", "bsd-notice")),
    ("BSD", True, ("bsd-notice",)),
    ("GPL-3.0-only", False, ("gpl3-notice",)),
    ("GPL-3.0-or-later", False, ("gpl-any-later",)),
    ("GPL-2.0-only", False, ("gpl2-notice",)),
    ("GPL-2.0-or-later", False, ("gpl2-later",)),
    ("LGPL-2.1-only", False, ("lgpl2-notice",)),
    ("LGPL-2.1-or-later", False, ("lgpl2-later",)),
    ("LGPL-3.0-only", False, ("lgpl3-notice",)),
    ("LGPL-3.0-or-later", False, ("lgpl3-later",)),
    ("AGPL-3.0-only", False, ("agpl3-notice",)),
    ("AGPL-3.0-or-later", False, ("agpl3-later",)),
    ("MPL-2.0", False, ("mpl2-notice",)),
    ("ISC", True, ("isc-grant",)),
    ("ISC", True, ("isc-notice",)),
    ("CC0-1.0", True, ("cc0-waiver",)),
    ("CC0-1.0", True, ("cc0-notice",)),
    ("Unlicense", True, ("public-domain",)),
    ("Unlicense", True, ("unlicense-notice",)),
    *((f"CC-{terms}-{version}", free, (_cc_identifier(terms, version),)) for version in CC_VERSIONS for terms, free in reversed(CC_TERMS.items())),
    ("all rights reserved", False, ("reserved",)),
)


_LATER = r" or(?: at your option)?(?: any)? (?:later|newer)(?: version)?"


def _gnu(kind: str, short: str, version: str) -> str:
    return (rf"(?:gnu )?(?:{kind}general public license|{short})(?: {short})?(?: as published by the free software foundation)?(?: either)?"
            rf" ?(?:version |v ?)?{version}(?: of the license)?")


_GNU = {"agpl3": _gnu("affero ", "agpl", "3(?: 0)?"), "lgpl3": _gnu("lesser ", "lgpl", "3(?: 0)?"),
        "lgpl2": _gnu("(?:lesser|library) ", "lgpl", "2(?: [01])?"), "gpl2": _gnu("", "gpl", "2(?: 0)?"), "gpl3": _gnu("", "gpl", "3(?: 0)?")}


def _cc(terms: str, version: str) -> str:
    words = {"BY": "(?:by|attribution)", "SA": "(?:sa|share ?alike)", "NC": "(?:nc|non ?commercial)", "ND": "(?:nd|no ?deriv(?:ative)?s)"}
    return rf"(?:cc|creative commons) {' '.join(words[t] for t in terms.split('-'))}(?: version)? v?{version.replace('.', ' ')}"


#: How notices call a licence after one of the ``_OPENINGS``, as patterns of normalised words.  Longer names come first.
NAMES = {
    "apache-notice": r"apache(?: software)?(?: public)?(?: license)?(?: version)? v?2(?: 0)?(?: license)?",
    "mit-notice": r"(?:mit(?: expat| x11| open source| software)?|expat) license|(?<=licensed under |identifier | or )mit(?! style| like)",
    "bsd-notice": r"(?:(?:new|modified|revised|simplified|[234] clause) )?bsd(?: style)?(?: [234] clause)? license|bsd [234] clause",
    **{("gpl-any-later" if name == "gpl3" else f"{name}-later"): pattern + _LATER for name, pattern in _GNU.items()},
    **{f"{name}-notice": pattern + "(?: only)?" for name, pattern in _GNU.items()},
    "mpl2-notice": r"(?:mozilla public license(?: mpl)?|mpl)(?: version)?(?: v)? ?2 0",
    "isc-notice": r"isc license|(?<=licensed under |identifier | or )isc",
    "cc0-notice": r"(?:creative commons )?(?:cc0|cc zero)(?: 1 0)?(?: universal)?",
    "unlicense-notice": r"unlicense",
    **{_cc_identifier(terms, version): _cc(terms, version) for terms in CC_TERMS for version in CC_VERSIONS},
}
_OPENINGS = (r"(?:(?:licensed|released|distributed|available|published|provided|(?:redistribute|modify) (?:it|them)) under"
             r"|(?:governed|covered) by|subject to)(?: either of)?(?: the| an?)?(?: terms(?: and conditions)? of)?(?: the| an?)?"
             r"|spdx license identifier")

#: Sentences with more than their standard wording, as patterns of normalised words.
WORDINGS = {
    "apache-compliance": r"you may not use (?:this|these) \w+ except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at https? www apache org licenses license 2 0",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and(?: or)? "
                 r"associated documentation",
    "mit-condition": r"the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in "
                     r"all copies or substantial portions of the software",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted",
    "cc0-waiver": r"waived all copyright and related or neighbou?ring rights",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification (?:are|is) permitted"
                 r"(?: subject to the limitations in the disclaimer below)? provided that the following conditions are met",
}


def _patterns() -> tuple[str, dict[str, str]]:
    """A pattern that finds every known sentence in normalised words, and one for each identifier to tell them apart."""
    fixed = {name: WORDINGS.get(name, re.sub(r"[\W_]+", " ", sentence.lower()).strip())
             for name, sentence in SENTENCES.items() if name not in NAMES}
    names = "|".join(NAMES.values())
    known = rf"(?:\G (?:and|or)(?: the)?| (?<! not )(?:{_OPENINGS})) (?:{names})(?= )| (?:{'|'.join(fixed.values())})(?= )"
    spelled = {name: f" (?:{pattern})$".replace("license", "licen[cs]e") for name, pattern in (NAMES | fixed).items()}
    return known.replace("license", "licen[cs]e"), spelled


def normalised(text: Column) -> Column:
    """Lower-case letters and digits with single blanks between and around them.

    Comment marks made of letters (``dnl``, ``rem`` and ``c`` at the start of a line) go as other marks do, and the plus
    of a version such as ``GPLv3+`` is put in words.
    """
    later = F.lower(text)
    for version in ("3", "3.0", "2", "2.0", "2.1"):
        later = F.replace(later, F.lit(f"{version}+"), F.lit(f"{version} or later"))
    gap, mark = r"[^\p{L}\p{N}]+", "(?:dnl|rem|c)"
    return F.concat(F.lit(" "), F.regexp_replace(later, rf"{gap}(?:{mark}(?<=\n[ \t@]{{0,8}}{mark}){gap}){{0,3}}", " "), F.lit(" "))


def known_sentences(text: Column) -> Column:
    """The identifiers of a text's licence sentences, in order."""
    known, spelled = _patterns()

    def identifier(sentence: Column) -> Column:
        return F.coalesce(*[F.when(sentence.rlike(pattern), F.lit(name)) for name, pattern in spelled.items()])

    return F.transform(F.regexp_extract_all(normalised(text), F.lit(known), F.lit(0)), identifier)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``(doc_id, sentences, licenses, reusable)`` for each row of ``documents(doc_id, text, ...)``.

    ``licenses`` lists each licence found once, in the order of ``RULES``; ``reusable`` is true if all of them allow
    reuse, and null where none was found.  A null or empty text names no licence.
    """
    # Longer rules come first, and none ends with the beginning of another, so a match that is passed over lies inside one taken.
    by_length = sorted({" ".join(parts) for _, _, parts in RULES}, key=lambda parts: -len(parts.split()))
    matches = F.regexp_extract_all(F.array_join("sentences", " "), F.lit(rf"(?<!\S)(?:{'|'.join(by_length)})(?!\S)"), F.lit(0))
    table = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(free).alias("reusable"), F.lit(" ".join(parts)).alias("parts"))
                      for name, free, parts in RULES])
    matched = F.filter(table, lambda rule: F.array_contains(F.col("found"), rule["parts"]))
    return (documents.select("doc_id", known_sentences(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("sentences"))
            .withColumn("found", F.array_distinct(matches)).withColumn("matched", matched)
            .select("doc_id", "sentences", F.array_distinct("matched.license").alias("licenses"),
                    F.when(F.size("matched") > 0, F.forall("matched.reusable", lambda free: free)).alias("reusable")))
