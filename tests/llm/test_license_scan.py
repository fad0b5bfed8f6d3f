"""Licences found in short texts."""

from __future__ import annotations

from roomledger.llm.license_scan import RULES, SENTENCES, scan_licenses

TEXTS = {
    1: ("Some code.\nLicensed under the Apache License, Version 2.0; see below.", ["Apache-2.0"], True),
    2: ("released under the  MIT license. Enjoy! All rights reserved.", ["MIT", "all rights reserved"], False),
    3: ("Licensed under CC BY-SA 4.0\nLicensed under CC BY 4.0.", ["CC-BY-4.0", "CC-BY-SA-4.0"], False),
    4: ("A story about the Apache people and MIT students.", [], None),
    5: (None, [], None),
    6: ("", [], None),
    7: (f"{SENTENCES['mit-grant']}\n\n{SENTENCES['mit-condition']}.", ["MIT"], True),
    8: ("x " * 20_000 + ". Released under the MIT License.", ["MIT"], True),
}

# Standard notices as they stand in files; names and years are made up for the test.
WRAPPED = [
    ("""# Copyright 2020 Some Author
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
""", ["apache-notice", "apache-compliance", "apache-copy"], ["Apache-2.0"]),
    ("""MIT License

Copyright (c) 2020 Some Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""", ["mit-grant", "mit-condition"], ["MIT"]),
    ("""/*
 * Copyright (c) 2020, Some Author
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 */""", ["reserved", "bsd-grant"], ["BSD"]),
    ("""// Copyright 2020 Some Author. All rights reserved.
// Use of this source code is governed by a BSD-style
// license that can be found in the LICENSE file.
""", ["reserved", "bsd-notice"], ["BSD"]),
    ("""dnl This program is free software: you can redistribute it and/or modify
dnl it under the terms of the GNU General Public License as published by
dnl the Free Software Foundation, either version 3 of the License, or
dnl (at your option) any later version.
""", ["gpl-any-later"], ["GPL-3.0-or-later"]),
    ("This tool is distributed under the terms of the\nGNU General Public License v3.0.", ["gpl3-notice"], ["GPL-3.0-only"]),
    ("My tool\nis released under the GPLv3+ licence", ["gpl-any-later"], ["GPL-3.0-or-later"]),
    ("This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License.",
     ["cc-by-nc-notice"], ["CC-BY-NC-4.0"]),
    ("// SPDX-License-Identifier: Apache-2.0 OR MIT", ["apache-notice", "mit-notice"], ["Apache-2.0", "MIT"]),
    ("This project is licensed under the MIT Licence - see the\nfile LICENSE", ["mit-notice"], ["MIT"]),
    ("It is not licensed under the MIT License, but was provided by the MIT museum.", [], []),
    ("It is licensed under the GNU Lesser General Public License, version 3, or CC BY-NC-SA 4.0.",
     ["lgpl3-notice", "cc-by-nc-sa-notice"], ["LGPL-3.0-only", "CC-BY-NC-SA-4.0"]),
    (""" * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.""", ["gpl2-later"], ["GPL-2.0-or-later"]),
    ("""# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.""", ["lgpl2-later"], ["LGPL-2.1-or-later"]),
    ("""// You can redistribute it and/or modify it under the terms of the
// GNU Affero General Public License as published by the Free Software Foundation,
// either version 3 of the License, or (at your option) any later version.""", ["agpl3-later"], ["AGPL-3.0-or-later"]),
    ("""/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""", ["mpl2-notice"], ["MPL-2.0"]),
    ("""Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""", ["isc-grant"], ["ISC"]),
    ("To the extent possible under law, Some Author has waived all copyright and\nrelated or neighboring rights to this work.", ["cc0-waiver"], ["CC0-1.0"]),
    ("This is free and unencumbered software released into the public domain.", ["public-domain"], ["Unlicense"]),
    ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", ["cc-by-3-notice"], ["CC-BY-3.0"]),
    ("This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", ["cc-by-nc-sa-notice"], ["CC-BY-NC-SA-4.0"]),
    ("Licensed under CC BY-ND 4.0", ["cc-by-nd-notice"], ["CC-BY-ND-4.0"]),
    ("SPDX-License-Identifier: GPL-2.0+ OR LGPL-2.1-only", ["gpl2-later", "lgpl2-notice"], ["GPL-2.0-or-later", "LGPL-2.1-only"]),
]


def test_notices_wrapped_over_lines(spark):
    rows = [(i, text) for i, (text, _, _) in enumerate(WRAPPED)]
    found = {r.doc_id: (r.sentences, r.licenses) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: (sentences, names) for i, (_, sentences, names) in enumerate(WRAPPED)}


def test_licenses_of_texts(spark):
    rows = [(i, t, "clash") for i, (t, _, _) in TEXTS.items()]
    found = {r.doc_id: (r.licenses, r.reusable) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, matched string")).collect()}
    assert found == {i: (names, free) for i, (_, names, free) in TEXTS.items()}


def test_every_rule_is_found_in_its_own_sentences(spark):
    rows = [(i, ".\n".join(SENTENCES[s] for s in parts)) for i, (_, _, parts) in enumerate(RULES)]
    found = {r.doc_id: r.licenses for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: [name] for i, (name, _, _) in enumerate(RULES)}


def test_a_part_of_a_rule_counts_elsewhere_in_the_document(spark):
    bsd, reserved = f"All rights reserved.\n{SENTENCES['bsd-grant']}", "The pictures: all rights reserved."
    rows = [(1, bsd), (2, f"{bsd}\n{reserved}"), (3, f"{reserved}\n{bsd}"), (4, f"{bsd}\n{bsd}")]
    found = {r.doc_id: (r.licenses, r.reusable) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    both = (["BSD", "all rights reserved"], False)
    assert found == {1: (["BSD"], True), 2: both, 3: both, 4: (["BSD"], True)}


def test_no_documents_give_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
