"""Licence statements in texts made up for the test."""

import pytest

from crashcast.llm.licenses import Rules, document_licenses

MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files: enjoy.\n"
       "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n"
       "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND.")


def test_documents(spark):
    rows = [(1, "Some words.\nReleased under the MIT License.", "x"), (2, MIT, "x"), (3, "A license to drive is all rights reserved?", "x"),
            (4, "Licensed under CC BY-NC 4.0. More text here. Licensed under the Apache License, Version 2.0.", "x"),
            (5, None, "x"), (6, "", None), (7, "All rights reserved.\nAll rights reserved.", "x"), (8, "x " * 90_000 + "\nReleased under the MIT License", "x")]
    got = document_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [
        (1, "MIT"), (2, "MIT"), (4, "Apache-2.0"), (4, "CC-BY-NC-4.0"), (7, "all-rights-reserved"), (7, "all-rights-reserved"), (8, "MIT")]
    text = {i: t for i, t, _ in rows}
    assert all(text[r.doc_id][r.start:r.end].lower().startswith(("released", "licensed", "permission", "all")) for r in got)
    assert document_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_longer_rules_win_and_every_known_sentence_is_recognised():
    from crashcast.llm.licenses import SENTENCES
    rules = Rules()
    assert [(f["license"], f["sentences"]) for f in rules.find("Released under the MIT License.\n" + MIT)] == [("MIT", 4)]
    for name, text in SENTENCES:
        assert rules.sentence(text.replace("*", "some words")) == name


FULL_MIT = """MIT License

Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""

BSD_GRANT = """Copyright (c) 2020, A. Person
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

"""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

"""
BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED."""

GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>."""


@pytest.mark.parametrize("prefix", ["", "# ", " * "])
@pytest.mark.parametrize("text, licence, sentences, first, last", [
    (FULL_MIT, "MIT", 3, "Permission is", "NONINFRINGEMENT"),
    (BSD_GRANT + BSD_NAMES + BSD_AS_IS, "BSD-3-Clause", 4, "All rights", "DISCLAIMED"),
    (BSD_GRANT + BSD_AS_IS, "BSD-2-Clause", 3, "All rights", "DISCLAIMED"),
    (GPL, "GPL-3.0", 2, "you can", "this program"),
    (GPL.replace("software:", "software;"), "GPL-3.0", 2, "you can", "this program"),
])
def test_full_wrapped_texts(text, licence, sentences, first, last, prefix):
    text = "\n".join(prefix + line for line in text.split("\n"))
    found, = Rules().find(text)
    assert (found["license"], found["sentences"]) == (licence, sentences)
    stated = text[found["start"]:found["end"]]
    assert stated.lstrip("#* ").startswith(first) and stated.endswith(last)


def test_notices_on_lines_without_full_stops_stay_apart():
    text = "Some title\nReleased under the MIT License\nThe software is provided as is, without warranty of any kind\nLicensed under CC BY 4.0\nmore"
    assert [(f["license"], text[f["start"]:f["end"]]) for f in Rules().find(text)] == [
        ("MIT", "Released under the MIT License"), ("CC-BY-4.0", "Licensed under CC BY 4.0")]


LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES."""


@pytest.mark.parametrize("text, licence", [
    (LGPL, "LGPL-2.1"), (LGPL.replace("2.1", "3"), "LGPL-3.0"), (LGPL.replace("Lesser ", "").replace("2.1", "2"), "GPL-2.0"),
    (GPL.split("\n\n")[0].replace("GNU General", "GNU Affero General"), "AGPL-3.0"), (ISC, "ISC"),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy was not distributed", "MPL-2.0"),
    ("This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is available at x", "EPL-2.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("To the extent possible under law, A. Person has waived all copyright and\nrelated or neighboring rights to this work.", "CC0-1.0"),
    ("This project is licensed under the MIT License - see the LICENSE file for details", "MIT"),
    ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.", "MIT"),
    ("Released under MIT.", "MIT"), ("Distributed under the GPLv3 license.", "GPL-3.0"), ("Licensed under the AGPL-3.0.", "AGPL-3.0"),
    ("Available under the Mozilla Public License 2.0", "MPL-2.0"), ("Released under CC0 1.0 Universal.", "CC0-1.0"),
    ("Licensed under Creative Commons Attribution-ShareAlike 4.0 International.", "CC-BY-SA-4.0"),
    ("// SPDX-License-Identifier: MIT\nint main;", "MIT"), ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
    ("# SPDX-License-Identifier: LGPL-2.1-only", "LGPL-2.1"), ("GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nPreamble", "GPL-2.0"),
])
def test_other_licences(text, licence):
    assert [f["license"] for f in Rules().find("Some title\n\n" + text)] == [licence]


@pytest.mark.parametrize("text", [
    "The MIT License is shorter than the GNU General Public License, version 3.", "We compared the LGPL with the MPL 2.0 and the ISC license.",
    "Many packages released under the MIT License are small.", "Is software available under the GPL v3 free?", "SPDX-License-Identifier tags name licences.",
])
def test_texts_that_only_mention_a_licence_stay_clean(text):
    assert Rules().find(text) == []
