"""Licences of documents, by the sentences that state them.

Each sentence of a text is put in normal form (lower-case words and numbers) and
looked up among known licence sentences.  A line may end a sentence or wrap it, so known
sentences start and end at any line of theirs.  The sequence of their identifiers is then matched
against ordered rules.  The first rule that fits at a place wins and uses up
the sentences it matched.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Sentence identifier and the sentence's normal form; ``*`` stands for any words up to the sentence's end.
#: Sentences end at ``;`` and ``:`` too.
SENTENCES = [
    ("mit_name", "released under the mit license"),
    ("mit_name", "licensed under the mit license"),
    ("mit_name", "this * is licensed under the mit license"),
    ("mit_grant", "permission is hereby granted free of charge to any person obtaining a copy of this software *"),
    ("notice_kept", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("as_is", "the software is provided as is without warranty of any kind *"),
    ("as_is", "this software is provided by * as is *"),
    ("apache_name", "licensed under the apache license version 2 0"),
    ("apache_name", "licensed under the apache license version 2 0 the license"),
    ("apache_terms", "you may not use this file except in compliance with the license"),
    ("gpl3_name", "this work is licensed under the gnu general public license version 3"),
    ("gpl3_name", "licensed under the gnu general public license version 3"),
    ("gpl_grant", "you can redistribute it and or modify it under the terms of the gnu general public license *"),
    ("gpl2_grant", "you can redistribute it and or modify it under the terms of the gnu general public license * version 2 *"),
    ("gpl3_grant", "you can redistribute it and or modify it under the terms of the gnu general public license * version 3 *"),
    ("lgpl_grant", "you can redistribute it and or modify it under the terms of the gnu lesser general public license *"),
    ("lgpl3_grant", "you can redistribute it and or modify it under the terms of the gnu lesser general public license * version 3 *"),
    ("agpl3_name", "you can redistribute it and or modify it under the terms of the gnu affero general public license *"),
    ("version_2", "either version 2 of the license *"),
    ("version_2_1", "either version 2 1 of the license *"),
    ("version_3", "either version 3 of the license *"),
    ("gpl2_name", "gnu general public license version 2 june 1991"),
    ("gpl3_name", "gnu general public license version 3 29 june 2007"),
    ("lgpl21_name", "gnu lesser general public license version 2 1 february 1999"),
    ("lgpl3_name", "gnu lesser general public license version 3 29 june 2007"),
    ("agpl3_name", "gnu affero general public license version 3 19 november 2007"),
    ("apache_name", "apache license version 2 0 january 2004"),
    ("mpl_name", "this source code form is subject to the terms of the mozilla public license v"),
    ("mpl_name", "mozilla public license version 2 0"),
    ("epl_name", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 *"),
    ("epl_name", "this program and the accompanying materials are made available under the terms of the eclipse public license v 2 0 *"),
    ("epl_name", "eclipse public license v 2 0"),
    ("isc_name", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted *"),
    ("isc_name", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted *"),
    ("unlicense_name", "this is free and unencumbered software released into the public domain"),
    ("gpl_copy", "you should have received a copy of the gnu general public license *"),
    ("bsd_grant", "redistribution and use in source and binary forms with or without modification are permitted *"),
    ("bsd_names", "neither the name of * may be used to endorse or promote products *"),
    ("cc_by_nc", "licensed under cc by nc 4 0"),
    ("cc_by_sa", "licensed under cc by sa 4 0"),
    ("cc_by", "licensed under cc by 4 0"),
    ("reserved", "all rights reserved"),
    ("reserved", "copyright * all rights reserved"),
]

#: Sentence identifier and the names of a licence in notices such as "released under ...", as expressions on normal forms.
NAMES = [
    ("mit_name", "mit"),
    ("isc_name", "isc"),
    ("apache_name", "apache(?: software)?(?: license)?(?: version)? ?v?2(?: 0)?"),
    ("bsd2_name", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd3_name", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("gpl2_name", "(?:gnu )?(?:general public license|gpl)(?: version)? ?v?2(?: 0)?"),
    ("gpl3_name", "(?:gnu )?(?:general public license|gpl)(?: version)? ?v?3(?: 0)?"),
    ("lgpl21_name", "(?:gnu )?(?:lesser general public license|lgpl)(?: version)? ?v?2 1"),
    ("lgpl3_name", "(?:gnu )?(?:lesser general public license|lgpl)(?: version)? ?v?3(?: 0)?"),
    ("agpl3_name", "(?:gnu )?(?:affero general public license|agpl)(?: version)? ?v?3(?: 0)?"),
    ("mpl_name", "(?:mozilla public license|mpl)(?: version)? ?v?2 0"),
    ("epl_name", "(?:eclipse public license|epl)(?: version)? ?v?2 0"),
    ("cc0_name", "(?:creative commons zero|(?:creative commons )?cc0)(?: v?1 0)?(?: universal)?"),
    ("unlicense_name", "unlicense"),
    ("cc_by", "(?:cc by|creative commons attribution) 4 0(?: international)?"),
    ("cc_by_sa", "(?:cc by sa|creative commons attribution share ?alike) 4 0(?: international)?"),
    ("cc_by_nc", "(?:cc by nc|creative commons attribution non ?commercial) 4 0(?: international)?"),
]

#: The waiver goes by its end, because initials in the author's name end a sentence.
WAIVER = ("cc0_name", r"[^\n]+ has waived all copyright and related or neighboring rights to *")

#: Notices around such a name.
NOTICES = [
    "(?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?{}(?: license)?",
    "this * is (?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?{}(?: license)?",
]

#: Sentence identifier and the licence's tags in source files, after ``SPDX-License-Identifier:``.
TAGS = [
    ("mit_name", "mit"),
    ("isc_name", "isc"),
    ("apache_name", "apache 2 0"),
    ("bsd2_name", "bsd 2 clause"),
    ("bsd3_name", "bsd 3 clause"),
    ("gpl2_name", "gpl 2 0(?: only| or later)?"),
    ("gpl3_name", "gpl 3 0(?: only| or later)?"),
    ("lgpl21_name", "lgpl 2 1(?: only| or later)?"),
    ("lgpl3_name", "lgpl 3 0(?: only| or later)?"),
    ("agpl3_name", "agpl 3 0(?: only| or later)?"),
    ("mpl_name", "mpl 2 0"),
    ("epl_name", "epl 2 0"),
    ("cc0_name", "cc0 1 0"),
    ("unlicense_name", "unlicense"),
    ("cc_by", "cc by 4 0"),
    ("cc_by_sa", "cc by sa 4 0"),
    ("cc_by_nc", "cc by nc 4 0"),
]

#: Licence and the sentence identifiers that state it, in order; longer statements come first.
RULES = [
    ("MIT", ["mit_name", "mit_grant", "notice_kept", "as_is"]),
    ("MIT", ["mit_grant", "notice_kept", "as_is"]),
    ("BSD-3-Clause", ["reserved", "bsd_grant", "bsd_names", "as_is"]),
    ("BSD-2-Clause", ["reserved", "bsd_grant", "as_is"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_names", "as_is"]),
    ("BSD-2-Clause", ["bsd_grant", "as_is"]),
    ("Apache-2.0", ["apache_name", "apache_terms"]),
    ("GPL-3.0", ["gpl3_name", "gpl_grant"]),
    ("GPL-3.0", ["gpl3_grant", "gpl_copy"]),
    ("GPL-2.0", ["gpl2_grant", "gpl_copy"]),
    ("GPL-3.0", ["gpl_grant", "version_3", "gpl_copy"]),
    ("GPL-2.0", ["gpl_grant", "version_2", "gpl_copy"]),
    ("GPL-3.0", ["gpl_grant", "version_3"]),
    ("GPL-2.0", ["gpl_grant", "version_2"]),
    ("LGPL-3.0", ["lgpl_grant", "version_3"]),
    ("LGPL-2.1", ["lgpl_grant", "version_2_1"]),
    ("GPL", ["gpl_grant", "gpl_copy"]),
    ("ISC", ["isc_name", "as_is"]),
    ("Unlicense", ["unlicense_name", "as_is"]),
    ("MIT", ["mit_name"]),
    ("MIT", ["mit_grant"]),
    ("Apache-2.0", ["apache_name"]),
    ("GPL-3.0", ["gpl3_name"]),
    ("GPL-3.0", ["gpl3_grant"]),
    ("GPL-2.0", ["gpl2_grant"]),
    ("GPL-2.0", ["gpl2_name"]),
    ("GPL", ["gpl_grant"]),
    ("LGPL-3.0", ["lgpl3_grant"]),
    ("LGPL-3.0", ["lgpl3_name"]),
    ("LGPL-2.1", ["lgpl21_name"]),
    ("LGPL", ["lgpl_grant"]),
    ("AGPL-3.0", ["agpl3_name"]),
    ("BSD-2-Clause", ["bsd2_name"]),
    ("BSD-3-Clause", ["bsd3_name"]),
    ("MPL-2.0", ["mpl_name"]),
    ("EPL-2.0", ["epl_name"]),
    ("ISC", ["isc_name"]),
    ("CC0-1.0", ["cc0_name"]),
    ("Unlicense", ["unlicense_name"]),
    ("CC-BY-NC-4.0", ["cc_by_nc"]),
    ("CC-BY-SA-4.0", ["cc_by_sa"]),
    ("CC-BY-4.0", ["cc_by"]),
    ("all-rights-reserved", ["reserved"]),
]

#: Ends at a mark before white space, but for the colon of a licence tag, and at a line without words.
SENTENCE = re.compile(r"(?:[^.!?;:\n]+|[.!?;:](?=\S)|(?<=SPDX-License-Identifier):|\n(?![^\w\n]*(?:\n|\Z)))+")
FOUND = T.ArrayType(T.StructType([T.StructField("license", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType()), T.StructField("sentences", T.LongType())]))
ARROW_FOUND = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("sentences", pa.int64())]))


def normal_form(sentence: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


def _pattern(sentence: str, whole_lines: str) -> str:
    """Expression for a known sentence in lines of normal form.

    ``*`` stops before a line that is a known sentence by itself, and before one that starts this sentence anew.
    """
    parts = [part.strip().replace(" ", "[ \n]") for part in sentence.split("*")]
    words = rf"(?:[^\n]|\n(?!(?:{whole_lines})$|{parts[0]}\b))*"
    if not parts[-1]:
        return rf"{rf'\b{words}?[ \n]'.join(parts[:-1])}\b{words}"
    return rf"\b{words}?[ \n]".join(parts)


def notices() -> list[tuple[str, str]]:
    """Known sentences that name a licence: notices, also those that point to a file, and tags."""
    found = [(name, notice.format(words) + end) for name, words in NAMES for notice in NOTICES for end in ("", " see *")]
    return found + [(name, f"spdx license identifier {words}") for name, words in TAGS] + [WAIVER]


class Rules:
    """Known sentences and ordered rules, ready for lookups."""

    def __init__(self, sentences=None, rules=RULES):
        sentences = sorted(sentences or SENTENCES + notices(), key=lambda s: ("*" in s[1], -len(s[1])))
        whole_lines = "|".join(text for _, text in sentences if "*" not in text) or "(?!)"
        self.names = [name for name, _ in sentences]
        self.known = re.compile("|".join(f"^({_pattern(text, whole_lines)})$" for _, text in sentences), re.MULTILINE)
        self.rules = rules
        #: Every known sentence holds one of these words.
        self.marks = re.compile("licen[sc]ed|license|permission|permitted|copyright|reserved|software|endorse|(?:released|distributed|available) under", re.IGNORECASE)

    def sentences(self, text: str) -> list[tuple[str, int, int]]:
        """Identifiers of the known sentences in a text, with their first character and the one after their last."""
        found = []
        for sentence in SENTENCE.finditer(text):
            if not self.marks.search(sentence[0]):
                continue
            lines = [(m, form) for m in re.finditer("[^\n]+", sentence[0]) if (form := normal_form(m[0]))]
            forms, line, at = "\n".join(form for _, form in lines), 0, 0
            for m in self.known.finditer(forms):
                first = line = line + forms.count("\n", at, m.start())
                line, at = line + forms.count("\n", m.start(), m.end()), m.end()
                start = lines[first][0].end() - len(lines[first][0][0].lstrip())
                found.append((self.names[m.lastindex - 1], sentence.start() + start, sentence.start() + lines[line][0].end()))
        return found

    def sentence(self, text: str) -> str | None:
        """Identifier of the first known sentence."""
        return next((name for name, _, _ in self.sentences(text)), None)

    def find(self, text: str | None) -> list[dict]:
        """Licences in order of appearance, with the characters that state them.

        Sentences in between that belong to no licence don't break a statement.
        """
        if not text or not self.marks.search(text):
            return []
        known = self.sentences(text)
        names, found, at = [name for name, _, _ in known], [], 0
        while at < len(names):
            licence, parts = next(((x, p) for x, p in self.rules if names[at:at + len(p)] == p), (None, [None]))
            if licence:
                found.append({"license": licence, "start": known[at][1], "end": known[at + len(parts) - 1][2], "sentences": len(parts)})
            at += len(parts)
        return found


def licenses(text: Column, rules: Rules | None = None) -> Column:
    """Array of structs ``license``, ``start``, ``end`` and ``sentences``; empty for null texts and those without any."""
    rules = rules or Rules()

    @F.arrow_udf(FOUND)
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([rules.find(t.as_py()) for t in texts], ARROW_FOUND)

    return of(text)


def document_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for every licence statement of every document, in whole texts; other columns are ignored."""
    found = documents.select(F.col(f"`{id_col}`").alias(id_col), F.explode(licenses(F.col(f"`{text_col}`"))).alias("_found"))
    return found.select(id_col, "_found.*")
