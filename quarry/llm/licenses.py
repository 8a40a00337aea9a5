"""Licence recognition from sentences.

Known licence sentences have identifiers. A text becomes the sequence of the
identifiers that occur in it, and a licence is recognised when a rule's
identifiers occur in its order, whatever stands between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


def _named(spdx: str, *names: str) -> tuple[str, ...]:
    """Notices that only name a licence."""
    starts = ("Licensed under", "Released under", "This work is licensed under", "This project is licensed under",
              "This software is licensed under")
    ids = [spdx, f"{spdx}-only", f"{spdx}-or-later"] if "GPL" in spdx else [spdx]
    return (*(f"{start} {name}" for start in starts for name in (*names, spdx)),
            *(f"SPDX-License-Identifier: {x}" for x in ids))


def _gnu(short: str, version: str) -> tuple[str, ...]:
    """Notices that only name a GNU licence, such as ``LGPL`` 2.1."""
    name = {"GPL": "", "LGPL": "Lesser ", "AGPL": "Affero "}[short] + "General Public License"
    brief = version.removesuffix(".0")
    return _named(f"{short}-{version}", *(f"the GNU {name}{x}" for x in (
        f", version {brief}", f" v{brief}", f", version {version}", f" v{version}")))


def _terms(name: str, end: str = "") -> str:
    return f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation{end}"


_LATER = "either version {} of the License, or (at your option) any later version."

#: Sentences of public licence texts and notices, by identifier. Each ends where a text is cut, at
#: the first stop, colon or semicolon before white space.
SENTENCES: dict[str, tuple[str, ...]] = {
    "mit-named": ("Released under the MIT License", "Licensed under the MIT License",
                  "This project is licensed under the MIT License", "SPDX-License-Identifier: MIT"),
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",),
    "as-is": ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT "
              "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
              "NONINFRINGEMENT.",),
    "apache-named": ("Licensed under the Apache License, Version 2.0",
                     "Licensed under the Apache License, Version 2.0 (the \"License\");",
                     "SPDX-License-Identifier: Apache-2.0"),
    "apache-comply": ("you may not use this file except in compliance with the License.",),
    "apache-copy": ("You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",),
    "gpl2-named": (*_gnu("GPL", "2.0"), "GNU General Public License Version 2, June 1991",
                   _terms("General Public License version 2"),
                   _terms("General Public License, version 2,")),
    "gpl3-named": (*_gnu("GPL", "3.0"), "GNU General Public License Version 3, 29 June 2007",
                   _terms("General Public License", ", " + _LATER.format(3))),
    "lgpl2-named": (*_gnu("LGPL", "2.1"), "GNU Lesser General Public License Version 2.1, February 1999"),
    "lgpl3-named": (*_gnu("LGPL", "3.0"), "GNU Lesser General Public License Version 3, 29 June 2007",
                    _terms("Lesser General Public License", ", " + _LATER.format(3))),
    "agpl3-named": (*_gnu("AGPL", "3.0"), "GNU Affero General Public License Version 3, 19 November 2007",
                    _terms("Affero General Public License", ", " + _LATER.format(3))),
    "gpl-terms": (_terms("General Public License"),),
    "lgpl-terms": (_terms("Lesser General Public License"),),
    "agpl-terms": (_terms("Affero General Public License"),),
    "version-2": (_LATER.format(2),),
    "version-2.1": (_LATER.format("2.1"),),
    "version-3": (_LATER.format(3),),
    "mpl2-named": (*_named("MPL-2.0", "the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0"),
                   "Mozilla Public License Version 2.0",
                   "This Source Code Form is subject to the terms of the Mozilla Public License, v."),
    "isc-named": _named("ISC", "the ISC License"),
    "isc-grant": tuple(
        f"Permission to use, copy, modify, {x} distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
        for x in ("and/or", "and")),
    "bsd-grant": ("Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:",),
    "bsd-source": ("Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer.",),
    "bsd-binary": ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution.",),
    "bsd-endorse": tuple(
        f"{x} be used to endorse or promote products derived from this software without specific prior written permission."
        for x in ("Neither the name of the copyright holder nor the names of its contributors may",
                  "The name of the author may not", "The names of its contributors may not")),
    "bsd2-named": _named("BSD-2-Clause", "the BSD 2-Clause License"),
    "bsd3-named": _named("BSD-3-Clause", "the BSD 3-Clause License"),
    "cc0-named": (*_named("CC0-1.0", "CC0 1.0", "CC0", "CC0 1.0 Universal"), "CC0 1.0 Universal",
                  "To the extent possible under law, the author has waived all copyright and related or neighboring "
                  "rights to this work."),
    "cc-by-sa-named": _named("CC-BY-SA-4.0", "CC BY-SA 4.0",
                             "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc-by-nc-named": ("Licensed under CC BY-NC 4.0",
                       "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                       "License", "SPDX-License-Identifier: CC-BY-NC-4.0"),
    "cc-by-named": ("Licensed under CC BY 4.0",
                    "This work is licensed under a Creative Commons Attribution 4.0 International License",
                    "SPDX-License-Identifier: CC-BY-4.0"),
    "reserved": ("All rights reserved.", "Copyright the author, all rights reserved."),
}
RESERVED = "All-Rights-Reserved"
#: Licence, its class, and the sentence identifiers that show it, in order. A rule that
#: holds all sentences of another one comes before it.
RULES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("MIT", "permissive", ("mit-named",)),
    ("MIT", "permissive", ("mit-grant", "mit-notice", "as-is")),
    ("Apache-2.0", "permissive", ("apache-named",)),
    ("Apache-2.0", "permissive", ("apache-comply", "apache-copy")),
    ("BSD-3-Clause", "permissive", ("bsd3-named",)),
    ("BSD-3-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", "permissive", ("bsd2-named",)),
    ("BSD-2-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", "permissive", ("isc-named",)),
    ("ISC", "permissive", ("isc-grant",)),
    ("GPL-2.0", "copyleft", ("gpl2-named",)),
    ("GPL-2.0", "copyleft", ("gpl-terms", "version-2")),
    ("GPL-3.0", "copyleft", ("gpl3-named",)),
    ("GPL-3.0", "copyleft", ("gpl-terms", "version-3")),
    ("LGPL-2.1", "copyleft", ("lgpl2-named",)),
    ("LGPL-2.1", "copyleft", ("lgpl-terms", "version-2.1")),
    ("LGPL-3.0", "copyleft", ("lgpl3-named",)),
    ("LGPL-3.0", "copyleft", ("lgpl-terms", "version-3")),
    ("AGPL-3.0", "copyleft", ("agpl3-named",)),
    ("AGPL-3.0", "copyleft", ("agpl-terms", "version-3")),
    ("MPL-2.0", "copyleft", ("mpl2-named",)),
    ("CC0-1.0", "public-domain", ("cc0-named",)),
    ("CC-BY-SA-4.0", "copyleft", ("cc-by-sa-named",)),
    ("CC-BY-NC-4.0", "non-commercial", ("cc-by-nc-named",)),
    ("CC-BY-4.0", "permissive", ("cc-by-named",)),
    (RESERVED, "proprietary", ("reserved",)),
)
#: Names of holders and works, which differ from text to text, are left out.
_HOLDERS = (
    re.compile(r"^(neither the name of) .+ (may be used to endorse .+)"),
    re.compile(r"^(to the extent possible under law) .+ (has waived all copyright and related or neighboring rights to) .+"),
    re.compile(r"^(copyright) .+ (all rights reserved)$"),
)


def normal(sentence: str) -> str:
    out = " ".join(re.findall(r"[^\W_]+", sentence.lower()))
    for holder in _HOLDERS:
        out = holder.sub(r"\1 \2", out)
    return out


#: A sentence ends at a stop followed by white space; a wrapped sentence runs over line ends.
_ENDS = re.compile(r"(?<=[.:;!?])(?<!Identifier:)\s+|\n\s*\n")


def known_sentences(text: str, known: dict[str, str], stems: frozenset[str]) -> list[str]:
    """Identifiers of the known sentences in the order of the text.

    The text is read twice: by lines, for notices that stand alone, and with
    line ends as spaces, for wrapped sentences."""
    found: dict[int, str] = {}
    for pieces, step in ((re.finditer(r"[^\n]+", text), _ENDS), (re.finditer(r"(?s).+", text), _ENDS)):
        for piece in pieces:
            at = piece.start()
            for sentence in step.split(piece.group()):
                # Only a sentence with one of the known first words can be known.
                first = re.search(r"[^\W_]+", sentence)
                if first and first.group().lower() in stems and (name := known.get(normal(sentence))):
                    found[text.find(sentence, at)] = name
                at += len(sentence)
    return [found[k] for k in sorted(found)]


def _without(ids: list[str], rule: tuple[str, ...]) -> list[str] | None:
    """What is left without the last sentences that fulfil a rule, or None if it isn't fulfilled."""
    left, end = list(ids), len(ids)
    for wanted in reversed(rule):
        end = next((k for k in range(end - 1, -1, -1) if left[k] == wanted), -1)
        if end < 0:
            return None
        del left[end]
    return left


def recognised(ids: list[str]) -> list[tuple[str, str]]:
    """Licence and class of every rule whose identifiers occur in order.

    A sentence counts for one licence only. Reserved rights count only where no
    licence is given, since many licence texts begin with them."""
    out = []
    for licence, kind, rule in RULES:
        while (left := _without(ids, rule)) is not None:
            ids = left
            if (licence, kind) not in out:
                out.append((licence, kind))
    return [x for x in out if x[0] != RESERVED] or out


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: the known sentences in order, the licences recognised and their classes.

    All three are arrays, empty for texts without licence sentences and for null
    texts. Repeated rows give one result each; other columns are ignored."""
    key = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "sentences", "licenses", "classes"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {normal(s): name for name, forms in SENTENCES.items() for s in forms}
        stems = frozenset(s.split(" ")[0] for s in known)
        for batch in batches:
            ids = [known_sentences(text or "", known, stems) for text in batch.column(1).to_pylist()]
            found = [recognised(x) for x in ids]
            lists = [ids, [[name for name, _ in f] for f in found], [sorted({kind for _, kind in f}) for f in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.list_(pa.string())) for x in lists)], names)

    texts = docs.select("doc_id", F.col("text"))
    return texts.mapInArrow(scan, f"doc_id {key}, sentences array<string>, licenses array<string>, classes array<string>")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences recognised in every document."""
    return scan_licenses(read_table(spark, root, "documents"))
