"""Recognising licences by their sentences.

Each sentence of a text is normalised and, where it is one that licences are
known to have, mapped to an identifier; one that grants licences by name is
mapped to one for each name, unless it denies the grant.  Licences are rules over the sequence
of identifiers: a rule holds where its sentences come in its order, with no
other known sentence between them.  Longer rules are tried first, and a
sentence serves one rule only.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.common import read, tables_of
from gleaner.session import ship_package

#: Words that put a work under the licences named right after them.
_GRANT = re.compile(r"\b(?:(?:licensed|released|distributed|available|published|licenses this file to you) under|subject to) ")
#: Words before a grant that deny it.
_DENIED = re.compile(r"\b(?:not(?! only)|never|no longer|isn t|aren t|none|neither)(?: \w+){0,3} $")
#: Words that may come before a licence's name, also between two names, and after one.
_BEFORE = re.compile(r"(?:(?:the|an?|terms|conditions|of|and|or|either|both|any|one|your choice|following|licenses?) )*")
_AFTER = re.compile(r"(?: (?:licenses?|international|unported|only|or later|or (?:at your option )?any later version|at your option))* ?")
#: A version as normalised text has it: 2.0 is "2 0"; GNU licences leave out a last 0.
_VERSION = r"(?:version |v ?)?(\d \d)\b"
_GNU_VERSION = r"(\d(?: [1-9]\b)?)(?: 0\b)?"
_GNU = r"(?:gnu )?(lesser |library |affero |l|a)?(?:general public license|gpl)"

#: Licence names that can follow a grant, as patterns on normalised text; a group is a version or variant.
NAMES = {
    "cc-work": r"(?:cc|creative commons) ((?:by|attribution)(?: (?:nc|nd|sa|non ?commercial|no ?derivatives|no ?derivs|share ?alike))*)\b(?: license)?(?: " + _VERSION + ")?",
    "cc-zero": r"(?:cc0|creative commons zero)\b(?: 1 0)?(?: universal)?",
    "gnu-work": r"(?:version " + _GNU_VERSION + " of the )?" + _GNU + r"\b(?: ?(?:version |v ?)?" + _GNU_VERSION + ")?",
    "gnu-short": r"(?:gnu )?(l|a)?gpl ?v" + _GNU_VERSION,
    "mit-name": r"mit\b",
    "bsd-name": r"(?:new |modified |simplified )?(\d clause )?bsd\b(?: (\d clause))?",
    "mpl-name": r"(?:mozilla public license|mpl)\b(?: " + _VERSION + ")?",
    "apache-name": r"apache (?=software license|license|version|v ?\d|\d)(?:software )?(?:license)?(?: ?" + _VERSION + ")?",
    "epl-name": r"(?:eclipse public license|epl)\b(?: " + _VERSION + ")?",
    "ofl-name": r"(?:(?:sil )?open font license|ofl)\b(?: " + _VERSION + ")?",
    "boost-name": r"boost software license\b(?: " + _VERSION + ")?",
    "artistic-name": r"artistic license\b(?: " + _VERSION + ")?",
    "isc-name": r"isc\b",
    "zlib-name": r"zlib\b(?: libpng)?",
    "unlicense-name": r"unlicense\b",
}

#: Other known sentences, as patterns of the same kind.
#: A sentence ends at a colon or semicolon too, so none of them reaches beyond one.
SENTENCES = {
    "cc-zero": r"^cc0 (?:1 0 )?universal|has waived all copyright and related or neighboring rights",
    "gnu-title": r"^gnu (lesser |library |affero )?general public license version " + _GNU_VERSION,
    "mpl-title": r"^mozilla public license " + _VERSION,
    "apache-title": r"^apache license " + _VERSION,
    "epl-title": r"^eclipse public license " + _VERSION,
    "ofl-title": r"^sil open font license " + _VERSION,
    "boost-title": r"^boost software license " + _VERSION,
    "apache-comply": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at",
    "apache-as-is": r"unless required by applicable law or agreed to in writing software",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "boost-grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose",
    "unlicense-domain": r"this is free and unencumbered software released into the public domain",
    "unlicense-free": r"anyone is free to copy modify publish use compile sell or distribute this software",
    "as-is": r"(?:the|this) software is provided (?:by .{1,120} )?as is",
    "no-liability": r"in no event (?:shall|will) (?:the (?:authors?|copyright (?:holders?|owners?))\b|.{1,120} be (?:held )?liable)",
    "isc-grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": r"name.* may (?:not )?be used to endorse or promote products",
    "gpl-free": r"you can redistribute it and or modify it under the terms (?:and conditions )?of (?:version " + _GNU_VERSION + " of )?the " + _GNU
                + r"\b(?: version " + _GNU_VERSION + r"|.* version " + _GNU_VERSION + " of the license)?",
    "gpl-version": r"^(?:either )?version " + _GNU_VERSION + r" of the license",
    "gpl-hope": r"is distributed in the hope that it will be useful",
    "gpl-copy": r"you should have received a copy of the gnu",
    "reserved": r"\ball rights reserved\b",
}

#: Ordered rules: licence, then the sentences it takes.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "as-is", "no-liability")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "as-is", "no-liability")),
    ("Apache", ("apache-name", "apache-comply", "apache-copy", "apache-as-is")),
    ("MIT", ("mit-grant", "mit-notice", "as-is", "no-liability")),
    ("GPL", ("gpl-free", "gpl-version", "gpl-hope", "gpl-copy")),
    ("GPL", ("gpl-free", "gpl-hope", "gpl-copy")),
    ("ISC", ("isc-grant", "as-is", "no-liability")),
    ("Zlib", ("as-is", "no-liability", "zlib-grant")),
    ("Unlicense", ("unlicense-domain", "unlicense-free")),
    ("Boost", ("boost-title", "boost-grant")),
    ("GPL", ("gpl-free", "gpl-version")),
    ("GPL", ("gpl-free",)),
    ("GPL", ("gnu-work",)),
    ("GPL", ("gnu-short",)),
    ("GPL", ("gnu-title",)),
    ("Apache", ("apache-name",)),
    ("Apache", ("apache-title",)),
    ("MIT", ("mit-name",)),
    ("BSD", ("bsd-name",)),
    ("MPL", ("mpl-name",)),
    ("MPL", ("mpl-title",)),
    ("EPL", ("epl-name",)),
    ("EPL", ("epl-title",)),
    ("OFL", ("ofl-name",)),
    ("OFL", ("ofl-title",)),
    ("Boost", ("boost-name",)),
    ("Boost", ("boost-title",)),
    ("Boost", ("boost-grant",)),
    ("Artistic", ("artistic-name",)),
    ("ISC", ("isc-name",)),
    ("Zlib", ("zlib-name",)),
    ("Zlib", ("zlib-grant",)),
    ("Unlicense", ("unlicense-name",)),
    ("Unlicense", ("unlicense-domain",)),
    ("CC", ("cc-work",)),
    ("CC0", ("cc-zero",)),
    ("All rights reserved", ("reserved",)),
)

#: One spelling for each variant.
_VARIANTS = {"l": "lesser", "a": "affero", "attribution": "by", "noncommercial": "nc", "noderivatives": "nd", "noderivs": "nd",
             "sharealike": "sa"}

_NAMED = {name: re.compile(pattern) for name, pattern in NAMES.items()}
_KNOWN = {name: re.compile(pattern) for name, pattern in SENTENCES.items()}
#: Every known sentence has one of these words.
_SIGNS = ("licen", "permission", "redistribut", "software", "copyright", "distributed", "received a copy", "in no event",
          "endorse", "rights", "released", "available", "published", "cc0")
#: A sentence ends at its mark and white space, or at an empty line; "v. 2.0" is one version.
_SENTENCE = re.compile(r"(?:[^.!?;:\n]|[.!?;:](?!\s|$)|(?<=\b[vV])\.(?=[\s#*/]+\d)|\n(?!\s*\n))+")
#: A tag that names licences by their SPDX identifiers.
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)", re.IGNORECASE)
_OTHER = re.compile(r"[^a-z0-9]+")


def normalised(sentence: str) -> str:
    """Lower-case words and numbers with single blanks; one spelling of "license"."""
    return _OTHER.sub(" ", sentence.lower()).replace("licence", "license").strip()


def spdx_names(expression: str) -> list[str]:
    """The licences of an SPDX expression, named as the rules name them; exceptions are left out."""
    names = []
    for part in re.sub(r"\s+WITH\s+\S+", "", expression.replace("(", " ").replace(")", " "), flags=re.IGNORECASE).split():
        if part.upper() in ("AND", "OR"):
            continue
        if gnu := re.match(r"([AL]?)GPL-(\d(?:\.[1-9])?)", part, re.IGNORECASE):
            part = " ".join(filter(None, ("GPL", _VARIANTS.get(gnu[1].lower()), gnu[2])))
        elif cc := re.match(r"CC-(BY[A-Z-]*)-(\d\.\d)", part, re.IGNORECASE):
            part = f"CC {cc[1].lower().replace('-', ' ')} {cc[2]}"
        elif part.upper().startswith("CC0"):
            part = "CC0"
        else:
            part = re.sub(r"^(Apache|MPL)-", r"\1 ", part)
        names.append(part)
    return names


def _variant(groups: tuple) -> str:
    """A sentence's variant, kind before version."""
    text = re.sub(r"\b(non|no|share) (?=commercial|deriv|alike)", r"\1", " ".join(g.strip() for g in groups if g))
    parts = [_VARIANTS.get(w, w) for w in re.sub(r"(\d) (\d)", r"\1.\2", text).split()]
    versions = [w for w in parts if re.fullmatch(r"\d(\.\d)?", w)]
    return " ".join(parts if "clause" in parts else [w for w in parts if w not in versions] + versions)


def named_licenses(plain: str) -> list[tuple[str, str]]:
    """(identifier, variant) of each licence that a normalised sentence grants by name.

    A grant can name several ("either of ... or ..."); one that is denied names none.
    """
    found = []
    for grant in _GRANT.finditer(plain):
        before, at = plain[:grant.start()], grant.end()
        if _DENIED.search(before):
            continue
        while True:
            at = _BEFORE.match(plain, at).end()
            name, hit = next(((n, m) for n, pattern in _NAMED.items() if (m := pattern.match(plain, at))), (None, None))
            # GNU licences speak of combining with "a work licensed under" another of them.
            if not hit or name.startswith("gnu") and before.endswith("a work "):
                break
            found.append((name, _variant(hit.groups())))
            at = _AFTER.match(plain, hit.end()).end()
    return found


def known_sentences(text: str) -> list[tuple[str, str, int, int]]:
    """(identifier, variant, start, end) of the text's licence sentences, in order, then of its SPDX tags.

    A sentence that grants several licences comes once for each.
    """
    low = text.lower()
    if not any(sign in low for sign in _SIGNS):
        return []
    found = []
    for m in _SENTENCE.finditer(text):
        sentence = m[0].lower()
        if any(sign in sentence for sign in _SIGNS):
            plain = normalised(sentence)
            stated = named_licenses(plain) or [(name, _variant(hit.groups())) for name, pattern in _KNOWN.items()
                                               if (hit := pattern.search(plain))][:1]
            found += [(*known, m.start() + len(m[0]) - len(m[0].lstrip()), m.end()) for known in stated]
    return found + [("spdx", m[1], m.start(), m.end()) for m in _TAG.finditer(text)]


def licenses(text: str) -> list[tuple[str, int, int]]:
    """(licence, start, end) of each licence a text states, in code points."""
    return licenses_of(known_sentences(text))


def licenses_of(known: list[tuple[str, str, int, int]]) -> list[tuple[str, int, int]]:
    """The licences that known sentences and tags state.

    A notice that reserves all rights is listed too, also beside a licence.
    """
    sentences = [s for s in known if s[0] != "spdx"]
    names = [s[0] for s in sentences]
    found = [(name, *tag[2:]) for tag in known if tag[0] == "spdx" for name in spdx_names(tag[1])]
    free = [True] * len(names)
    for licence, rule in RULES:
        for i in range(len(names) - len(rule) + 1):
            if tuple(names[i:i + len(rule)]) == rule and all(free[i:i + len(rule)]):
                free[i:i + len(rule)] = [False] * len(rule)
                variants = [s[1] for s in sentences[i:i + len(rule)]]
                found.append((" ".join(filter(None, (licence, *variants))), sentences[i][2], sentences[i + len(rule) - 1][3]))
    return sorted(found, key=lambda f: f[1:])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with the licences it states.

    Columns: doc_id, licenses (distinct names, sorted), n_sentences (known
    licence sentences and tags, also those no rule takes), spans (``name:start:end`` joined by commas).  Null and
    empty texts state none.
    """
    ship_package(docs.sparkSession)

    def scan(batches):
        for batch in tables_of(batches):
            known = [known_sentences(t or "") for t in batch.column("text").to_pylist()]
            found = [licenses_of(k) for k in known]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([sorted({f[0] for f in fs}) for fs in found], pa.list_(pa.string())),
                 pa.array([len(k) for k in known], pa.int64()),
                 pa.array([",".join(f"{n}:{a}:{b}" for n, a, b in fs) for fs in found], pa.string())],
                ["doc_id", "licenses", "n_sentences", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, licenses array<string>, n_sentences long, spans string")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licenses(read(spark, root, "documents"))
