"""Licence recognition by sentences.

A text is cut into sentences, each is normalised, and the known wordings in it become identifiers. The sequence of
identifiers is then matched against ordered rules: the first rule that fits at a place wins and takes its
sentences. Unknown sentences between known ones break a sequence only when there are more than
``GAP`` of them.

Null and empty texts have no licence. Rows are answered one by one, repeated ones too; other columns are
ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words before "under" with which a licence name is a statement, not a mention.
GRANTS = "granted licensed relicensed released distributed redistributed available published provided offered covered shared used sourced is are it document".split()
GRANTED = "under (?:" + "|".join(rf"(?<=\b{word} under )(?<!\bwork {word} under )" for word in GRANTS) + ")(?:(?:the|an?|either|both|of|terms|and|conditions) )*"
PUBLISHED = "(?: as published by the free software foundation)?"
LATER = f"(?: of the license)?{PUBLISHED}(?: or| and)?(?: at your option)?(?: any)? (?:later|newer|plus)"


def _gnu(license: str, name: str, versions: dict[str, str]) -> dict[str, str]:
    """Names of a GNU licence: each version alone or with later ones; without a version, all are allowed."""
    found = {}
    for version, digits in versions.items():
        one = rf"(?:{name}(?: license)?{PUBLISHED}(?: either)? ?(?:version |v ?)?{digits}|version {digits} of the {name})"
        found[f"{license}-{version}-only"] = one
        found[f"{license}-{version}-or-later"] = rf"(?:{one}{LATER}|version {digits}{LATER}(?: version)? of the {name})"
    found[f"{license}-{min(versions)}-or-later"] += rf"|{name}(?!.{{0,60}}\b(?:version|v?[123])\b)"
    return found


def _creative_commons() -> dict[str, str]:
    parts = {"NC": " (?:nc|non ?commercial)", "SA": " (?:sa|share ?alike)", "ND": " (?:nd|no ?deriv(?:ative)?s?(?: works)?)"}
    kinds = [(), ("NC",), ("SA",), ("ND",), ("NC", "SA"), ("NC", "ND")]
    return {
        "-".join(["CC-BY", *kind, version]): "(?:creative commons|cc) (?:by|attribution)" + "".join(parts[part] for part in kind)
        + "(?: cc by(?: nc| sa| nd)*)?(?: license)?(?: version| v)? ?" + version.replace(".0", "(?: 0)?").replace(".", " ")
        for kind in kinds for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
    }


#: Licences and the patterns of their names in normalised text.
NAMES = {
    "MIT": "(?:mit|expat)(?! 0)",
    "MIT-0": "mit (?:0|no attribution)",
    "ISC": "isc",
    "0BSD": "(?:0bsd|(?:bsd )?(?:zero|0) clause bsd|bsd (?:zero|0) clause)",
    "BSD-2-Clause": "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|(?:simplified|freebsd) bsd)",
    "BSD-3-Clause": "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)",
    "BSD-4-Clause": "(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)",
    "Apache-2.0": "apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?|apache(?: software)? license(?! (?:version |v ?)?1)",
    **_gnu("GPL", "(?:gnu )?(?:general public license(?: gpl)?|gpl)", {"1.0": "1(?: 0)?", "2.0": "2(?: 0)?", "3.0": "3(?: 0)?"}),
    **_gnu("LGPL", "(?:gnu )?(?:(?:lesser|library) (?:general public license|gpl)(?: lgpl)?|lgpl)", {"2.0": "2(?: 0)?(?! 1)", "2.1": "2 1", "3.0": "3(?: 0)?"}),
    **_gnu("AGPL", "(?:gnu )?(?:affero (?:general public license|gpl)(?: agpl)?|agpl)", {"3.0": "3(?: 0)?"}),
    **_gnu("GFDL", "(?:gnu )?(?:free documentation license(?: gfdl)?|gfdl)", {"1.1": "1 1", "1.2": "1 2", "1.3": "1 3"}),
    "MPL-1.1": "(?:mozilla public license(?: mpl)?|mpl)(?: version| v)? ?1 1",
    "MPL-2.0": "(?:mozilla public license(?: mpl)?|mpl)(?: version| v)? ?2(?: 0)?",
    "EPL-1.0": "(?:eclipse public license(?: epl)?|epl)(?: version| v)? ?1(?: 0)?",
    "EPL-2.0": "(?:eclipse public license(?: epl)?|epl)(?: version| v)? ?2(?: 0)?",
    "BSL-1.0": "(?:boost software license|bsl 1 0)",
    "Zlib": "zlib",
    "OFL-1.1": "sil open font license",
    "Artistic-2.0": "artistic license(?: version| v)? ?2(?: 0)?",
    "Unlicense": "unlicense",
    "CC0-1.0": "(?:creative commons )?(?:cc0|cc zero)(?: 1 0)?",
    **_creative_commons(),
}
#: Identifier and wording of known licence sentences, as patterns over normalised text (lower case, words only).
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted$",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "zlib-origin": "the origin of this software must not be misrepresented you must not claim that you wrote the original software",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "apache-copy": "you may obtain a copy of the license at",
    "bsd-intro": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following acknowledge?ment",
    "bsd-names": "neither the names? of .{1,200}? may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-names-2": "the names? of .{1,200}? may not be used to endorse or promote products derived from this software without specific prior written permission",
    "mpl-1.1-notice": "subject to the mozilla public license version 1 1",
    "mpl-2.0-notice": "subject to the terms of the mozilla public license v 2 0",
    "lgpl-3-text": "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license",
    **{f"{license}-name": f"{GRANTED}(?:{name})" for license, name in NAMES.items()},
}
#: Licence and the sequence of sentences that states it, in the order the rules are tried.
RULES = [
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-4-Clause", ("bsd-intro", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-4-Clause", ("bsd-intro", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names-2")),
    ("BSD-3-Clause", ("bsd-intro", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-intro", "bsd-source", "bsd-binary", "bsd-names-2")),
    ("BSD-2-Clause", ("bsd-intro", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("Apache-2.0-name", "apache-copy")),
    ("MIT", ("mit-grant",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Zlib", ("zlib-origin",)),
    ("Unlicense", ("unlicense-grant",)),
    ("MPL-1.1", ("mpl-1.1-notice",)),
    ("MPL-2.0", ("mpl-2.0-notice",)),
    ("LGPL-3.0-only", ("lgpl-3-text",)),
    *((license, (f"{license}-name",)) for license in NAMES),
]
GAP = 2
#: A sentence ends at its mark before white space, at a line without words and before a numbered item.
SENTENCE_END = re.compile(r"(?<!\bv)[.!?](?=\s|$)|\n(?:[^\w\n]*\n)+|\n[^\w\n]*(?=\d+\.\s)")
WORD = re.compile(r"[a-z0-9]+")
#: A licence field or heading, read as a grant by the name that follows it.
LABEL = re.compile(r"license(?:-identifier)?\s*:|\n[^\w\n]*license[^\w\n]*\n")
#: Joins a further licence to the one before it.
ALSO = re.compile(r"^(?: license)?(?: and| or)+ ")
#: Words shortly before a licence name that make it a denied or a past one.
DENIED = re.compile(r"\b(?:not(?! only)|never|no longer|nor|cannot|(?:is|are|was|were) ?n t|previously|formerly|used to be)(?: (?!(?:and|but|now)\b)\w+){0,3} $")
LIST_NUMBER = re.compile(r"\d+|[a-z]|[ivx]+")


def recogniser(sentences: dict[str, str]) -> tuple[re.Pattern[str], list[str]]:
    """A pattern that finds every known wording in normalised text, and the identifier of each of its groups.

    Wordings with the same first word share a branch, so that most words of a text are passed quickly.
    """
    branches: dict[str, list[tuple[str, str]]] = {}
    for name, wording in sentences.items():
        first, _, rest = wording.partition(" ")
        branches.setdefault(first, []).append((name, rest and " " + rest))
    for same in branches.values():
        same.sort(key=lambda entry: -len(entry[1]))
    options = [first + "(?:" + "|".join(f"({rest})" for _, rest in same) + r")\b" for first, same in branches.items()]
    return re.compile(r"\b(?:" + "|".join(options) + ")"), [name for same in branches.values() for name, _ in same]


def sentence_ids(text: str, known: tuple[re.Pattern[str], list[str]]) -> list[tuple[int, str]]:
    """Identifier of every known wording, with the number of the sentence that holds it.

    Line breaks, comment marks and bullets within a sentence do not matter, nor do other words before or
    after the wording, such as a copyright line. Pieces without words and list numbers are not counted. The name of a
    licence that does not or no longer apply is found as ``not-<identifier>``, which fits no rule.
    """
    pattern, names = known
    found, number = [], 0
    text = LABEL.sub(" licensed under ", "\n" + text.lower().replace("licence", "license").replace("+", " plus "))
    for sentence in SENTENCE_END.split(text):
        wording = " ".join(WORD.findall(sentence))
        if wording and not LIST_NUMBER.fullmatch(wording):
            number += 1
            denied = joined = False
            while match := pattern.search(wording):
                name = names[match.lastindex - 1]
                denied = name.endswith("-name") and (joined and denied or bool(DENIED.search(wording[: match.start()])))
                found.append((number, f"not-{name}" if denied else name))
                wording, joined = ALSO.subn("licensed under ", wording[match.end() :])
    return found


def match_rules(found: list[tuple[int, str]], rules: list[tuple[str, tuple[str, ...]]], gap: int = GAP) -> list[str]:
    """Licences stated by a sequence of numbered identifiers, in order of appearance, each once."""
    licenses, at = [], 0
    while at < len(found):
        for name, wanted in rules:
            part = found[at : at + len(wanted)]
            near = all(b[0] - a[0] <= gap + 1 for a, b in zip(part, part[1:]))
            if tuple(identifier for _, identifier in part) == wanted and near:
                licenses.append(name)
                at += len(wanted)
                break
        else:
            at += 1
    return list(dict.fromkeys(licenses))


def find_licenses(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, tuple[str, ...]]] = RULES) -> DataFrame:
    """``(doc_id, sentence_ids, licenses)`` of every row."""
    known = recogniser(sentences)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sentence_ids(text.as_py(), known) for text in batch.column(1)]
            names = pa.array([[name for _, name in row] for row in found], pa.list_(pa.string()))
            licenses = pa.array([match_rules(row, rules) for row in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), names, licenses], ["doc_id", "sentence_ids", "licenses"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, sentence_ids array<string>, licenses array<string>")
