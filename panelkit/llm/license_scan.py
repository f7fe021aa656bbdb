"""Which licences a text states, by the licence sentences in it and their order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.tables import table_path

#: A text with none of these says nothing about a licence.
CUES = ["licen", "copyright", "permission", "redistribut", "warrant", "public domain", "rights reserved"]

#: Licences by name, and how a normalised sentence that states a licence writes it.
NAMES = {
    "MIT": "mit( licen[sc]e)?",
    "Apache-2.0": "apache (software )?(licen[sc]e )?(version |v )?2( 0)?",
    "MPL-2.0": "(mozilla public licen[sc]e|mpl) (version |v )?2 0",
    "BSD-3-Clause": "bsd 3 clause|(3 clause|three clause|new|modified|revised) bsd",
    "BSD-2-Clause": "bsd 2 clause|(2 clause|two clause|simplified) bsd",
    "ISC": "isc( licen[sc]e)?",
    "AGPL-3.0": "agpl ?(version |v ?)?3( 0)?",
    "LGPL": "lgpl( ?(version |v ?)?[23]( [01])?)?",
    "GPL-3.0": "gpl ?(version |v ?)?3( 0)?",
    "GPL-2.0": "gpl ?(version |v ?)?2( 0)?",
    "EPL-2.0": "(eclipse public licen[sc]e|epl) (version |v )?2 0",
    "BSL-1.0": "boost software licen[sc]e|bsl 1 0",
    "Artistic-2.0": "artistic (licen[sc]e )?2 0",
    "Zlib": "zlib( licen[sc]e)?",
    "Unlicense": "unlicen[sc]e",
    "WTFPL": "wtfpl",
    "CC0-1.0": "cc0( 1 0)?|creative commons zero",
    "CC-BY-NC-SA-4.0": "cc by nc sa 4 0",
    "CC-BY-NC-4.0": "cc by nc 4 0|creative commons attribution noncommercial 4 0",
    "CC-BY-SA-4.0": "cc by sa 4 0|creative commons attribution sharealike 4 0",
    "CC-BY-4.0": "cc by 4 0|creative commons attribution 4 0",
}
#: Sentences that put a text under the licences they name, and those that deny it.
STATES = "spdx license identifier|(licen[sc]ed|released|distributed|available|published|provided|covered) .*\\b(under|by)\\b|subject to the terms|^(the )?(mit|isc|zlib|apache|artistic|boost software|mozilla public|eclipse public|([a-z0-9]+ ){0,2}bsd) licen[sc]e\\b"
DENIES = "\\b(not|never|no longer) (being |be )?(licen[sc]ed|released|distributed|available|published|provided|covered)\\b"

#: Sentence identifiers, and what a normalised sentence of each contains: lower
#: case, with one space for every run of other characters than letters and
#: digits.  The first that fits counts.
SENTENCES = {
    "apache-compliance": "you may not use this (file|work|software) except in compliance with the licen[sc]e",
    "apache-copy": "you may obtain a copy of the licen[sc]e at",
    "apache-as-is": "distributed under the licen[sc]e is distributed on an as is basis",
    "agpl-3-named": "under (the )?(terms of )?(the )?gnu affero general public licen[sc]e.* version 3",
    "lgpl-named": "under (the )?(terms of )?(the )?gnu lesser general public licen[sc]e",
    "gpl-3-named": "under (the )?(terms of )?(the )?gnu general public licen[sc]e.* version 3",
    "gpl-2-named": "under (the )?(terms of )?(the )?gnu general public licen[sc]e.* version 2",
    "agpl-named": "under (the )?(terms of )?(the )?gnu affero general public licen[sc]e",
    "gpl-named": "under (the )?(terms of )?(the )?gnu general public licen[sc]e",
    "version-3": "^(either )?version 3 of the licen[sc]e",
    "version-2": "^(either )?version 2 of the licen[sc]e",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose",
    "bsd-grant": "redistribution and use in source and binary forms",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-names": "neither the name of .* may be used to endorse",
    "as-is": "(software is )?provided (by .*)?as is",
    "public-domain": "(released|dedicated|placed) (in|into|to) the public domain",
    "all-rights": "all rights reserved",
}

#: Licences and the runs of sentence identifiers that state them; ``?`` marks
#: one that may be absent.  Earlier rules take their sentences from later ones.
RULES = [
    ("MIT", ["mit-grant", "mit-notice?", "as-is?"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "as-is?"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "as-is?"]),
    ("Apache-2.0", ["Apache-2.0-named", "apache-compliance?", "apache-copy?", "apache-as-is?"]),
    ("ISC", ["isc-grant", "as-is?"]),
    ("AGPL-3.0", ["agpl-3-named"]),
    ("AGPL-3.0", ["agpl-named", "version-3"]),
    ("LGPL", ["lgpl-named"]),
    ("GPL-3.0", ["gpl-3-named"]),
    ("GPL-3.0", ["gpl-named", "version-3"]),
    ("GPL-2.0", ["gpl-2-named"]),
    ("GPL-2.0", ["gpl-named", "version-2"]),
    ("public domain", ["public-domain"]),
    ("all rights reserved", ["all-rights"]),
    *((licence, [f"{licence}-named"]) for licence in NAMES),
]

_UNKNOWN = "?"


def _has_cue(lower_case: Column) -> Column:
    return reduce(Column.__or__, (lower_case.contains(cue) for cue in CUES))


def _sentence_ids(sentence: Column) -> Column:
    """What a normalised sentence is: one identifier for each licence it names, and that of its wording."""
    wording = F.lit(None).cast("string")
    for name, pattern in reversed(SENTENCES.items()):
        wording = F.when(sentence.rlike(pattern), F.lit(name)).otherwise(wording)
    names = F.array(*(F.when(sentence.rlike(rf"\b({pattern})\b"), F.lit(f"{licence}-named")) for licence, pattern in NAMES.items()))
    stated = F.when(sentence.rlike(STATES), names).otherwise(F.array().cast("array<string>"))
    found = F.array_compact(F.concat(stated, F.array(wording)))
    unknown = F.array(F.lit(_UNKNOWN))
    return F.when(~_has_cue(sentence) & ~sentence.contains("as is"), F.array().cast("array<string>")) \
        .when(sentence.rlike(DENIES), unknown).when(F.size(found) > 0, found).otherwise(unknown)


def licence_sentences(text: Column) -> Column:
    """Identifiers of the licence sentences of a text, in order; ``?`` for one that is not known.

    Sentences may run over several lines, with comment marks before each.  An
    SPDX line is a sentence of its own.
    """
    ended = F.regexp_replace(text, r"(SPDX-License-Identifier:[^\n]*)", "$1. ")
    joined = F.regexp_replace(ended, r"\s*\n[\s/*#;%-]*", " ")
    parts = F.split(F.regexp_replace(joined, r"(?<!Identifier| v)([.!?:;])\s+", "$1\n"), "\n")
    plain = F.transform(parts, lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))
    ids = F.flatten(F.transform(plain, _sentence_ids))
    return F.when(_has_cue(F.lower(text)), ids).otherwise(F.array().cast("array<string>"))


def scan(docs: DataFrame, text: str = "text", sentences: str = "licence_sentences", licences: str = "licences") -> DataFrame:
    """``docs`` with two more columns: its licence sentences and the different licences they state, sorted.

    A text without licence sentences, an empty or a null one gets empty lists.
    Columns of these names are replaced.
    """
    found = F.coalesce(licence_sentences(F.col(text)), F.array().cast("array<string>"))
    docs = docs.withColumn(sentences, found)
    rest = F.concat(F.lit(" "), F.array_join(sentences, "  "), F.lit(" "))
    stated = []
    for licence, run in RULES:
        pattern = "".join(f"( {name[:-1].replace('.', '[.]')} )?" if name[-1] == "?" else f" {name.replace('.', '[.]')} " for name in run)
        stated.append(F.when(rest.rlike(pattern), F.lit(licence)))
        rest = F.regexp_replace(rest, pattern, " | ")
    some = F.exists(sentences, lambda s: s != _UNKNOWN)
    none = F.array().cast("array<string>")
    return docs.withColumn(licences, F.when(some, F.array_sort(F.array_distinct(F.array_compact(F.array(*stated))))).otherwise(none))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document states, and the sentences that state them."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return scan(docs).select("doc_id", "licences", "licence_sentences")
