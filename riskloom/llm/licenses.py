"""License scan: ordered signature rules over the words of whole texts.

A text is brought to plain words first. One test for all rules together lets most documents pass by. For
the rest, each rule whose keyword occurs is matched, and of overlapping detections those inside a
longer one, or beside one of a better rule, are suppressed. All of it is one projection of built-in
functions; documents aren't shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.matches import matches

#: Phrases that always count, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_V = r"(?: version| v)?"
#: Label, keyword that must occur, and the license's name in plain words; more exact names come first.
NAMES = [
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public license{_V} 3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("agpl-3.0", "agpl", r"agpl ?v?3(?: 0)?"),
    ("lgpl-3.0", "lesser", rf"(?:gnu )?lesser general public license{_V} 3(?: 0)?"),
    ("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public license{_V} 2 1"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl", "lgpl", r"lgpl(?: ?v?[23](?: [01])?)?"),
    ("gpl-3.0", "general public", rf"(?:gnu )?general public license{_V} 3(?: 0)?"),
    ("gpl-2.0", "general public", rf"(?:gnu )?general public license{_V} 2(?: 0)?"),
    ("gpl-1.0", "general public", rf"(?:gnu )?general public license{_V} 1(?: 0)?"),
    ("gpl", "general public", r"(?:gnu )?general public license"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation license"),
    ("apache-2.0", "apache", rf"apache(?: software)?(?: license)?{_V} 2(?: 0)?"),
    ("apache-1.1", "apache", rf"apache(?: software)?(?: license)?{_V} 1 1"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("mit-0", "mit", r"mit no attribution(?: license)?"),
    ("mit", "mit", r"mit(?: license)?"),
    ("mit", "expat", r"expat(?: license)?"),
    ("mit", "x11", r"x11(?: license)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?"),
    ("bsd", "bsd", r"bsd(?: style)? license"),
    ("mpl-2.0", "mozilla", rf"mozilla public license{_V} 2(?: 0)?"),
    ("mpl-1.1", "mozilla", rf"mozilla public license{_V} 1 1"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl-2.0", "eclipse", rf"eclipse public license{_V} 2(?: 0)?"),
    ("epl-1.0", "eclipse", rf"eclipse public license{_V} 1(?: 0)?"),
    ("eupl", "european union", rf"european union public licen[cs]e(?:{_V} 1 [12])?"),
    ("cddl", "common development", r"common development and distribution license"),
    ("artistic-2.0", "artistic", rf"artistic license{_V} 2(?: 0)?"),
    ("isc", "isc", r"isc license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("bsl-1.0", "boost", r"boost software license"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("odbl", "open database", r"open database license"),
    ("ofl", "open font", r"(?:sil )?open font license"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?"),
    ("cc", "creative commons", r"creative commons(?: attribution)?(?: non ?commercial)?(?: share ?alike| no ?deriv\w*)?(?: license)?"),
    ("public-domain", "public domain", r"(?:released into|dedicated to|in) the public domain"),
    ("reserved", "reserved", r"(?:all|some|no other) rights (?:are )?reserved"),
]

#: Ways to name a license, best first, with how sure each makes it.
FORMS = [
    (r"spdx license identifier {}", 1.0),
    (r"(?:licensed|released|distributed|published|available|provided|redistributed) (?:to you )?under (?:the )?(?:terms of )?(?:the )?{}", 0.95),
    (r"(?:subject to|governed by|covered by|terms of|conditions of) (?:the )?{}", 0.9),
    (r"(?:license|licence|copying|copyright)(?: is| file)? (?:the )?{}", 0.8),
    (r"{} (?:as published by|applies|applied|see|for (?:more )?details)", 0.7),
]
#: A bare name counts if it says that it is a license, or can't mean anything else.
BARE = (r"{}", 0.6)
#: Names with another meaning as well, in the form that says that they are licenses.
CLEAR = [
    ("apache-2.0", "apache", rf"apache(?: software)?(?: license{_V} 2(?: 0)?|{_V} 2(?: 0)? license)"),
    ("mit", "mit", r"mit license"),
    ("mit", "expat", r"expat license"),
    ("mit", "x11", r"x11 license"),
    ("cc", "creative commons", r"creative commons(?: attribution)?(?: non ?commercial)?(?: share ?alike| no ?deriv\w*)?(?: [1-4] [05])?(?: international| unported| generic)?(?: public)? license"),
]
_AMBIGUOUS = {label for label, _, _ in CLEAR}

_BSD = r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
_BSD_BOTH = rf"{_BSD}(?: [^ ]+){{20,80}}? materials provided with the distribution"
_MIT = r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the [^ ]?software[^ ]? to deal in the software without restriction"
#: What the licenses themselves say, with how sure it makes one. Of the BSD family, the conditions after the first two tell.
BODIES = [
    ("mit-0", "free of charge", rf"{_MIT}(?: [^ ]+){{20,40}}? furnished to do so the software is provided"),
    ("mit", "free of charge", _MIT),
    ("bsd-2-clause", "redistribution and use", rf"{_BSD_BOTH} this software is provided"),
    ("bsd-3-clause", "redistribution and use", rf"{_BSD_BOTH}(?: [^ ]{{1,3}})? (?:neither the names? of|the names? of)"),
    ("bsd-4-clause", "redistribution and use", rf"{_BSD_BOTH}(?: [^ ]{{1,3}})? all advertising materials"),
    ("apache-1.1", "redistribution and use", rf"{_BSD_BOTH}(?: [^ ]{{1,3}})? the end user documentation(?: [^ ]+){{5,20}}? developed by the apache software foundation"),
    ("bsd", "redistribution and use", _BSD),
    ("isc", "permission to use", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("apache-2.0", "shall mean the terms", r"license[^ ]? shall mean the terms and conditions for use reproduction and distribution as defined by sections 1 through 9 of this document"),
]
BODY_SURE = 0.95


def rules() -> list[tuple[int, str, str, str, float]]:
    """Priority (smaller is better), label, keyword, pattern and sureness of every rule."""
    named = [(label, keyword, form.format(f"(?:{name})"), sure) for form, sure in FORMS for label, keyword, name in NAMES]
    bodies = [(*body, BODY_SURE) for body in BODIES]
    bare = [(label, keyword, BARE[0].format(f"(?:{name})"), BARE[1]) for label, keyword, name in _bare_names()]
    return [(i, label, keyword, rf"(?i)(?<= ){pattern}(?= )", sure) for i, (label, keyword, pattern, sure) in enumerate([*bodies, *named, *bare])]


def _bare_names() -> list[tuple[str, str, str]]:
    return [*CLEAR, *[n for n in NAMES if n[0] not in _AMBIGUOUS]]


def any_rule() -> str:
    """A pattern that occurs in exactly the texts in which a rule or a fixed phrase does."""
    alone = [pattern for _, _, pattern in [*_bare_names(), *BODIES]]
    # Every form holds a name, so only names that don't count alone need their forms.
    other = "|".join(name for label, _, name in NAMES if label in _AMBIGUOUS)
    return rf"(?i)(?<= )(?:{'|'.join([*PHRASES, *alone, *[form.format(f'(?:{other})') for form, _ in FORMS]])})(?= )"


def plain_words(text: Column) -> Column:
    """The words of a text (letters, digits and non-ASCII characters) with a space around each."""
    spaced = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "))
    return F.concat(F.lit(" "), spaced, F.when(spaced == "", "").otherwise(" "))


def spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``phrases`` and ``detections`` of their whole ``text``.

    ``phrases`` has every place of ``PHRASES`` (label, first word from 0); ``detections`` what the
    rules find and don't suppress (label, sure, and characters start and end in the plain words).
    A null or empty text has no words, and both are empty. Columns with these names are replaced.
    """
    places = "array<struct<label:string,word:long>>"
    hits = "array<struct<start:int,end:int,priority:int,label:string,sure:double>>"
    table = F.array(*[F.struct(F.lit(p).alias("priority"), F.lit(label).alias("label"), F.lit(k).alias("keyword"), F.lit(r).alias("pattern"), F.lit(s).alias("sure")) for p, label, k, r, s in rules()])
    words = F.col("_words")
    worth = F.rlike(words, F.lit(any_rule()))

    def word(m: Column) -> Column:
        return spaces(F.substring(words, F.lit(1), m["start"])) - 1

    label = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    phrase = F.transform(matches(words, rf"(?i)(?<= )(?:{'|'.join(PHRASES)})(?= )"), lambda m: F.struct(label[F.lower(m["value"])].alias("label"), word(m).alias("word")))

    lowered = F.col("_lowered")

    def detect(rule: Column) -> Column:
        found = F.transform(matches(words, rule["pattern"]), lambda m: F.struct(m["start"], m["end"], rule["priority"], rule["label"], rule["sure"]))
        return F.when(F.contains(lowered, rule["keyword"]), found.cast(hits)).otherwise(F.array().cast(hits))

    found = F.col("_found")

    def suppresses(e: Column, d: Column) -> Column:
        around = (e["start"] <= d["start"]) & (e["end"] >= d["end"])
        return around & ((e["end"] - e["start"] > d["end"] - d["start"]) | (e["priority"] < d["priority"]))

    kept = F.filter(found, lambda d: ~F.exists(found, lambda e: suppresses(e, d)))
    return (
        docs.withColumn("_words", plain_words(F.col("text")))
        .withColumns({"n_words": F.greatest(spaces(words) - 1, F.lit(0)), "_worth": worth})
        .withColumn("_lowered", F.when(F.col("_worth"), F.lower(words)))
        .withColumns({
            "phrases": F.when(F.col("_worth"), phrase.cast(places)).otherwise(F.array().cast(places)),
            "_found": F.when(F.col("_worth"), F.flatten(F.transform(table, detect))).otherwise(F.array().cast(hits)),
        })
        .withColumn("detections", kept)
        .drop("_words", "_worth", "_lowered", "_found")
    )


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: its words, the fixed phrases' places and labels, all labels, and a score.

    The score is how sure the best detection is; a fixed phrase alone makes 0.5, nothing 0.
    """
    found = scan_licenses(docs.select("doc_id", "text"))
    at, base = F.transform("phrases", lambda p: p["word"]), F.transform("phrases", lambda p: p["label"])
    labels = F.concat(base, F.transform("detections", lambda d: d["label"]))

    def join(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    best = F.array_max(F.transform("detections", lambda d: d["sure"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        join(base).alias("base_labels"),
        join(labels).alias("labels"),
        F.coalesce(best, F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)).alias("score"),
    )
