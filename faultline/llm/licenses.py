"""Find licence and rights notices in texts by ordered signature rules.

A licence shows by its SPDX identifier in a tag, a sentence of its text, a grant
("licensed under the ..."), a web address, or its bare name; each kind has its
own signatures. A rule's expression runs only on texts that hold its keyword.
Where detections overlap, one that lies inside a detection of a higher-ranked
rule is dropped, but for tags, which may list several licences.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from faultline.llm.store import documents

#: Phrases whose every place is counted, with their labels.
PHRASES = {b"cc by": "cc-by", b"general public license": "gpl", b"all rights reserved": "reserved"}

#: label: {keyword: name pattern}, over lower-case words parted by one space. Every
#: text that a pattern matches holds its keyword.
NAMES = {
    "agpl-3.0": {"affero": r"(?:gnu )?affero general public licen[sc]e(?: v(?:ersion)? ?3(?: 0)?)?", "agpl": r"(?:gnu )?agpl ?(?:v?3)?(?: 0)?"},
    "lgpl-2.1": {"general public": r"(?:gnu )?lesser general public licen[sc]e v(?:ersion)? ?2 1", "lgpl": r"(?:gnu )?lgpl ?v?2 1"},
    "lgpl-3.0": {"general public": r"(?:gnu )?lesser general public licen[sc]e v(?:ersion)? ?3(?: 0)?", "lgpl": r"(?:gnu )?lgpl ?v?3(?: 0)?"},
    "lgpl": {"general public": r"(?:gnu )?(?:lesser|library) general public licen[sc]e", "lgpl": r"(?:gnu )?lgpl"},
    "gpl-2.0": {"general public": r"(?:gnu )?general public licen[sc]e v(?:ersion)? ?2(?: 0)?"},
    "gpl-3.0": {"general public": r"(?:gnu )?general public licen[sc]e v(?:ersion)? ?3(?: 0)?"},
    "gpl-short": {"gpl": r"(?:gnu )?gpl(?: ?v?[123](?: 0)?)?(?: or later| only)?"},
    "fdl": {"free documentation": r"(?:gnu )?free documentation licen[sc]e", "gfdl": r"gfdl"},
    "apache-2.0": {"apache": r"apache(?: software)? licen[sc]e(?: v(?:ersion)?)? ?2(?: 0)?|apache 2 0"},
    "apache-1.1": {"apache": r"apache(?: software)? licen[sc]e(?: v(?:ersion)?)? ?1 1"},
    "mit": {"mit ": r"(?:the )?mit(?: x11)? licen[sc]e"},
    "bsd-2-clause": {"bsd": r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?"},
    "bsd-3-clause": {"bsd": r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: licen[sc]e)?"},
    "bsd": {"bsd": r"bsd(?: style)? licen[sc]e"},
    "isc": {"isc licen": r"isc licen[sc]e"},
    "mpl-1.1": {"mozilla": r"mozilla public licen[sc]e(?: v(?:ersion)?)? ?1 1"},
    "mpl-2.0": {"mozilla": r"mozilla public licen[sc]e(?:(?: v(?:ersion)?)? ?2 0)?"},
    "epl": {"eclipse": r"eclipse public licen[sc]e(?:(?: v(?:ersion)?)? ?[12] 0)?"},
    "cddl": {"common development": r"common development and distribution licen[sc]e", "cddl": r"cddl(?: 1 [01])?"},
    "eupl": {"european union": r"european union public licen[sc]e", "eupl": r"eupl(?: v?1 [12])?"},
    "ms-pl": {"microsoft": r"microsoft public licen[sc]e"},
    "artistic": {"artistic": r"(?:perl )?artistic licen[sc]e(?: 2 0)?"},
    "python": {"python": r"python software foundation licen[sc]e", "psf": r"psf licen[sc]e"},
    "boost": {"boost": r"boost software licen[sc]e(?: 1 0)?"},
    "zlib": {"zlib": r"zlib(?: libpng)? licen[sc]e"},
    "openssl": {"openssl": r"openssl licen[sc]e"},
    "unlicense": {"unlicense": r"(?:the )?unlicense"},
    "wtfpl": {"wtfpl": r"wtfpl"},
    "ofl": {"open font": r"(?:sil )?open font licen[sc]e(?: 1 1)?"},
    "odbl": {"open database": r"(?:open data commons )?open database licen[sc]e"},
    "pddl": {"open data": r"open data commons public domain dedication"},
    "cc0": {"cc0": r"cc0(?: 1 0)?(?: universal)?"},
    "cc-by-nc-nd": {"cc by": r"cc by nc nd(?: [1234] [05])?"},
    "cc-by-nc-sa": {"cc by": r"cc by nc sa(?: [1234] [05])?"},
    "cc-by-nc": {"cc by": r"cc by nc(?: [1234] [05])?"},
    "cc-by-nd": {"cc by": r"cc by nd(?: [1234] [05])?"},
    "cc-by-sa": {"cc by": r"cc by sa(?: [1234] [05])?"},
    "cc-by-numbered": {"cc by": r"cc by [1234] [05]"},
    "cc-attribution-share-alike": {"creative commons": r"creative commons attribution share ?alike(?: [1234] [05])?(?: international| unported)?"},
    "cc-attribution-noncommercial": {"creative commons": r"creative commons attribution non ?commercial(?: [1234] [05])?(?: international| unported)?"},
    "cc-attribution": {"creative commons": r"creative commons attribution(?: [1234] [05])?(?: international| unported)?"},
    "creative-commons": {"creative commons": r"creative commons(?: licen[sc]e)?"},
    "public-domain": {"public domain": r"(?:in|to|into) the public domain|public domain (?:dedication|work|mark)"},
    "proprietary": {"proprietary": r"proprietary and confidential|proprietary licen[sc]e"},
    "copyright": {"copyright": r"copyright(?: c)?(?: by)? (?:19|20)\d\d"},
    "no-reproduction": {"reproduc": r"(?:may not be|no part of this \w+ may be) reproduced"},
}
#: label: SPDX identifiers. They stand in tags, grants and the addresses of licence lists.
IDS = {
    "agpl-3.0": "AGPL-3.0", "lgpl-2.1": "LGPL-2.1", "lgpl-3.0": "LGPL-3.0", "lgpl": "LGPL-2.0", "gpl-2.0": "GPL-2.0",
    "gpl-3.0": "GPL-3.0", "gpl-short": "GPL-1.0", "fdl": "GFDL-1.1 GFDL-1.2 GFDL-1.3", "apache-2.0": "Apache-2.0",
    "apache-1.1": "Apache-1.1", "mit": "MIT MIT-0 X11", "bsd-2-clause": "BSD-2-Clause", "bsd-3-clause": "BSD-3-Clause",
    "bsd": "0BSD BSD-4-Clause", "isc": "ISC", "mpl-1.1": "MPL-1.1", "mpl-2.0": "MPL-2.0", "epl": "EPL-1.0 EPL-2.0",
    "cddl": "CDDL-1.0 CDDL-1.1", "eupl": "EUPL-1.1 EUPL-1.2", "ms-pl": "MS-PL", "artistic": "Artistic-1.0 Artistic-2.0",
    "python": "PSF-2.0 Python-2.0", "boost": "BSL-1.0", "zlib": "Zlib", "openssl": "OpenSSL", "unlicense": "Unlicense",
    "wtfpl": "WTFPL", "ofl": "OFL-1.1", "odbl": "ODbL-1.0", "pddl": "PDDL-1.0", "cc0": "CC0-1.0",
    "cc-by-nc-nd": "CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0", "cc-by-nc-sa": "CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0",
    "cc-by-nc": "CC-BY-NC-3.0 CC-BY-NC-4.0", "cc-by-nd": "CC-BY-ND-3.0 CC-BY-ND-4.0", "cc-by-sa": "CC-BY-SA-3.0 CC-BY-SA-4.0",
    "cc-by-numbered": "CC-BY-3.0 CC-BY-4.0",
}
#: (label, keyword, pattern) of the licences' own pages.
ADDRESSES = [
    ("apache-2.0", "apache org", r"apache org licenses license 2 0"), ("apache-1.1", "apache org", r"apache org licenses license 1 1"),
    *((label, "gnu org", rf"gnu org (?:licenses|copyleft)(?: old licenses)? {name}") for label, name in (
        ("agpl-3.0", "agpl(?: 3 0)?"), ("lgpl-2.1", "lgpl 2 1"), ("lgpl-3.0", "lgpl 3 0"), ("lgpl", "lgpl"), ("gpl-2.0", "gpl 2 0"),
        ("gpl-3.0", "gpl 3 0"), ("gpl-short", "gpl"), ("fdl", "fdl(?: 1 [123])?"))),
    *((f"cc-{name}", "creativecommons org", rf"creativecommons org licenses {name.replace('-', ' ')}(?: [1234] [05])?")
      for name in ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa")),
    ("cc-by-numbered", "creativecommons org", r"creativecommons org licenses by [1234] [05]"),
    ("cc0", "creativecommons org", r"creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons org", r"creativecommons org publicdomain mark"),
    ("mpl-2.0", "mozilla org", r"mozilla org (?:en us )?mpl 2 0"), ("mpl-1.1", "mozilla org", r"mozilla org (?:en us )?mpl (?:mpl )?1 1"),
    ("epl", "eclipse org", r"eclipse org (?:legal|org documents) epl (?:v10|v20|[12] 0)"), ("boost", "boost org", r"boost org license 1 0"),
    ("unlicense", "unlicense org", r"unlicense org"), ("wtfpl", "wtfpl net", r"wtfpl net"), ("ofl", "sil org", r"sil org ofl"),
    ("odbl", "opendatacommons org", r"opendatacommons org licenses odbl"), ("pddl", "opendatacommons org", r"opendatacommons org licenses pddl"),
]
#: (label, keyword, pattern) of sentences that stand in a licence or its standard notice.
SENTENCES = [
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("boost", "hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("ofl", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", "hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "source and binary forms", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse or promote", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("apache-2.0", "agreed to in writing", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    *((label, "is free software", r"is free software you can redistribute it and or modify it under the terms of the gnu " + name + " general public license")
      for label, name in (("lgpl", "(?:lesser|library)"), ("agpl-3.0", "affero"))),
    ("gpl-short", "is free software", r"is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl-2.0", "source code form", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("zlib", "held liable", r"in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("epl", "accompanying materials", r"accompanying materials are made available under the terms of the eclipse public license"),
    ("python", "psf", r"psf is making python available to licensee on an as is basis"),
    ("cc0", "neighboring rights", r"waived all copyright and related or neighboring rights"),
]
TAG, SENTENCE, GRANT, ADDRESS, FILE, NAME = 1.0, 0.98, 0.95, 0.9, 0.8, 0.7
_GRANT = r"(?:licen[sc]ed|released|distributed|published|available|redistributed)(?: \w+)? under (?:the )?(?:terms of )?(?:the )?"
_LISTS = {"opensource org": "licenses?", "spdx org": "licenses", "choosealicense com": "licenses"}
PHRASE_CONFIDENCE = 0.6


@dataclass(frozen=True)
class Rule:
    """Rules are tried in order; an earlier one outranks a later one."""

    label: str
    keyword: bytes
    confidence: float
    pattern: re.Pattern[bytes]


def _rules() -> list[Rule]:
    words = {label: [re.sub(r"[-.]", " ", name.lower()) for name in names.split()] for label, names in IDS.items()}
    ids = {label: f"(?:{'|'.join(names)})(?: only| or later)?" for label, names in words.items()}
    others = f"(?:(?:{'|'.join(ids.values())}) (?:or|and) )*"
    names = [(label, keyword, name) for label, by_keyword in NAMES.items() for keyword, name in by_keyword.items()]
    found = [
        *((TAG, label, "spdx licen", f"spdx licen[sc]e identifier {others}{name}") for label, name in ids.items()),
        *((SENTENCE, *rule) for rule in SENTENCES),
        *((GRANT, label, keyword, f"{_GRANT}(?:{name})") for label, keyword, name in names),
        *((GRANT, label, f" {name} ", f"{_GRANT}{name}") for label, names in words.items() for name in names),
        *((ADDRESS, *rule) for rule in ADDRESSES),
        *((ADDRESS, label, site, f"{site} {folder} {name}") for site, folder in _LISTS.items() for label, name in ids.items()),
        *((FILE, label, keyword, f"see (?:the )?(?:{name}) for (?:more )?details") for label, keyword, name in names),
        *((NAME, *rule) for rule in names),
    ]
    return [Rule(label, keyword.encode(), confidence, re.compile(f" (?:{pattern})(?= )".encode())) for confidence, label, keyword, pattern in found]


RULES = _rules()

#: Lower-case letters, digits and bytes beyond ASCII make words; all else parts them.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


#: Bytes of text whose detections are compared with one another.
STRETCH = 512


def places(text: bytes, phrase: bytes) -> list[int]:
    """Where the phrase's words stand in ``text``, whose words are parted and
    surrounded by single spaces."""
    found, at = [], text.find(b" " + phrase + b" ")
    while at >= 0:
        found.append(at)
        at = text.find(b" " + phrase + b" ", at + 1)
    return found


def detect(text: bytes) -> list[tuple[int, int, Rule]]:
    """(start, end, rule) of the detections that no better one contains."""
    kept: list[tuple[int, int, Rule]] = []
    for keyword in {rule.keyword for rule in RULES if rule.keyword in text}:
        kept += [(*match.span(), rule) for rule in _BY_KEYWORD[keyword] for match in rule.pattern.finditer(text)]
    kept.sort(key=lambda hit: (_RANK[hit[2]], hit[0] - hit[1], hit[0]))
    out: list[tuple[int, int, Rule]] = []
    # What contains a detection covers its first byte, so it is filed under that stretch.
    filed: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for start, end, rule in kept:
        if rule.confidence == TAG or not any(a <= start and end <= b for a, b in filed[start // STRETCH]):
            out.append((start, end, rule))
            for stretch in range(start // STRETCH, end // STRETCH + 1):
                filed[stretch].append((start, end))
    return sorted(out, key=lambda hit: hit[:2])


_RANK = {rule: i for i, rule in enumerate(RULES)}
_BY_KEYWORD = {key: [rule for rule in RULES if rule.keyword == key] for key in {rule.keyword for rule in RULES}}


def scan(text: str | None) -> dict:
    """The notices of one text; a null text is an empty one."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    joined = b" " + b" ".join(words) + b" "
    base = {label: places(joined, phrase) for phrase, label in PHRASES.items()}
    starts, found = [at for hits in base.values() for at in hits], detect(joined)
    labels = {label for label, hits in base.items() if hits}
    return {"n_words": len(words), "n_base": len(starts),
            "first_word": joined.count(b" ", 0, min(starts)) if starts else None,
            "last_word": joined.count(b" ", 0, max(starts)) if starts else None,
            "base_labels": ",".join(sorted(labels)), "labels": ",".join(sorted(labels | {rule.label for *_, rule in found})),
            "score": max([PHRASE_CONFIDENCE * bool(labels), *(rule.confidence for *_, rule in found)])}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id and, for every row: n_words, n_base (places of the counted
    phrases), first_word and last_word (the first and last such place, in words),
    base_labels, labels (with those of the rules) and score (the confidence of
    the best detection, 0 without any). No rows give no rows."""
    columns = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def scan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"string": pa.string(), "double": pa.float64(), "long": pa.int64()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])
        for batch in batches:
            found = pa.RecordBatch.from_pylist([scan(text.as_py()) for text in batch["text"]], schema)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found.columns], names=["doc_id", *schema.names])

    return docs.select("doc_id", "text").mapInArrow(scan_all, f"doc_id {dict(docs.dtypes)['doc_id']}, {columns}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence and rights notices of every document."""
    return scan_licenses(documents(spark, data_dir))
