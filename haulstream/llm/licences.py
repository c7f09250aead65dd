"""Licence recognition: known licence sentences, matched in order against licence rules.

A text is cut into sentences. Each normalised sentence that a licence is known to
use has an identifier, and a rule names the identifiers that a licence shows, in
their order. All steps are SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstream.llm import text

# The GNU licences: short name, full name and versions.
GNU = [
    ("gpl", "GNU General Public License", ("1", "2", "3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("lgpl", "GNU Library General Public License", ("2",)),
    ("agpl", "GNU Affero General Public License", ("3",)),
]
_MODIFY = "you can redistribute it and/or modify it under the terms of the"
_PUBLISHED = "as published by the Free Software Foundation"
# Sentences by identifier, as the licences and their usual notices have them.
SENTENCES = {
    "apache-2.0-notice": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\");",
        "This project is licensed under the Apache License 2.0.",
    ],
    "apache-2.0-terms": ["you may not use this file except in compliance with the License."],
    "mit-notice": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "mit-title": ["MIT License", "The MIT License (MIT)"],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "mit-condition": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-endorse": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission."
    ],
    "mpl-2.0-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "mpl-2.0-title": ["Mozilla Public License Version 2.0"],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain."],
    "zlib-grant": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions:"
    ],
    "zlib-notice": ["zlib License", "The zlib License", "Licensed under the zlib License.", "Released under the zlib License."],
    "cc0-1.0-notice": [
        "CC0 1.0 Universal",
        "Creative Commons Zero v1.0 Universal",
        "Licensed under CC0 1.0.",
        "This work is licensed under CC0 1.0.",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide.",
    ],
    "bsl-1.0-notice": ["Distributed under the Boost Software License, Version 1.0.", "Boost Software License - Version 1.0 - August 17th, 2003"],
} | {
    f"epl-{version}-notice": [
        f"Eclipse Public License - v {version}",
        f"Licensed under the Eclipse Public License {version}.",
        *(
            f"This program and the accompanying materials are made available under the terms of the Eclipse Public License {of}{version} which {where}"
            for of in ("", "v", "v. ")
            for where in (
                f"accompanies this distribution, and is available at http://www.eclipse.org/legal/{page}",
                f"accompanies this distribution, and is available at https://www.eclipse.org/legal/{page}",
                f"is available at http://www.eclipse.org/legal/{folder}",
                f"is available at https://www.eclipse.org/legal/{folder}",
            )
        ),
    ]
    for version, page, folder in (("1.0", "epl-v10.html", "epl-v10.html"), ("2.0", "epl-v20.html", "epl-2.0"))
} | {
    f"{key}-{version}-notice": [
        f"This work is licensed under the {name}, version {version}.",
        f"Licensed under the {name}, version {version}.",
        f"This project is licensed under the {name} v{version}{'' if '.' in version else '.0'}.",
        f"{name} v{version}{'' if '.' in version else '.0'}",
        f"{_MODIFY} {name} {_PUBLISHED}, either version {version} of the License, or (at your option) any later version.",
        f"{_MODIFY} {name} {_PUBLISHED}, version {version} of the License.",
        f"{_MODIFY} {name} {_PUBLISHED}, version {version}.",
        f"{_MODIFY} {name} version {version} {_PUBLISHED}.",
    ]
    for key, name, versions in GNU
    for version in versions
} | {
    # The version follows in a sentence of its own.
    f"{name.split()[1].lower()}-terms": [f"{_MODIFY} {name} {_PUBLISHED};"] for _, name, _ in GNU
} | {
    f"{name.split()[1].lower()}-title": [name] for _, name, _ in GNU
} | {
    f"version-{version}": [
        f"either version {version} of the License, or (at your option) any later version.",
        f"version {version} of the License.",
        f"version {version}.",
        *(f"Version {version}, {date}" for date in dates),
    ]
    for version, dates in (
        ("1", ["February 1989"]),
        ("2", ["June 1991"]),
        ("2.1", ["February 1999"]),
        ("3", ["29 June 2007", "19 November 2007"]),
    )
} | {
    f"cc-{kind}-{version}-notice": [
        f"Licensed under CC {kind.upper()} {version}.",
        f"This work is licensed under CC {kind.upper()} {version}.",
    ]
    for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
}
# Sentences that a licence shows, in order. An earlier rule takes precedence over later ones of the same family.
RULES = [
    ("Apache-2.0", "apache", ["apache-2.0-notice"]),
    ("Apache-2.0", "apache", ["apache-2.0-terms"]),
    ("MIT", "mit", ["mit-grant", "mit-condition"]),
    ("MIT", "mit", ["mit-notice"]),
    ("MIT", "mit", ["mit-title"]),
    ("ISC", "isc", ["isc-grant"]),
    ("BSD-3-Clause", "bsd", ["bsd-grant", "bsd-source", "bsd-endorse"]),
    ("BSD-2-Clause", "bsd", ["bsd-grant", "bsd-source"]),
    ("MPL-2.0", "mpl", ["mpl-2.0-notice"]),
    ("MPL-2.0", "mpl", ["mpl-2.0-title"]),
    ("Unlicense", "unlicense", ["unlicense-grant"]),
    ("Zlib", "zlib", ["zlib-grant"]),
    ("Zlib", "zlib", ["zlib-notice"]),
    ("BSL-1.0", "bsl", ["bsl-1.0-notice"]),
    *((f"EPL-{version}", f"epl-{version}", [f"epl-{version}-notice"]) for version in ("1.0", "2.0")),
    # Two spaces: the version is the next known sentence.
    *(
        (f"{key.upper()}-{version}{'' if '.' in version else '.0'}", f"{key}-{version}", [shown])
        for key, name, versions in GNU
        for version in versions
        for shown in (
            f"{key}-{version}-notice",
            f"{name.split()[1].lower()}-terms  version-{version}",
            f"{name.split()[1].lower()}-title  version-{version}",
        )
    ),
    *((key.removesuffix("-notice").upper(), key, [key]) for key in SENTENCES if key.startswith(("cc-", "cc0-"))),
]
# Marks of code comments at the start of a line.
_COMMENT_MARKS = r"(?m)^[ \t]*+(?:/?\*++/?|//++[/!]*+|#++|;++|--++|%++|<!--++|dnl\b|rem\b)"
# Line ends within a sentence: the next line goes on in lower case, or with a bracket, quote or word of a licence's name.
_WRAPS = r"\s*\n\s*(?=[a-z])|[ \t]*\n[ \t]*(?=\((?![cC]\))|\"(?:Software|License|AS IS)\b|(?:General|Public|License|Free Software|Software|Foundation)\b)"


def _plain(sentence: Column) -> Column:
    """Lower case, with one space for each run of other characters than letters and digits."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^a-z0-9]+", " "))


def scan_licences(docs: DataFrame, column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``sentences``, the identifiers found in text order, and ``licences``, the names that follow.

    A sentence ends at a full stop, semicolon or colon before white space, or at
    the end of a line unless the next one goes on with it. Marks of code comments at
    line starts don't count. Null and empty
    texts, and texts without a known sentence, have two empty arrays; repeated
    sentences appear as often in ``sentences`` and once in ``licences``. ``keep``
    names the columns of ``docs`` to return, all by default.
    """
    names = docs.columns
    kept = range(len(names)) if keep is None else [names.index(name) for name in keep]
    frame = text.numbered(docs)
    known = [(phrase, key) for key, phrases in SENTENCES.items() for phrase in phrases]
    table = F.map_from_arrays(
        F.array(*[_plain(F.lit(phrase)) for phrase, _ in known]), F.array(*[F.lit(key) for _, key in known])
    )
    whole = F.regexp_replace(F.coalesce(F.col(f"c{names.index(column)}"), F.lit("")), _COMMENT_MARKS, "")
    whole = F.regexp_replace(whole, _WRAPS, " ")
    pieces = F.filter(F.split(whole, r"(?<=[.;:])\s+|\n"), lambda s: s.rlike(r"(?i)licen[sc]e|permi|redistribut|endorse|copyright|public domain|cc0|creative commons|^\s*version [123]"))
    found = F.filter(F.transform(pieces, lambda s: F.try_element_at(table, _plain(s))), lambda key: key.isNotNull())
    frame = frame.select(*[f"c{k}" for k in kept], found.alias("sentences"))

    line = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    matched, earlier = [], {}
    for name, family, keys in RULES:
        shown = line.rlike(".*".join(f" {key} ".replace(".", r"\.") for key in keys))
        before = earlier.get(family, F.lit(False))
        matched.append(F.when(shown & ~before, F.lit(name)))
        earlier[family] = before | shown
    licences = F.when(F.size("sentences") > 0, F.array_distinct(F.array_compact(F.array(*matched)))).otherwise(
        F.array().cast("array<string>")
    )
    return frame.select("*", licences.alias("licences")).toDF(*[names[k] for k in kept], "sentences", "licences")
