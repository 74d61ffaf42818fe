"""Licence notices in documents, found by likeness to known notices.

A text is normalised to lower-case words.  Its lines, paragraphs and sentences,
and every run of words as long as a notice template, are compared with that
template by the Dice coefficient of their sets of word pairs.  A match needs a
fixed share of the template's pairs, so texts that hold fewer of them anywhere
are dismissed at once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import let

# Standard notices by SPDX identifier, as projects and web pages print them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
            " and associated documentation files (the \"Software\"), to deal in the Software without"
            " restriction, including without limitation the rights to use, copy, modify, merge, publish,"
            " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
            " Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this"
                   " file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of"
                " the GNU General Public License as published by the Free Software Foundation, either"
                " version 3 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are"
                     " permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("MPL-1.0", "The contents of this file are subject to the Mozilla Public License Version 1.0 (the \"License\");"
                " you may not use this file except in compliance with the License."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");"
                " you may not use this file except in compliance with the License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
            " is hereby granted, provided that the above copyright notice and this permission notice appear in"
            " all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
             " is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\""),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the"
             " authors be held liable for any damages arising from the use of this software."),
]

# BSD licences begin alike; what follows their second condition tells them apart.
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,"
        " this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the"
        " above copyright notice, this list of conditions and the following disclaimer in the documentation and/or"
        " other materials provided with the distribution. ")
NOTICES += [
    ("BSD-2-Clause", _BSD + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("BSD-3-Clause", _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to"
                     " endorse or promote products derived from this software without specific prior written"
                     " permission."),
    ("BSD-4-Clause", _BSD + "3. All advertising materials mentioning features or use of this software must display the"
                     " following acknowledgement: This product includes software developed by the organization."),
]

# Names by which short notices refer to a licence.
_NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "Zlib": ["zlib License"], "Unlicense": ["Unlicense"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache License 1.1", "Apache 1.1 License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    **{f"MPL-{v}": [f"Mozilla Public License, version {v}", f"Mozilla Public License {v}", f"Mozilla Public License, v. {v}"]
       for v in ("1.0", "1.1", "2.0")},
    **{f"EPL-{v}": [f"Eclipse Public License, version {v}", f"Eclipse Public License {v}", f"Eclipse Public License v{v}"]
       for v in ("1.0", "2.0")},
    # Without a version, any version ever published may be chosen.
    "GPL-1.0-or-later": ["GNU General Public License"], "LGPL-2.0-or-later": ["GNU Lesser General Public License"],
}
_GNU = [("GPL", "General", "1.0"), ("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Library General", "2.0"),
        ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")]
for _short, _long, _version in _GNU:
    _v = _version.removesuffix(".0")
    _NAMES[f"{_short}-{_version}"] = [f"GNU {_long} Public License, version {_v}", f"GNU {_long} Public License v{_v}",
                                      f"{_short}v{_v}", f"GNU {_short}v{_v}"]
    NOTICES += [(f"{_short}-{_version}",
                 f"This {_what} is free software: you can redistribute it and/or modify it under the terms of the GNU"
                 f" {_long} Public License as published by the Free Software Foundation, either version {_v} of the"
                 " License, or (at your option) any later version.") for _what in ("program", "library")]
NOTICES += [(_license, f"{_verb} under the {_name}.") for _license, _names in _NAMES.items() for _name in _names
            for _verb in ("Released", "Licensed", "Distributed")]

_TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
          "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
          "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _version, _scope in {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported",
                         "4.0": "International"}.items():
    for _code, _term in _TERMS.items():
        _term = _term if _version == "4.0" else _term.replace("NoDerivatives", "NoDerivs")
        NOTICES += [(f"CC-{_code}-{_version}", f"Licensed under CC {_code} {_version}."),
                    (f"CC-{_code}-{_version}",
                     f"This work is licensed under a Creative Commons {_term} {_version} {_scope} License."),
                    (f"CC-{_code}-{_version}", f"Creative Commons {_term} {_version} {_scope} Public License")]
NOTICES += [(f"EPL-{_version}", f"Eclipse Public License - v {_version}") for _version in ("1.0", "2.0")]
NOTICES += [(_license, f"SPDX-License-Identifier: {_license}") for _license in dict.fromkeys(name for name, _ in NOTICES)]


def _template(license: str, text: str) -> tuple[list[str], list[str], int]:
    """The distinct word pairs of a notice, those that name its version, and how many there are with repeats."""
    words = re.findall(r"[^\W_]+", text.lower())
    pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
    version = re.search(r"-(\d+)\.(\d+)$", license)
    named = version and re.compile(rf".* [a-z]*{version[1]}|{version[1]} {version[2]}")
    return pairs, [p for p in pairs if named and named.fullmatch(p)], len(words) - 1


def _pairs(text: Column) -> Column:
    """All pairs of neighbouring words of a lower-case text, in order."""
    words = F.split(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), " ")
    return let(words, lambda w: F.zip_with(
        F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))


def _blocks(text: Column) -> Column:
    """Lines, paragraphs and sentences."""
    return F.concat(F.split(text, "\n"), F.split(text, r"\n\s*\n"), F.split(text, r"(?<=[.!?:;])\s+"))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                  min_dice: float = 0.8) -> DataFrame:
    """Add the licence notices found in each document's whole text.

    ``licenses`` lists the identifiers of all notices that a part of the text
    matches (sorted, comma-joined, empty when none), ``n_licenses`` counts them, and
    ``best_license`` / ``best_dice`` name the closest match (ties: the first
    identifier).  A notice of one version only matches words that name this
    version.  Where the same words resemble notices of several licences, the
    one that shares most of them counts.  NULL and empty texts have no notices.
    Every row is kept; same-named columns are replaced.
    """
    known = [(name, *_template(name, text)) for name, text in dict.fromkeys(notices)]
    known = [template for template in known if template[1]]
    ratio = min_dice / (2 - min_dice)  # of a template's pairs that any match shares
    least = min((len(pairs) for _, pairs, _, _ in known), default=1) * ratio
    vocabulary = sorted({pair for _, pairs, _, _ in known for pair in pairs})
    templates = F.array(*[
        F.struct(F.lit(name).alias("license"), F.split(F.lit(",".join(pairs)), ",").alias("pairs"),
                 F.filter(F.split(F.lit(",".join(version)), ","), lambda p: p != "").alias("version"),
                 F.lit(length).alias("length"))
        for name, pairs, version, length in known])

    def near(pairs):
        """Templates of which the whole text holds enough pairs."""
        enough = lambda held: F.when(F.size(held) >= least, F.filter(
            templates, lambda t: F.size(F.array_intersect(t["pairs"], held)) >= ratio * F.size(t["pairs"])))
        return let(F.array_distinct(F.filter(pairs, lambda p: p.isin(vocabulary))), enough)

    def closest(t, pairs, blocks):
        """The part of the text most like the template."""
        # A run that begins with another pair is no closer than the one from its first shared pair on.
        starts = F.filter(F.transform(pairs, lambda p, i: F.when(F.array_contains(t["pairs"], p), i + 1)),
                          lambda i: i.isNotNull())
        parts = F.concat(F.transform(starts, lambda i: F.slice(pairs, i, t["length"])), blocks)
        return F.array_min(F.transform(parts, lambda part: let(F.array_intersect(t["pairs"], part), lambda shared: F.struct(
            F.when(F.size(F.array_except(t["version"], shared)) == 0,
                   -2.0 * F.size(shared) / (F.size(F.array_distinct(part)) + F.size(t["pairs"]))).otherwise(0.0).alias("dice"),
            t["license"].alias("license"), shared.alias("shared")))))

    def outdone(m, o):
        """Whether another licence's match covers all that ``m`` shares, and is closer."""
        return ((o["license"] != m["license"]) & (F.size(F.array_except(m["shared"], o["shared"])) == 0)
                & ((F.size(o["shared"]) > F.size(m["shared"])) | (o["dice"] < m["dice"])
                   | ((o["dice"] == m["dice"]) & (o["license"] < m["license"]))))

    def matches(pairs, text):
        found = lambda ts: F.when(F.size(ts) > 0, let(
            F.transform(_blocks(text), _pairs),
            lambda blocks: let(F.filter(F.transform(ts, lambda t: closest(t, pairs, blocks)),
                                        lambda m: m["dice"] <= -min_dice),
                               lambda ms: F.filter(ms, lambda m: ~F.exists(ms, lambda o: outdone(m, o))))))
        return let(near(pairs), found)

    found = let(F.lower(F.coalesce(F.col("text"), F.lit(""))),
                lambda text: let(_pairs(text), lambda pairs: matches(pairs, text)))
    brief = F.transform(found, lambda m: F.struct(m["dice"].alias("dice"), m["license"].alias("license")))
    names = F.array_sort(F.array_distinct(F.transform("__found", lambda m: m["license"])))
    out = docs.withColumn("__found", F.coalesce(brief, F.array().cast("array<struct<dice:double,license:string>>")))
    return out.withColumns({
        "n_licenses": F.size(names).cast("long"),
        "licenses": F.array_join(names, ","),
        "best_license": F.array_min("__found")["license"],
        "best_dice": -F.array_min("__found")["dice"],
    }).drop("__found")
