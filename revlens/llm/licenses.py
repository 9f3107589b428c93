"""Find licence notices in documents, by their names and by MinHash over text windows.

The templates are the paragraphs of licence texts (folder ``license_texts``, a file
per SPDX identifier), as far as no other of these texts has them too.  A template is
a set of word pairs.  Documents are read in overlapping windows about twice as long
as the templates looked for, so that any copy lies wholly in one.  A window and a
template become candidates if one of many MinHash values agrees; the share of the
template's pairs that the window has then decides, so reworded and shortened copies
are found too.

Names, links and short phrasings differ only in a word or a version, so they must
stand word for word.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Mapping, Sequence as Listed
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revlens.llm.blocks import LOWER, Block, select_texts, text_blocks
from revlens.llm.hashing import BYTE_VALUES, Sequence, mix

#: The most common notice by SPDX identifier.
NOTICES = {
    "0BSD": "with or without fee is hereby granted. The software is provided \"as is\"",
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "materials provided with the distribution. This software is provided by",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "EPL-2.0": "under the terms of the Eclipse Public License 2.0",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "LGPL-2.1": "licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "Zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
            "to alter it and redistribute it freely",
}
#: The notice of the first also opens the text of the second, and doesn't count where only that is found.
OPENINGS = {"BSD-3-Clause": "BSD-2-Clause", "ISC": "0BSD"}
#: Notices with fewer word pairs, all those that name a licence, must stand word for word.
LONG = 16


def _short(*names: str) -> list[str]:
    """Phrasings with names that alone are no notice."""
    leads = ("licensed under", "released under", "distributed under", "available under", "under the", "the terms of the",
             "license identifier")
    return [f"{lead} {name}" for name in names for lead in leads]


def _gnu(name: str, short: str, version: str) -> list[str]:
    """File headers, titles, phrasings and links of a GNU licence."""
    published = f"{name} as published by the Free Software Foundation"
    return [f"{name} version {version}", f"{name} v{version}", f"{name} {version}", f"{name} {short} version {version}",
            f"{published} either version {version}", f"{published} version {version}",
            f"{published} in version {version}", f"under version {version} of the {name}",
            f"terms of version {version} of the {name}", f"gnu org licenses {short} {version}",
            f"gnu org licenses old licenses {short} {version}", f"license {short}v{version}",
            *_short(f"{short}v{version}", f"{short} v{version}", f"{short} {version}", f"{short} version {version}",
                    f"GNU {short}v{version}", f"GNU {short} v{version}", f"GNU {short} {version}", f"GNU {short} version {version}")]


def _creative_commons() -> dict[str, list[str]]:
    """Names, short names and links of the Creative Commons licences."""
    parts = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
    older = str.maketrans({"-": " "})
    out = {}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        name = " ".join(parts[p] for p in kind.split("-"))
        names = {name, name.replace("ShareAlike", "Share Alike"), name.replace("NoDerivatives", "NoDerivs"),
                 name.replace("NonCommercial", "Non Commercial"),
                 name.replace("NonCommercial", "Non Commercial").replace("ShareAlike", "Share Alike")}
        for version in ("2.0", "2.5", "3.0", "4.0"):
            out[f"CC-{kind}-{version}"] = [*(f"Creative Commons {n} {version}" for n in sorted(names)),
                                           f"CC {kind.translate(older)} {version}",
                                           f"creativecommons org licenses {kind} {version}"]
    return out


#: Further notices by SPDX identifier.
WORDINGS = _creative_commons() | {
    "0BSD": _short("0BSD", "Zero Clause BSD"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "AGPL", "3"),
    "Apache-2.0": ["Apache License Version 2.0", "Apache License 2.0", "Apache License v2", "Apache Software License 2.0",
                   "Apache Software License Version 2.0", "apache org licenses LICENSE 2.0",
                   *_short("Apache 2.0", "Apache v2", "Apache License v 2.0", "Apache2")],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License",
                     "opensource org licenses BSD-2-Clause", *_short("BSD-2-Clause", "2-Clause BSD", "two-clause BSD")],
    "BSD-3-Clause": ["may be used to endorse or promote products derived from this software without specific prior "
                     "written permission", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License",
                     "Modified BSD License", "opensource org licenses BSD-3-Clause",
                     *_short("BSD-3-Clause", "3-Clause BSD", "three-clause BSD")],
    "BSL-1.0": ["Boost Software License Version 1.0", "Boost Software License 1.0", *_short("BSL-1.0")],
    "CC0-1.0": ["creativecommons org publicdomain zero 1.0", "Creative Commons Zero", "CC0 1.0", *_short("CC0")],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License Version 1.0",
                "Eclipse Public License v 1.0", *_short("EPL-1.0")],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License Version 2.0",
                "Eclipse Public License v 2.0", *_short("EPL-2.0")],
    "GPL-2.0": _gnu("GNU General Public License", "GPL", "2"),
    "GPL-3.0": _gnu("GNU General Public License", "GPL", "3"),
    "ISC": ["The ISC License", "ISC License Copyright", "opensource org licenses ISC", "under the ISC license",
            *_short("ISC")[-1:]],
    "LGPL-2.0": [f"GNU {kind} General Public License as published by the Free Software Foundation {either}version 2 of"
                 for kind in ("Library", "Lesser") for either in ("either ", "")] + ["GNU Library General Public License version 2"],
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "LGPL", "3"),
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction",
            "under the MIT License", "under MIT License", "under an MIT License", "under a MIT License", "under the MIT Licence",
            "terms of the MIT License", "MIT License Copyright", "The MIT License (MIT)", "opensource org licenses MIT",
            "licensed under MIT", "released under MIT", "distributed under MIT", "license identifier MIT"],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "Mozilla Public License 1.1", *_short("MPL 1.1")],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v 2.0",
                "Mozilla Public License v2.0", "mozilla org MPL 2.0", *_short("MPL 2.0", "MPLv2")],
    "Unlicense": ["unlicense org", *_short("Unlicense")],
    "Zlib": ["under the zlib license", "license identifier Zlib"],
}
ALL = {name: [*([NOTICES[name]] if name in NOTICES else []), *WORDINGS.get(name, [])] for name in sorted({*NOTICES, *WORDINGS})}
#: With so many one-row bands, a window that holds four fifths of a notice is missed once in a million.
BANDS = 64
_FACTORS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)
SCHEMA = "doc_id long, licenses array<string>, shares array<double>"

_PLAIN = LOWER.copy()
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def word_pairs(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every two words in a row, without case and marks."""
    plain = Block(block.ids, block.ends, _PLAIN[block.data])
    start, stop = plain.words()
    doc = plain.doc_of(start)
    at = np.flatnonzero(doc[1:] == doc[:-1])
    return Sequence(Sequence(BYTE_VALUES[plain.data]).spans(start, stop)).spans(at, at + 2), doc[at]


def _pairs_of(text: str) -> np.ndarray:
    """Hashes of a text's word pairs, in order."""
    body = np.frombuffer(text.encode(), np.uint8)
    return word_pairs(Block(np.zeros(1, np.int64), np.array([len(body)]), body))[0]


@functools.cache
def all_notices(share: float = 0.8) -> dict[str, list[str]]:
    """Phrasings and distinctive paragraphs by SPDX identifier.

    A paragraph of which another licence's text has ``share`` or more doesn't tell the two apart.
    """
    texts = {p.stem: p.read_text() for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    known = {name: _pairs_of(text) for name, text in texts.items()}
    out = {name: list(phrases) for name, phrases in ALL.items()}
    for name, text in texts.items():
        for paragraph in re.split(r"\n\s*\n", text):
            pairs = np.unique(_pairs_of(paragraph))
            if len(pairs) >= LONG and all(np.isin(pairs, p).mean() < share for other, p in known.items() if other != name):
                out.setdefault(name, []).append(paragraph)
    return out


class Notices:
    """Long notices by the power of two that holds their pairs, with the MinHash values of each; short ones by hash."""

    def __init__(self, notices: Mapping[str, str | Listed[str]]):
        self.names, self.pairs, self.first = [], [], []
        self.sizes: dict[int, list[int]] = {}
        short: dict[int, dict[int, int]] = {}
        for name, texts in notices.items():
            for k, text in enumerate([texts] if isinstance(texts, str) else texts):
                pairs = _pairs_of(text)
                if not len(pairs):
                    raise ValueError(f"the notice {text!r} of {name} has fewer than two words")
                i = len(self.names)
                self.names.append(name)
                self.first.append(k == 0)
                self.pairs.append(np.unique(pairs))
                if len(pairs) < LONG:
                    short.setdefault(len(pairs), {})[int(Sequence(pairs).windows(len(pairs))[0])] = i
                else:
                    self.sizes.setdefault(1 << (len(self.pairs[i]) - 1).bit_length(), []).append(i)
        self.short = []
        for size, keys in short.items():
            hashes = np.array(sorted(keys), np.uint64)
            # Most places begin no notice; a small table rules them out.
            table = np.zeros(1 << 16, bool)
            table[hashes & np.uint64(0xFFFF)] = True
            self.short.append((size, hashes, np.array([keys[h] for h in hashes.tolist()]), table))
        self.least = np.array([[(p * f).min() for f in _FACTORS] for p in self.pairs])
        # Most pairs of a text are in no template; a table rules windows out that have too few others.
        self.table = np.zeros(1 << 20, bool)
        for i in sum(self.sizes.values(), []):
            self.table[self.pairs[i] & np.uint64((1 << 20) - 1)] = True

    def search(self, pairs: np.ndarray, doc: np.ndarray, share: float) -> dict[tuple[int, int], float]:
        """Share of a notice's pairs that a window has, for each (text, notice) at or over ``share``."""
        found: dict[tuple[int, int], float] = {}
        if not len(pairs):
            return found
        text = Sequence(pairs)
        for size, hashes, own, table in self.short:
            here = text.windows(size)
            at = np.flatnonzero(table[here & np.uint64(0xFFFF)])
            at = at[doc[at] == doc[at + size - 1]]
            place = np.minimum(np.searchsorted(hashes, here[at]), len(hashes) - 1)
            right = hashes[place] == here[at]
            found.update(dict.fromkeys(zip(doc[at[right]].tolist(), own[place[right]].tolist()), 1.0))
        known = np.append(0, np.cumsum(self.table[pairs & np.uint64((1 << 20) - 1)]))
        place = np.arange(len(pairs)) - np.searchsorted(doc, doc)
        for size, own in self.sizes.items():
            begin = np.append(np.flatnonzero(place % size == 0), len(pairs))
            # A window is a step and the next one of the same text.
            end = np.append(begin[2:], len(pairs))
            end = np.where(doc[np.minimum(begin[1:], len(doc) - 1)] == doc[begin[:-1]], end, begin[1:])
            smallest = min(len(self.pairs[i]) for i in own)
            for w in np.flatnonzero(known[end] - known[begin[:-1]] >= share * smallest):
                window = pairs[begin[w]:end[w]]
                least = (window[:, None] * _FACTORS).min(0)
                for i in np.array(own)[(self.least[own] == least).any(1)].tolist():
                    has = float(np.isin(self.pairs[i], window).mean())
                    key = (int(doc[begin[w]]), i)
                    if has >= share and has > found.get(key, 0):
                        found[key] = has
        return found

    def licenses(self, found: dict[int, float]) -> dict[str, float]:
        """The greatest share by name, in order of the names, for one text's notices."""
        names = {self.names[i] for i in found}
        out: dict[str, float] = {}
        for i, has in found.items():
            alone = all(self.first[j] for j in found if self.names[j] == self.names[i])
            if not (alone and OPENINGS.get(self.names[i]) in names):
                out[self.names[i]] = max(has, out.get(self.names[i], 0.0))
        return dict(sorted(out.items()))


def scan_licenses(docs: DataFrame, notices: Mapping[str, str | Listed[str]] | None = None, share: float = 0.8, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Which licences each document has notices of.

    ``notices`` are texts by licence; those of :func:`all_notices` if not given.
    Returns ``doc_id``, ``licenses`` (names in order) and ``shares`` (of a notice's
    word pairs, ``share`` at least; the best notice of each licence).  Case, marks
    and line breaks don't count.  Notices of up to 16 words must stand word for word.
    Documents without a notice, or without text, have empty lists.  Each row is
    searched by itself, so a document stored twice has two equal rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Notices(all_notices(share) if notices is None else notices))

    def scanned(batches):
        for block in text_blocks(batches):
            rows = [{} for _ in block.ids]
            for (text, i), has in sent.value.search(*word_pairs(block), share).items():
                rows[text][i] = has
            rows = [sent.value.licenses(r) for r in rows]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(block.ids), "licenses": pa.array([list(r) for r in rows], pa.list_(pa.string())),
                "shares": pa.array([list(r.values()) for r in rows], pa.list_(pa.float64()))})

    return select_texts(docs, id_col, text_col).mapInArrow(scanned, SCHEMA)
