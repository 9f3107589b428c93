import random
import re

from revlens.llm.licenses import LONG, NOTICES, all_notices, scan_licenses
from tests.llm.samples import frame


def test_each_notice_is_found_wherever_it_stands(spark):
    filler = " ".join(f"under{i} the license{i}" for i in range(300)).split()
    docs, wanted = [None, "", "Licensed", "licensed under the sun " * 4000], [[], [], [], []]
    for at in range(0, 60, 7):
        for name, notice in NOTICES.items():
            text = filler[:at] + [notice.upper().replace(" ", "\n")] + filler[at:at * 5]
            docs.append(" ".join(text))
            wanted.append([name])
    docs.append(f"{NOTICES['MIT']}. {NOTICES['ISC']}.")
    wanted.append(["ISC", "MIT"])
    got = {r.doc_id: r.licenses for r in scan_licenses(frame(spark, docs)).collect()}
    assert [got[i] for i in range(len(docs))] == wanted


def test_a_changed_word_is_tolerated_but_half_a_notice_is_not(spark):
    isc = NOTICES["ISC"]
    got = {r.doc_id: r for r in scan_licenses(frame(spark, [isc.replace("software", "program"), isc[:60]])).collect()}
    assert got[0].licenses == ["ISC"] and 0.8 <= got[0].shares[0] < 1 and got[1].licenses == []
    assert scan_licenses(frame(spark, []).limit(0)).collect() == []


def test_usual_wordings(spark):
    gnu = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General "
           "Public License as published by\n# the Free Software Foundation{} either version {} of the License, or\n# (at your "
           "option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met: 1. Redistributions of source code must retain the above copyright notice. "
           "2. Redistributions in binary form must reproduce the above copyright notice in the documentation and/or other "
           "materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS")
    endorse = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
               "products derived from this software without specific prior written permission. ")
    isc = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted{} THE SOFTWARE IS PROVIDED \"AS IS\"")
    wanted = {
        'Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated '
        'documentation files (the "Software"), to deal\nin the Software without restriction, including': ["MIT"],
        "Licensed under the MIT License.": ["MIT"], "// SPDX-License-Identifier: MIT": ["MIT"],
        "MIT License\n\nCopyright (c) 2020": ["MIT"], "She studied under MIT professors": [],
        gnu.format("", ",", 3): ["GPL-3.0"], gnu.format("", ";", 2): ["GPL-2.0"], gnu.format("Affero ", ",", 3): ["AGPL-3.0"],
        gnu.format("Lesser ", ";", 2.1): ["LGPL-2.1"], gnu.format("Lesser ", ",", 3): ["LGPL-3.0"],
        gnu.format("Library ", ";", 2): ["LGPL-2.0"],
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": ["GPL-3.0"], "licensed under the GPLv2": ["GPL-2.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"], "SPDX-License-Identifier: LGPL-2.1-only": ["LGPL-2.1"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
        "https://creativecommons.org/licenses/by-nc/3.0/": ["CC-BY-NC-3.0"],
        "http://creativecommons.org/publicdomain/zero/1.0/": ["CC0-1.0"],
        "For more information, please refer to <https://unlicense.org>": ["Unlicense"],
        "http://www.apache.org/licenses/LICENSE-2.0": ["Apache-2.0"], "License: Apache License 1.1": [],
        bsd.format(""): ["BSD-2-Clause"], bsd.format(endorse): ["BSD-3-Clause"],
        bsd.format("") + bsd.format(endorse): ["BSD-2-Clause", "BSD-3-Clause"],
        isc.format("."): ["0BSD"], isc.format(", provided that the above copyright notice appears in all copies."): ["ISC"],
    }
    got = {r.doc_id: r.licenses for r in scan_licenses(frame(spark, list(wanted))).collect()}
    assert {text: got[i] for i, text in enumerate(wanted)} == wanted


def pairs(text):
    words = re.sub(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", " ", text).lower().split()
    return list(zip(words, words[1:]))


def by_hand(text, notices):
    """Compare every window of a text with every long notice, and every place with every short one."""
    found, own = {}, pairs(text)
    for name, texts in notices.items():
        for wanted in map(pairs, texts):
            if len(wanted) < LONG:
                has = any(own[i:i + len(wanted)] == wanted for i in range(len(own)))
            else:
                some = set(wanted)
                size = 1 << (len(some) - 1).bit_length()
                has = max((len(some & set(own[i:i + 2 * size])) / len(some) for i in range(0, len(own), size)), default=0)
            if has >= 0.8:
                found[name] = max(found.get(name, 0), has)
    return found


def test_same_as_comparing_all_windows_with_reworded_and_cut_paragraphs(spark):
    rng = random.Random(2)
    notices = {n: [t for t in texts if len(pairs(t)) >= LONG] for n, texts in all_notices().items() if n not in ("BSD-2-Clause", "0BSD")}
    notices = {n: texts for n, texts in notices.items() if texts}
    filler = "the terms of this license and of the software that you may use in a work under the public".split()
    docs = []
    for i in range(150):
        words = rng.choice(rng.choice(list(notices.values()))).split()
        for _ in range(rng.randint(0, len(words) // 8)):
            words[rng.randrange(len(words))] = "reworded"
        cut = rng.randint(0, len(words) // 4)
        docs.append(" ".join([*rng.choices(filler, k=rng.randint(0, 400)), *words[cut:], *rng.choices(filler, k=rng.randint(0, 90))]))
    got = {r.doc_id: dict(zip(r.licenses, r.shares)) for r in scan_licenses(frame(spark, docs), notices).collect()}
    want = {i: by_hand(d, notices) for i, d in enumerate(docs)}
    assert 40 < sum(map(bool, want.values())) < 140
    assert {i: {n: round(x, 9) for n, x in g.items()} for i, g in got.items()} == {i: {n: round(x, 9) for n, x in g.items()} for i, g in want.items()}


def test_repeated_rows(spark):
    rows = [(1, "SPDX-License-Identifier: MIT"), (1, "SPDX-License-Identifier: MIT"), (1, "none")]
    assert sorted(r.licenses for r in scan_licenses(frame(spark, rows)).collect()) == [[], ["MIT"], ["MIT"]]
