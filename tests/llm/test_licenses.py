"""License statements in small texts, and phrase places against a plain search."""

import random
import re

from shoppulse.llm.licenses import NAMES, NOTICES, scan, signature_rules

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2",
           "cc by nc": "cc-by-nc"}


def test_phrase_places_equal_a_plain_search(spark):
    pick = random.Random(2)
    parts = [*PHRASES, "Under the\nMIT--License", "CC BY-NC 4.0", "cc", "by", "under the", "mit",
             "license", "É", "version 2", "apache", "x1"]
    texts = ["", None, "...", "under the mit license under the mit license"] + [
        pick.choice([" ", ", ", "\n"]).join(pick.choices(parts, k=pick.randint(1, 25)))
        for _ in range(150)]
    table = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)],
                                  "doc_id int, text string, n_words int")
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for row in scan(table, PHRASES).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                           (texts[row.doc_id] or "").translate(upper))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        assert row.n_words == len(words)
        assert sorted((x.first_word, x.label) for x in row.licenses if x.phrase) == sorted(places)


def test_statements_and_overlaps(spark):
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        "Released under the Mozilla Public License v2.0; parts under the zlib license":
            ["mpl-2", "zlib"],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
        "a license to print money": [], "mit der Zeit": [],
    }
    table = spark.createDataFrame([(text,) for text in cases], "text string")
    found = {row.text: [x.label for x in row.licenses] for row in scan(table).collect()}
    assert found == cases
    assert len(signature_rules()) >= 200
    assert scan(table.where("false")).count() == 0


BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
       "provided that the following conditions are met: 1. Redistributions of source code must retain "
       "the above copyright notice. 2. Redistributions in binary form must reproduce the above "
       "copyright notice in the documentation.")
ENDORSE = " may be used to endorse or promote products derived from this software."
GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or " \
        "without fee is hereby granted"
SENTENCES = {
    "(c) 2024 Example Ltd. All rights reserved.": "proprietary",
    "Proprietary and confidential.": "proprietary",
    "This text is in the public domain.": "public-domain",
    "The author placed it in the\npublic domain.": "public-domain",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "https://creativecommons.org/publicdomain/zero/1.0/": "cc0",
    "See http://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
    "http://creativecommons.org/licenses/by/4.0/": "cc-by",
    "Creative Commons Attribution-NonCommercial-NoDerivatives License": "cc-by-nc-nd",
    "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by-sa", "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-ND 4.0": "cc-by-nd",
    "SPDX-License-Identifier: Apache-2.0": "apache-2", "under the Apache license": "apache",
    "SPDX-License-Identifier: GPL-1.0-only": "gpl-1", "Licensed under the GPLv2.": "gpl-2",
    "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3", "subject to the terms of the GPL": "gpl",
    "SPDX-License-Identifier: LGPL-2.1-only": "lgpl-2.1", "SPDX-License-Identifier: LGPL-3.0": "lgpl-3",
    "Released under the LGPL": "lgpl", "SPDX-License-Identifier: AGPL-3.0-only": "agpl-3",
    "Released under the AGPL": "agpl", "SPDX-License-Identifier: GFDL-1.3": "gfdl",
    "You can redistribute it under the terms of the GNU General Public License as published by the "
    "Free Software Foundation, either version 3 of the License, or any later version.": "gpl-3",
    "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007": "agpl-3",
    "SPDX-License-Identifier: MPL-1.1": "mpl-1.1", "SPDX-License-Identifier: MPL-2.0": "mpl-2",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
    "Mozilla Public License": "mpl", "SPDX-License-Identifier: EPL-1.0": "epl-1",
    "SPDX-License-Identifier: EPL-2.0": "epl-2", "SPDX-License-Identifier: CDDL-1.0": "cddl",
    "to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions:": "mit",
    "to whom the Software is furnished to do so. THE SOFTWARE IS PROVIDED \"AS IS\"": "mit-0",
    GRANT + ", provided that the above copyright notice appears.": "isc",
    GRANT + ". THE SOFTWARE IS PROVIDED \"AS IS\"": "0bsd",
    "Redistribution and use in source and binary forms": "bsd", BSD: "bsd-2-clause",
    BSD + " 3. Neither the name of the holder nor of its contributors" + ENDORSE: "bsd-3-clause",
    BSD + " 3. All advertising materials mentioning features or use of this software must display "
    "this. 4. Neither name" + ENDORSE: "bsd-4-clause",
    BSD + " 4. The names \"Apache\" and \"Apache Software Foundation\" must not be used to endorse or "
    "promote products derived from this software.": "apache-1.1",
    "This software is provided 'as-is', without any express or implied warranty. In no event will the "
    "authors be held liable": "zlib",
    "SPDX-License-Identifier: BSL-1.0": "bsl-1", "SPDX-License-Identifier: Artistic-2.0": "artistic-2",
    "under the Artistic License": "artistic", "SPDX-License-Identifier: WTFPL": "wtfpl",
    "SPDX-License-Identifier: EUPL-1.2": "eupl", "SPDX-License-Identifier: OFL-1.1": "ofl-1.1",
    "SPDX-License-Identifier: Python-2.0": "python-2", "Licensed under ODbL": "odbl",
    "distribute this software and its documentation for any purpose, without fee, and without a "
    "written agreement is hereby granted": "postgresql",
    "SPDX-License-Identifier: MIT OR Apache-2.0": "mit apache-2",
}


def test_every_label_is_found_in_a_sentence(spark):
    table = spark.createDataFrame([(text,) for text in SENTENCES], "text string")
    found = {row.text: " ".join(x.label for x in row.licenses) for row in scan(table).collect()}
    assert found == SENTENCES
    assert {rule[0] for rule in (*NAMES, *NOTICES)} <= set(SENTENCES.values())
