"""License statements in texts, found by ordered signature rules.

A text is reduced to lower-cased words, each between two blanks.  A rule is a sequence
of word patterns with a keyword; it is tried only on texts that hold the keyword.
Where findings overlap, one that lies within another is dropped; of two with equal
extent the one of the first rule stays.  All work is done by SQL functions.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Rule:
    """``words``: word patterns separated by blanks; a word that ends in ``?`` may be missing."""

    label: str
    words: str
    keyword: str
    order: int
    certain: bool = True
    always: bool = False  # stays even within another finding

    @property
    def pattern(self) -> str:
        return "".join(f"(?: {word[:-1]} )?" if word.endswith("?") else f" {word} "
                       for word in self.words.split(" "))


def phrase_rule(label: str, phrase: str) -> Rule:
    """A rule for an exact phrase whose findings are always kept."""
    return Rule(label, phrase, max(phrase.split(), key=len), 0, always=True)


#: Label, keyword, and the license's name as word patterns.
NAMES = (
    ("mit", "mit", "mit"),
    ("mit-0", "attribution", "mit no attribution"),
    ("mit-0", "mit", "mit 0"),
    ("apache-1.1", "apache", "apache software? licen[sc]e (?:version|v)? 1 1"),
    ("apache-2", "apache", "apache software? licen[sc]e (?:version|v)? v?2 0?"),
    ("apache-1.1", "apache", "apache (?:version|v)? 1 1"),
    ("apache-2", "apache", "apache (?:version|v)? v?2 0?"),
    ("apache", "apache", "apache"),
    ("gpl-1", "gnu", "gnu general public licen[sc]e (?:version|v)? v?1"),
    ("gpl-2", "gnu", "gnu general public licen[sc]e (?:version|v)? v?2 0?"),
    ("gpl-3", "gnu", "gnu general public licen[sc]e (?:version|v)? v?3 0?"),
    ("gpl", "gnu", "gnu general public"),
    ("gpl-2", "gpl", "gpl (?:version|v)? v?2 0?"),
    ("gpl-3", "gpl", "gpl (?:version|v)? v?3 0?"),
    ("gpl-1", "gpl", "gpl (?:version|v)? v?1 0?"),
    ("gpl-2", "gplv2", "gplv2 0?"),
    ("gpl-3", "gplv3", "gplv3 0?"),
    ("gpl", "gpl", "gpl"),
    ("lgpl-2.1", "gnu", "gnu lesser general public licen[sc]e (?:version|v)? v?2 1"),
    ("lgpl-3", "gnu", "gnu lesser general public licen[sc]e (?:version|v)? v?3 0?"),
    ("lgpl", "gnu", "gnu (?:lesser|library) general public"),
    ("lgpl-2.1", "lgpl", "lgpl (?:version|v)? v?2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3", "lgpl", "lgpl (?:version|v)? v?3 0?"),
    ("lgpl-3", "lgplv3", "lgplv3 0?"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl-3", "affero", "gnu affero general public licen[sc]e (?:version|v)? v?3 0?"),
    ("agpl", "affero", "gnu? affero general public"),
    ("agpl-3", "agpl", "agpl (?:version|v)? v?3 0?"),
    ("agpl-3", "agplv3", "agplv3 0?"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "documentation", "gnu free documentation"),
    ("gfdl", "gfdl", "gfdl"),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", "(?:0|zero) clause bsd"),
    ("bsd-2-clause", "bsd", "(?:2|two|simplified) clause? bsd"),
    ("bsd-2-clause", "bsd", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:3|three|new|revised|modified) clause? bsd"),
    ("bsd-3-clause", "bsd", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:4|four|original) clause? bsd"),
    ("bsd", "bsd", "bsd"),
    ("mpl-1.1", "mozilla", "mozilla public licen[sc]e (?:version|v)? 1 1"),
    ("mpl-2", "mozilla", "mozilla public licen[sc]e (?:version|v)? v?2 0?"),
    ("mpl", "mozilla", "mozilla public"),
    ("mpl-1.1", "mpl", "mpl (?:version|v)? 1 1"),
    ("mpl-2", "mpl", "mpl (?:version|v)? v?2 0?"),
    ("mpl", "mpl", "mpl"),
    ("epl-1", "eclipse", "eclipse public licen[sc]e (?:version|v)? v?1 0?"),
    ("epl-2", "eclipse", "eclipse public licen[sc]e (?:version|v)? v?2 0?"),
    ("epl-1", "epl", "epl (?:version|v)? v?1 0?"),
    ("epl-2", "epl", "epl (?:version|v)? v?2 0?"),
    ("cddl", "distribution", "common development and distribution"),
    ("cddl", "cddl", "cddl"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib libpng?"),
    ("bsl-1", "boost", "boost software licen[sc]e (?:version|v)? 1? 0?"),
    ("bsl-1", "bsl", "bsl 1 0"),
    ("artistic-2", "artistic", "artistic 2 0?"),
    ("artistic-2", "artistic", "artistic licen[sc]e (?:version|v)? 2 0?"),
    ("artistic", "artistic", "artistic"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("wtfpl", "fuck", "do what the fuck you want to public"),
    ("eupl", "union", "european union public"),
    ("eupl", "eupl", "eupl"),
    ("ofl-1.1", "font", "sil? open font"),
    ("ofl-1.1", "ofl", "ofl 1? 1?"),
    ("python-2", "python", "python software foundation"),
    ("python-2", "psf", "psf 2? 0?"),
    ("python-2", "python", "python 2 0"),
    ("postgresql", "postgresql", "postgresql"),
    ("odbl", "database", "open data? database"),
    ("odbl", "odbl", "odbl"),
    ("cc0", "cc0", "cc0 1? 0?"),
    ("cc0", "zero", "creative commons zero"),
    ("cc-by", "cc", "cc by [1-4]? [05]?"),
    ("cc-by-sa", "cc", "cc by sa [1-4]? [05]?"),
    ("cc-by-nd", "cc", "cc by nd [1-4]? [05]?"),
    ("cc-by-nc", "cc", "cc by nc [1-4]? [05]?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa [1-4]? [05]?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd [1-4]? [05]?"),
    ("cc-by", "commons", "creative commons attribution"),
    ("cc-by-sa", "commons", "creative commons attribution (?:sharealike|share) alike?"),
    ("cc-by-nc", "commons", "creative commons attribution (?:noncommercial|non) commercial?"),
    ("cc-by-nd", "commons", "creative commons attribution (?:noderivatives|noderivs|no) "
     "(?:derivatives|derivs)?"),
    ("cc-by-nc-sa", "commons", "creative commons attribution (?:noncommercial|non) commercial? "
     "(?:sharealike|share) alike?"),
    ("cc-by-nc-nd", "commons", "creative commons attribution (?:noncommercial|non) commercial? "
     "(?:noderivatives|noderivs|no) (?:derivatives|derivs)?"),
    ("public-domain", "domain", "public domain"),
    ("proprietary", "proprietary", "proprietary"),
)

#: One to five words; look-behind takes no repeated groups.
_ONE_TO_FIVE = "|".join(r"[^\x20]{1,20}\x20\x20" * count for count in range(1, 6))

#: Ways to state a license, most explicit first, and whether the license is certain.
STATEMENTS = (
    ("spdx license identifier {}", True),
    # A further license of the same expression, as in "MIT OR Apache-2.0".
    (r"(?:or|and)(?<=\x20spdx\x20\x20license\x20\x20identifier\x20\x20"
     rf"(?:{_ONE_TO_FIVE})(?:or|and)) {{}}", True),
    ("(?:licensed|released|distributed|available|published|provided) under (?:the|a|an)? "
     "terms? of? (?:the|a|an)? {} licen[sc]e?", True),
    ("subject to the terms of the {} licen[sc]e?", True),
    ("under the terms of the {} licen[sc]e?", True),
    ("under the {} licen[sc]e", True),
    ("{} licen[sc]e", False),
)

_BSD = "redistribution and use in source and binary forms"
_LATER = r"(?:[^\x20]++\x20\x20){0,300}?"  # what stands between two passages of one text
_ENDORSE = "endorse or promote products derived from this software"
_GNU = ("under the terms of the gnu {} public licen[sc]e as published by the free software "
        "foundation either? version {}")

#: Notices and passages of license texts that name no license in one of the ways above:
#: label, keyword, words, and whether the license is certain.  Copyright lines of open
#: licenses reserve all rights too, and prose speaks of things in the public domain.
NOTICES = (
    ("proprietary", "reserved", "all rights reserved", False),
    ("proprietary", "proprietary", "proprietary and confidential", True),
    ("proprietary", "proprietary", "confidential and proprietary", True),
    ("unlicense", "unencumbered",
     "free and unencumbered software released into the public domain", True),
    ("public-domain", "domain",
     "(?:released|placed|dedicated|donated) (?:in|into|to) the public domain", True),
    ("public-domain", "domain", "(?:in|into|to) the public domain", False),
    ("public-domain", "domain", "public domain (?:mark|dedication)", True),
    ("public-domain", "publicdomain", "creativecommons org publicdomain mark", True),
    ("cc0", "publicdomain", "creativecommons org publicdomain zero", True),
    ("cc0", "cc0", "cc0 1 0 universal", True),
    *((f"cc-{kind}", "creativecommons",
       f"creativecommons org licenses {kind.replace('-', ' ')}", True)
      for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")),
    ("gpl-2", "gnu", _GNU.format("general", "2"), True),
    ("gpl-3", "gnu", _GNU.format("general", "3"), True),
    ("lgpl-2.1", "gnu", _GNU.format("lesser general", "2 1"), True),
    ("lgpl-3", "gnu", _GNU.format("lesser general", "3"), True),
    ("agpl-3", "gnu", _GNU.format("affero general", "3"), True),
    ("mit", "furnished", "furnished to do so subject to the following conditions", True),
    ("mit-0", "furnished", "furnished to do so the software is provided as is", True),
    ("isc", "granted", "distribute this software for any purpose with or without fee is hereby "
     "granted provided that the above copyright notice", True),
    ("0bsd", "granted", "distribute this software for any purpose with or without fee is hereby "
     "granted the software is provided as is", True),
    ("postgresql", "granted", "distribute this software and its documentation for any purpose "
     "without fee and without a written agreement is hereby granted", True),
    ("zlib", "implied", "provided as is without any express or implied warranty in no event will "
     "the authors be held liable", True),
    ("bsl-1", "granted", "granted free of charge to any person or organization obtaining a copy of "
     "the software and accompanying documentation covered by this license", True),
    # All begin alike, so the one that reaches furthest stays, of equal ones the first.
    ("apache-1.1", "redistribution",
     f"{_BSD} {_LATER}apache software foundation must not be used to {_ENDORSE}", True),
    ("bsd-4-clause", "redistribution", f"{_BSD} {_LATER}all advertising materials mentioning "
     f"features or use of this software {_LATER}{_ENDORSE}", True),
    ("bsd-3-clause", "redistribution", f"{_BSD} {_LATER}{_ENDORSE}", True),
    ("bsd-2-clause", "redistribution", f"{_BSD} {_LATER}redistributions in binary form must "
     "reproduce the above copyright notice", True),
    ("bsd", "redistribution", _BSD, False),
)

#: Every statement holds one of these or the keyword of a notice, so texts without them are
#: not looked at closer.
OPENINGS = ("licen[sc]e", "spdx", "released", "distributed", "available", "published", "provided",
            "terms")


def signature_rules() -> list[Rule]:
    """Every name in every way to state it, then the notices, in order of priority."""
    def state(form: str, name: str) -> str:
        """A name that says "license" itself, like a title with a version, needs no second one."""
        if "licen[sc]e" in name and form.endswith(" licen[sc]e"):
            form += "?"
        return form.replace("{}", name)

    rules = [(label, state(form, name), "spdx" if "spdx" in form else keyword, certain)
             for form, certain in STATEMENTS for label, keyword, name in NAMES]
    rules += [(label, words, keyword, certain) for label, keyword, words, certain in NOTICES]
    return [Rule(label, words, keyword, order, certain)
            for order, (label, words, keyword, certain) in enumerate(rules, 1)]


def _words(text: Column) -> Column:
    """The lower-cased words of a text, each between two blanks."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    joined = F.trim(F.regexp_replace(F.translate(text, upper, lower), GAP, " "))
    return F.concat(F.lit(" "), F.replace(joined, F.lit(" "), F.lit("  ")), F.lit(" "))


def _count(words: Column) -> Column:
    """The number of words in a string of ``_words``."""
    return F.expr("bigint(0)") + F.floor(
        (F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))) / 2)


def _findings(words: Column, rule: Column) -> Column:
    """All places in ``words`` where the rule's pattern matches, counted in words."""
    between = F.transform(F.split(words, rule["pattern"]), _count)
    matched = F.transform(F.regexp_extract_all(words, rule["pattern"], F.lit(0)), _count)
    steps = F.filter(F.zip_with(between, matched, lambda gap, own: F.struct(
        gap.alias("gap"), own.alias("own"))), lambda step: step["own"].isNotNull())

    def follow(state: Column, step: Column) -> Column:
        first = state["at"] + step["gap"]
        end = first + step["own"]
        finding = F.struct(first.alias("first"), (-end).alias("back"), *[
            rule[name].alias(name) for name in ("order", "label", "certain", "always")])
        return F.struct(end.alias("at"), F.array_append(state["out"], finding).alias("out"))

    none = F.expr("cast(array() as array<struct<first:bigint,back:bigint,order:int,label:string,"
                  "certain:boolean,always:boolean>>)")
    return F.aggregate(steps, F.struct(F.expr("0L").alias("at"), none.alias("out")), follow,
                       lambda state: state["out"])


#: Sorted by start, longest first, a finding lies within an earlier one if it ends no later.
_OUTERMOST = """
aggregate(array_sort(_found), named_struct('reach', 0L, 'out', filter(_found, x -> false)),
  (s, x) -> named_struct('reach', greatest(s.reach, -x.back),
    'out', if(x.always or -x.back > s.reach, array_append(s.out, x), s.out)),
  s -> transform(s.out, x -> named_struct('first_word', x.first, 'end_word', -x.back,
    'label', x.label, 'certain', x.certain, 'phrase', x.always)))
"""


def scan(docs: DataFrame, phrases: dict[str, str] | None = None,
         text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``, the license statements of each whole text.

    A statement has ``first_word`` (from 0), ``end_word`` (behind its last), ``label``,
    ``certain`` and ``phrase``.  ``phrases`` maps exact phrases to labels; all their
    places are kept and marked by ``phrase``.  Null and empty texts have no words.
    """
    rules = [phrase_rule(label, phrase) for phrase, label in (phrases or {}).items()]
    rules += signature_rules()
    keywords = "(?i)" + "|".join(sorted({rule.keyword for rule in rules}))
    openings = "(?i)" + "|".join(sorted({*OPENINGS, *(notice[1] for notice in NOTICES),
                                         *(rule.keyword for rule in rules if rule.always)}))
    table = F.from_json(F.lit(json.dumps([asdict(rule) | {"pattern": rule.pattern}
                                          for rule in rules])),
                        "array<struct<pattern:string,keyword:string,order:int,label:string,"
                        "certain:boolean,always:boolean>>")
    text = F.coalesce(F.col(text_col), F.lit(""))
    hinted = text.rlike(openings) & text.rlike(keywords)
    empty = F.expr("cast(array() as array<struct<first_word:bigint,end_word:bigint,"
                   "label:string,certain:boolean,phrase:boolean>>)")
    kept = [name for name in docs.columns if name not in ("n_words", "licenses")]
    return (docs.select(*kept, F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                        F.when(hinted, _words(text)).alias("_words"))
            .withColumn("_rules", F.when(F.col("_words").isNotNull(), table))
            .withColumn("_tried", F.filter("_rules", lambda rule: F.contains(
                F.col("_words"), F.concat(F.lit(" "), rule["keyword"], F.lit(" ")))))
            .withColumn("_found", F.flatten(F.transform(
                "_tried", lambda rule: _findings(F.col("_words"), rule))))
            .withColumn("licenses", F.coalesce(F.expr(_OUTERMOST), empty))
            .select(*kept, "n_words", "licenses"))
