"""URL rules against regular expressions and a plain search for the longest rule."""

import random
import re

from shoppulse.llm.url_filter import Rule, RuleSet, judge, site_rule


def test_packed_rules_equal_regular_expressions():
    pick = random.Random(5)
    globs = ["".join(pick.choices(["a", "b", "/", "*", "**", "."], k=pick.randint(0, 9)))
             for _ in range(120)] + ["a" * 150 + "*b"]
    urls = ["".join(pick.choices("ab/.", k=pick.randint(0, 8))) for _ in range(300)]
    urls += ["", "a" * 150 + "xxb", "a" * 5000]
    patterns = [re.compile("".join(
        {"**": ".*", "*": "[^/]*"}.get(part, re.escape(part))
        for part in re.findall(r"\*\*|\*|[^*]", glob)), re.DOTALL) for glob in globs]
    rules = [Rule(glob, "block", i, str(i)) for i, glob in enumerate(globs)]
    for url, best in zip(urls, RuleSet(rules).best([url.encode() for url in urls])):
        fits = [i for i, pattern in enumerate(patterns) if pattern.fullmatch(url)]
        assert (best.rank if best else None) == (max(fits) if fits else None), url


def test_longest_site_rule_wins(spark):
    rules = [site_rule("allow", "org"), site_rule("block", "example.org", "/es/"),
             site_rule("allow", "com", "/fr/"), Rule("*spam*/**", "block", 1)]
    cases = {
        "https://www.Example.ORG/es/1?q#x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en": ("example.org", "/en", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://a.net/x.org/es/": ("a.net", "/x.org/es/", None, "allow"),
        "http://spam.net/a": ("spam.net", "/a", None, "block"),
        "http://a.com?x=/fr/": ("a.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(url, 1) for url in cases], "url string, host int")
    found = {row.url: (row.host, row.path, row.rule, row.verdict)
             for row in judge(table, rules).collect()}
    assert found == cases
    assert judge(table.where("false"), rules).count() == 0
