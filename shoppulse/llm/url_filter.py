"""URL filtering by many wildcard rules in one pass.

All rules are packed side by side into 64-bit words, one bit for each place in a
rule.  Reading one character of a URL moves the bits of every rule at once (Shift-And);
places behind a wildcard also keep their bit.  URLs of a batch are read together.

In a rule ``*`` stands for any characters but ``/``, ``**`` for any characters, and
everything else for itself.  Rules match a whole canonical URL: ``.`` + host + path.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ONE = np.uint64(1)


@dataclass(frozen=True)
class Rule:
    """A verdict for the URLs that ``glob`` matches; the rule of highest rank wins."""

    glob: str
    verdict: str
    rank: int
    name: str | None = None


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """A rule for a host with all its subdomains and the paths that start with ``path``."""
    return Rule(f"*.{host}{path}**", verdict, 1000 + len(host + path), host + path)


#: Hosts and paths that general crawls leave out: betting, adult and spam sites, and
#: pages that only serve sessions, carts or searches.
UNWANTED = tuple(Rule(glob, "block", 1) for glob in (
    "*casino*/**", "*casino*", "*-bets.*/**", "*-bets.*", "*poker*/**", "*poker*",
    "*.adult-*/**", "*.adult-*", "*porn*/**", "*porn*", "*spam-*/**", "*spam-*",
    "*/login**", "*/cart/**", "*/checkout**", "*/search/**", "*/wp-admin/**", "*/cgi-bin/**"))


class RuleSet:
    """Bit masks of a set of rules."""

    def __init__(self, rules: list[Rule]):
        self.rules = sorted(rules, key=lambda rule: (-rule.rank, rule.glob))
        places = []  # (byte that leads on, or -1; wildcard that keeps the place)
        self.starts, self.ends = [], []
        for rule in self.rules:
            self.starts.append(len(places))
            places.append([-1, 0])
            for token in re.findall(rb"\*\*|\*|[^*]", rule.glob.encode(), re.DOTALL):
                if token in (b"*", b"**"):
                    places[-1][1] = max(places[-1][1], len(token))
                else:
                    places[-1][0] = token[0]
                    places.append([-1, 0])
            self.ends.append(len(places) - 1)
        self.words = len(places) // 64 + 1
        self.moves = np.zeros((256, self.words), dtype=np.uint64)
        self.stays = np.zeros((256, self.words), dtype=np.uint64)
        for at, (byte, wildcard) in enumerate(places):
            bit = _ONE << np.uint64(at % 64)
            if byte >= 0:
                self.moves[byte, at // 64] |= bit
            if wildcard:
                self.stays[:, at // 64] |= bit
            if wildcard == 1:
                self.stays[ord("/"), at // 64] &= ~bit
        self.first = np.zeros(self.words, dtype=np.uint64)
        for at in self.starts:
            self.first[at // 64] |= _ONE << np.uint64(at % 64)

    def best(self, urls: list[bytes]) -> list[Rule | None]:
        """The rule of highest rank that matches each URL."""
        order = sorted(range(len(urls)), key=lambda i: -len(urls[i]))
        lengths = np.array([len(urls[i]) for i in order])
        state = np.tile(self.first, (len(urls), 1))
        joined = np.frombuffer(b"".join(urls[i] for i in order), dtype=np.uint8)
        offsets = np.cumsum(lengths) - lengths
        for at in range(lengths.max(initial=0)):
            reading = int(np.searchsorted(-lengths, -at))  # those longer than ``at``
            byte = joined[offsets[:reading] + at]
            old = state[:reading]
            moved = old & self.moves[byte]
            new = moved << _ONE
            new[:, 1:] |= moved[:, :-1] >> np.uint64(63)
            state[:reading] = new | (old & self.stays[byte])
        out: list[Rule | None] = [None] * len(urls)
        ends = np.array(self.ends, dtype=np.int64)
        if len(ends):
            hits = (state[:, ends // 64] >> (ends % 64).astype(np.uint64)) & _ONE
            for i, hit, place in zip(order, hits.any(axis=1), hits.argmax(axis=1)):
                out[i] = self.rules[place] if hit else None
        return out


def judge(urls: DataFrame, rules: list[Rule], url_col: str = "url",
          otherwise: str = "allow") -> DataFrame:
    """``urls`` with ``host, path, rule, verdict`` of each URL (replaced if present).

    ``host`` is what follows the first ``://``, A-Z lower-cased; ``path`` runs up to
    the query or fragment.  Both are empty for a null URL or one without ``://``.
    ``rule`` is the name of the winning rule, null if it has none or no rule matches;
    URLs that no rule matches get the verdict ``otherwise``.
    """
    @F.pandas_udf("rule string, verdict string")
    def decided(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = compiled.best([f".{host}{path}".encode("utf-8", "surrogatepass")
                               for host, path in zip(hosts, paths)])
        return pd.DataFrame({
            "rule": pd.Series([rule.name if rule else None for rule in found], dtype=object),
            "verdict": [rule.verdict if rule else otherwise for rule in found]})

    compiled = RuleSet(rules)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    url = F.coalesce(F.col(url_col), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.substring_index(F.substring_index(rest, "#", 1), "?", 1)
    host = F.substring_index(rest, "/", 1)
    return (urls.withColumns({"host": F.translate(host, upper, lower),
                              "path": F.substring(rest, F.length(host) + 1, F.length(rest))})
            .withColumn("rule", decided("host", "path"))
            .withColumn("verdict", F.col("rule.verdict")).withColumn("rule", F.col("rule.rule")))
