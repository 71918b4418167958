"""URL rules as one bit-parallel automaton.

Each rule is a glob over ``host/path``: ``*`` stands for any bytes but ``/`` and ``**`` for any
bytes. The literals of all rules lie side by side in as many 64-bit words as they need, one bit
per literal byte, with a self-loop where a wildcard follows. One shift and two masks per input
byte then move every rule at once (extended Shift-And), and NumPy moves a whole batch of URLs
together. Rules are laid out from the longest to the shortest, so the lowest bit that
accepts names the winner.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A host with all its subdomains, and a path prefix."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        # URLs are matched with a dot before the host, so that the host itself fits as well.
        return f"*.{self.host}{self.path}**"


RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


class GlobAutomaton:
    """All globs at once; ``match`` gives the first glob (in the given order) that fits each text."""

    def __init__(self, globs: list[str]):
        bits: list[tuple[int | None, int]] = []  # byte that enters the state, wildcard after it (0, 1 or 2)
        starts, self._ends = [], []
        for glob in globs:
            starts.append(len(bits))
            bits.append((None, 0))
            data, i = glob.encode(), 0
            while i < len(data):
                if data[i] == ord("*"):
                    stars = 2 if data[i:i + 2] == b"**" else 1
                    bits[-1] = (bits[-1][0], max(stars, bits[-1][1]))
                    i += stars
                else:
                    bits.append((data[i], 0))
                    i += 1
            self._ends.append(len(bits) - 1)
        self.words = max(1, -(-len(bits) // 64))
        self._enter = np.zeros((256, self.words), np.uint64)
        self._stay = np.zeros((256, self.words), np.uint64)
        self._start = np.zeros(self.words, np.uint64)
        self._final = np.zeros(self.words, np.uint64)
        for i, (byte, stars) in enumerate(bits):
            word, bit = i // 64, np.uint64(1 << i % 64)
            if byte is not None:
                self._enter[byte, word] |= bit
            if stars:
                self._stay[:, word] |= bit
                if stars == 1:
                    self._stay[ord("/"), word] &= ~bit
        for i in starts:
            self._start[i // 64] |= np.uint64(1 << i % 64)
        for i in self._ends:
            self._final[i // 64] |= np.uint64(1 << i % 64)

    def match(self, texts: list[bytes]) -> np.ndarray:
        """Index of the first glob that fits each whole text, or -1."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        offsets = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
        state = np.tile(self._start, (len(texts), 1))
        live = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for i, n in enumerate(live):
            # Only texts longer than i still move; order keeps them in front.
            byte = data[offsets[order[:n]] + i]
            old = state[:n]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self._enter[byte]) | (old & self._stay[byte])
        accepted = state & self._final
        result = np.full(len(texts), -1, np.int64)
        for word in range(self.words - 1, -1, -1):
            hit = np.flatnonzero(accepted[:, word])
            low = accepted[hit, word] & (~accepted[hit, word] + np.uint64(1))
            state_bit = 64 * word + np.log2(low.astype(np.float64)).astype(np.int64)
            result[order[hit]] = np.searchsorted(self._ends, state_bit)
        return result


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A to Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """``pages`` (with column ``url``) plus host, path, rule and verdict.

    The longest fitting rule decides; without one the rule is null and the verdict is ``default``.
    A null url, or one without ``://``, has an empty host and path. Other columns pass through;
    host, path, rule and verdict replace columns of those names.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton([r.glob for r in ranked])

    @F.pandas_udf("int")
    def winner(address: pd.Series) -> pd.Series:
        return pd.Series(automaton.match([a.encode() for a in address]))

    judged = (pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
              .withColumn("__rule", winner(F.concat(F.lit("."), "host", "path"))))
    names = F.array(*[F.lit(r.name) for r in ranked]) if ranked else F.array().cast("array<string>")
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked]) if ranked else F.array().cast("array<string>")
    fits = F.col("__rule") >= 0
    return (judged.withColumn("rule", F.when(fits, F.get(names, F.col("__rule"))))
            .withColumn("verdict", F.when(fits, F.get(verdicts, F.col("__rule"))).otherwise(F.lit(default)))
            .drop("__rule"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path with the rule that decides whether it may be used."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
