"""Allow or block pages by rules over their URL.

Every rule is a pattern, indexed by its rarest literal token. The tokens of a
URL fetch the rules filed under them, and only those rules' regular
expressions run. A URL is judged once however many pages share it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.licenses import LOWER, UPPER


@dataclass(frozen=True)
class Rule:
    """``host`` with all its subdomains, if the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        """Matches host and path of a URL, strung together; a host holds no slash, so it ends where the path starts."""
        return rf"\A(?:[^/]*\.)?{re.escape(self.host)}{re.escape(self.path)}"

    def tokens(self) -> list[str]:
        return [token for token in self.host.split(".") if token]


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
#: Words in a host that mark unwanted sites where no rule decides.
UNWANTED = ("bets", "casino", "farm", "pills", "spam", "viagra", "xxx")


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """Judge the ``url`` of every page.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``,
    ``rule`` (host and path of the longest fitting rule, else NULL) and
    ``verdict``: the rule's, else ``block`` if the host holds an unwanted word
    and ``allow`` if not. URLs that are NULL or without ``://`` have an empty
    host and path and fit no rule.
    """
    used = Counter(token for rule in rules for token in set(rule.tokens()))
    rarest = {rule: min(rule.tokens(), key=lambda t: (used[t], -len(t), t)) for rule in rules}
    filed = [F.struct(F.lit(rarest[r]).alias("token"), F.lit(r.pattern).alias("pattern"), F.lit(r.name).alias("rule"),
                      F.lit(r.verdict).alias("rule_verdict")) for r in rules]
    index = pages.sparkSession.range(1).select(F.inline(F.array(*filed)))
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = F.array(*[F.lit(t) for t in sorted(set(rarest.values()))])
    # Tokens without rules are dropped before rows are made of them.
    asked = urls.filter("host <> ''").select("host", "path").distinct() \
        .select("host", "path", F.explode(F.array_intersect(F.split("host", r"\."), known)).alias("token"))
    # The index has one row per rule of this call's argument.
    decided = asked.join(F.broadcast(index), "token").filter(F.regexp_like(F.concat("host", "path"), F.col("pattern"))) \
        .groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("long"), "rule", "rule_verdict")).alias("best"))
    words = F.split("host", r"[^a-z0-9]+")
    otherwise = F.when(F.arrays_overlap(words, F.array(*map(F.lit, unwanted))), "block").otherwise("allow")
    return urls.join(decided, ["host", "path"], "left") \
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                F.coalesce("best.rule_verdict", otherwise).alias("verdict"))
