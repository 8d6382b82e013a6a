"""Allow and block rules for web addresses, found through an index by their rarest literal token.

A rule is a regular expression with the literal tokens that every matching address holds.  Each rule is filed under the
token that is rarest in the addresses at hand.  The tokens of an address fetch the rules filed under them,
and only these run their expression.  The index has a bounded size (it holds the rules, not the pages) and is part of
the plan as a constant, so judging is one pass without a shuffle, all in native expressions.

Edge cases: an address that is null or has no ``://`` has an empty host and path, fits no rule and is allowed; repeated
rows are judged alike; of fitting address rules the longest decides, of equally long ones the last by name.
"""

from __future__ import annotations

import json
import re
import string
import zlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that mark a host as unwanted where they stand between dots or hyphens.
UNWANTED_HOST_WORDS = ("ads", "adult", "bet", "bets", "casino", "pills", "poker", "porn", "spam", "viagra", "xxx")


class Rule(NamedTuple):
    """``name`` is null for a pattern rule, which decides only where no address rule fits."""

    name: str | None
    verdict: str
    pattern: str
    literals: tuple[str, ...]


def tokens(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def address_rule(verdict: str, address: str) -> Rule:
    """A rule for a host with all its subdomains and a path prefix, such as ``example.org/en/``."""
    literal = re.sub(r"([^A-Za-z0-9/])", r"\\\1", address)
    whole = address if not address[-1:].isalnum() else re.sub("[A-Za-z0-9]+$", "", address)
    return Rule(address, verdict, f"^(?:[^/]*\\.)?{literal}", tuple(tokens(whole)))


def host_word_rule(word: str) -> Rule:
    return Rule(None, "block", f"^(?:[^/]*[.-])?{word}(?:[.:/-]|$)", (word,))


def _index(rules: list[Rule], frequency: dict[str, int]) -> tuple[Column, int]:
    """The rules as constant buckets by the checksum of their rarest token, those without a token first; and the number of buckets."""
    slots: list[list[dict]] = [[] for _ in range(2 * len(rules) + 2)]
    for r in rules:
        token = min(r.literals, key=lambda t: (frequency.get(t, 0), t), default=None)
        at = 0 if token is None else 1 + zlib.crc32(token.encode()) % (len(slots) - 1)
        slots[at].append({"token": token, "size": len(r.name or ""), "name": r.name, "verdict": r.verdict, "pattern": r.pattern})
    return F.from_json(F.lit(json.dumps(slots)), "array<array<struct<token:string,size:int,name:string,verdict:string,pattern:string>>>"), len(slots)


def url_verdicts(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` (the pattern rule that decided, if one did) of every page."""
    lower = lambda c: F.translate(c, string.ascii_uppercase, string.ascii_lowercase)
    part = lambda k: F.coalesce(F.regexp_extract("url", "(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    rows = (pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"))
            .select("page_id", lower(part(1)).alias("host"), part(2).alias("path")).withColumn("address", F.concat("host", "path"))
            .withColumn("tokens", F.array_distinct(F.split(lower(F.col("address")), "[^a-z0-9]+"))))
    literals = sorted({t for r in rules for t in r.literals})
    frequency = {r["token"]: r["count"] for r in rows.select(F.explode("tokens").alias("token")).where(F.col("token").isin(literals)).groupBy("token").count().collect()}
    index, n = _index(rules, frequency)
    runs = lambda r: F.regexp_like(F.col("address"), r["pattern"])
    fetched = F.flatten(F.transform("tokens", lambda t: F.filter(F.get(index, (1 + F.crc32(t.cast("binary")) % (n - 1)).cast("int")), lambda r: (r["token"] == t) & runs(r))))
    fitting = F.concat(F.filter(F.get(index, F.lit(0)), runs), fetched)
    return (rows.withColumn("fitting", fitting)
            .withColumn("best", F.array_max(F.transform(F.filter("fitting", lambda r: r["name"].isNotNull()), lambda r: F.struct(r["size"], r["name"], r["verdict"]))))
            .withColumn("pattern", F.array_min(F.transform(F.filter("fitting", lambda r: r["name"].isNull() & (r["verdict"] == "block")), lambda r: r["pattern"])))
            .select("page_id", "host", "path", F.col("best.name").alias("rule"),
                    F.coalesce("best.verdict", F.when(F.col("pattern").isNotNull(), "block").otherwise("allow")).alias("verdict"),
                    F.when(F.col("best").isNull(), F.col("pattern")).alias("pattern")))
