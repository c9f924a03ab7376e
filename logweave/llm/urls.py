"""Judge page addresses by rules and by an exact block list held in cascades of Bloom filters.

All hosts of the corpus are known, so a list of blocked hosts can be kept
exactly in few bits: a first filter encodes the blocked hosts, a second the
other hosts that the first lets through by mistake, a third the blocked
hosts that the second lets through, and so on until no mistake is left.
Hosts are dealt into shards of about a thousand; a page meets only the small
cascade of its shard, never the list itself.  Everything is a column expression.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.pii import let
from logweave.sources.tables import read_table

HOSTS_PER_SHARD = 1000
HASHES = 3
BITS_PER_HOST = 5

#: More levels than any cascade needs: each level passes about one in seven of the hosts it does not encode.
MOST_LEVELS = 64

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))

#: Words in any label of a host that put it on the block list.
BLOCKED_WORDS = ("adult", "casino", "pills", "porn", "viagra", "xxx")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty for nulls and texts without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*+)([^?#]*+)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def bit_places(host: Column, level: Column, bits: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(host, level, F.lit(i)), bits) for i in range(HASHES)]


def passes(host: Column, level: Column, words: Column) -> Column:
    """Whether a filter, an array of 64-bit words, holds all bits of a host."""
    found = F.lit(True)
    for place in bit_places(host, level, F.size(words).cast("long") * 64):
        word = F.get(words, F.floor(place / 64).cast("int"))
        found = found & (F.call_function("getbit", word, (place % 64).cast("int")) == 1)
    return found


def make_filter(hosts: Column, level: Column) -> Column:
    """A filter that passes all given hosts."""
    n = F.ceil(F.size(hosts) * BITS_PER_HOST / 64).cast("int")
    places = F.flatten(F.transform(hosts, lambda h: F.array(*bit_places(h, level, n.cast("long") * 64))))
    return let(places, lambda p: F.transform(F.sequence(F.lit(0), n - 1), lambda word: F.aggregate(
        F.filter(p, lambda x: F.floor(x / 64) == word), F.lit(0).cast("long"),
        lambda bits, x: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), (x % 64).cast("int"))))))


def cascade(blocked: Column, other: Column) -> Column:
    """Levels of filters that tell the blocked hosts from the others without a mistake."""
    def add_level(state: Column, level: Column) -> Column:
        def extended(words: Column) -> Column:
            mistakes = F.filter(state["out"], lambda h: passes(h, level, words))
            return F.struct(F.concat(state["levels"], F.array(words)).alias("levels"), mistakes.alias("into"),
                            state["into"].alias("out"))

        return F.when(F.size(state["into"]) == 0, state).otherwise(let(make_filter(state["into"], level), extended))

    begin = F.struct(F.array().cast("array<array<bigint>>").alias("levels"), blocked.alias("into"), other.alias("out"))
    unfinished = F.raise_error(F.lit("a cascade needs more levels than allowed")).cast("array<array<bigint>>")
    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_LEVELS)), begin, add_level,
                       lambda state: F.when(F.size(state["into"]) == 0, state["levels"]).otherwise(unfinished))


def is_listed(host: Column, levels: Column) -> Column:
    """Hosts of the block list stop after an odd number of levels."""
    held = F.transform(levels, lambda words, i: passes(host, i + 1, words))
    passed = let(F.array_position(held, False), lambda p: F.when(p == 0, F.size(levels)).otherwise(p - 1))
    return F.coalesce(passed, F.lit(0)) % 2 == 1


def shard(host: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(host), F.lit(shards))


def build_cascades(hosts: DataFrame, shards: int) -> DataFrame:
    """One cascade per shard from all distinct hosts and whether each is blocked: ``host, blocked``."""
    pick = lambda wanted: F.collect_list(F.when(F.col("blocked") == wanted, F.col("host")))
    return (hosts.groupBy(shard(F.col("host"), shards).alias("shard"))
            .agg(F.array_sort(pick(True)).alias("blocked"), F.array_sort(pick(False)).alias("other"))
            .where(F.size("blocked") > 0)
            .select("shard", cascade(F.col("blocked"), F.col("other")).alias("levels")))


def has_blocked_word(host: Column) -> Column:
    """Whether any label of the host holds a blocked word."""
    return host.rlike("|".join(BLOCKED_WORDS))


def mark_blocked(hosts: DataFrame, block_list: DataFrame | None) -> DataFrame:
    """Add to distinct hosts whether each is on the list, or without a list, whether it holds a blocked word."""
    if block_list is None:
        return hosts.withColumn("blocked", has_blocked_word(F.col("host")))
    listed = block_list.select(F.translate("host", UPPER, LOWER).alias("host"), F.lit(True).alias("listed")).distinct()
    return hosts.join(listed, "host", "left").select("host", F.coalesce("listed", F.lit(False)).alias("blocked"))


def judge_urls(df: DataFrame, url_column: str, rules: tuple[Rule, ...] = RULES,
               block_list: DataFrame | None = None) -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row.

    A rule fits its host and all subdomains where the path starts with the rule's; the longest wins.
    Without a rule, hosts on the block list are blocked and all others allowed.  ``block_list`` has a
    column ``host`` of exact names in any case; by default, hosts with a word of ``BLOCKED_WORDS`` are
    on the list.  Null addresses and those without ``://`` have an empty host and path and are allowed.
    Columns of these four names are replaced.
    """
    host, path = host_and_path(F.col(url_column))
    pages = df.withColumn("host", host).withColumn("path", path)
    hosts = pages.select("host").distinct()
    shards = hosts.count() // HOSTS_PER_SHARD + 1
    cascades = build_cascades(mark_blocked(hosts, block_list), shards)
    rule, verdict = F.lit(None).cast("string"), None
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule = F.when(fits, F.lit(r.host + r.path)).otherwise(rule)
        verdict = F.when(fits, F.lit(r.verdict)) if verdict is None else F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    listed = F.when(is_listed(F.col("host"), F.col("_levels")), "block").otherwise("allow")
    met = pages.withColumn("_shard", shard(F.col("host"), shards)).join(
        cascades.select(F.col("shard").alias("_shard"), F.col("levels").alias("_levels")), "_shard", "left")
    judged = met.withColumn("rule", rule).withColumn("verdict", F.coalesce(verdict, listed))
    return judged.drop("_shard", "_levels")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict for the address of every page."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), "url").drop("url")
