"""Which web addresses to take: a few rules first, then a list of blocked addresses of any length.

A list of blocked addresses can be far longer than what a task may hold, and
nearly all pages are not on it.  So the list is first reduced to a blocked
Bloom filter: a table of blocks with 256 bits each, in which every address
sets one bit in each of the four words of one block.  The filter has at most
``BLOCKS`` rows however long the list is, so it can be broadcast, and an
address costs one look-up.  Only addresses that the filter lets through are
joined with the list itself, which removes the false positives; a list that
overfills the filter makes that join larger, never the result wrong.

Everything is a column expression or a join, so Spark runs it without Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most rows of the filter; about 80 MB when all are in use, which 16 million addresses do at 0.3 per cent false positives.
BLOCKS = 1 << 20
WORDS = 4

#: Query parameters that say where a visitor came from, not what the page is.
TRACKING = "^(utm_[^=]*|gclid|fbclid|ref)(=|$)"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case (A-Z only); empty without ``://`` or for null."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What stands between the host and a query or fragment."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)(?:\?([^#]*))?", group), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for all addresses of a page: no scheme, ``www.``, usual port, final slash, fragment or tracking parameter.

    Null where there is no host.
    """
    host = F.regexp_replace(host_of(url), r"^www\.|\.?(:80|:443)?$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(_part(url, 3), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    address = F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(host != "", address)


def _place(address: Column) -> list[Column]:
    """The block of an address and its bit in each of the block's words."""
    bits = F.xxhash64(address, F.lit(1))
    # F.shiftleft takes constant distances only, the SQL function also columns.
    return [F.pmod(F.xxhash64(address), F.lit(BLOCKS)).alias("block"),
            *[F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(bits, 6 * k).bitwiseAND(63).cast("int")).alias(f"bit{k}")
              for k in range(WORDS)]]


def bloom_filter(addresses: DataFrame, address: str = "address") -> DataFrame:
    """``block, word0 ... word3`` of the blocked Bloom filter that holds ``addresses``; at most ``BLOCKS`` rows."""
    return (addresses.select(*_place(F.col(address))).groupBy("block")
            .agg(*[F.bit_or(f"bit{k}").alias(f"word{k}") for k in range(WORDS)]))


def possible(pages: DataFrame, blocks: DataFrame, address: str = "address") -> DataFrame:
    """``pages`` with ``possible``: whether the filter may hold the row's address."""
    placed = pages.select("*", *_place(F.col(address)))
    found = placed.join(F.broadcast(blocks), "block", "left")
    hit = F.lit(True)
    for k in range(WORDS):
        hit = hit & (F.col(f"word{k}").bitwiseAND(F.col(f"bit{k}")) != 0)
    return found.select(*pages.columns, F.coalesce(hit, F.lit(False)).alias("possible"))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits, as a struct ``rule, verdict``; null if none does.

    A rule holds for its host and all subdomains, for paths that start with its own.
    Of rules of one length, that with the longer host goes first.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), len(r[1]))):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = (), url: str = "url") -> DataFrame:
    """Each row of ``pages`` as ``row``, with ``host, path, address, rule, verdict``.

    ``verdict`` is that of the fitting rule; without one, ``block`` if the
    page's canonical address is that of any row of ``listed``, else ``allow``.
    Both tables hold their addresses in column ``url``.

    Rules are few and part of the plan.  Null, empty and malformed addresses
    have an empty host, fit no rule and are allowed; on the list they block
    nothing.  Repeated rows are judged one by one, repeated list entries count
    once, and an empty list blocks nothing.  Other columns, whatever their
    names, stay inside ``row``.
    """
    listed = listed.select(canonical(F.col(url)).alias("address")).where("address IS NOT NULL").distinct()
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"))
    address = F.col("row")[url]
    rows = rows.select("row", host_of(address).alias("host"), path_of(address).alias("path"), canonical(address).alias("address"))
    rows = possible(rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)), bloom_filter(listed))
    # Rows that are surely not listed never move; the others are matched with the list itself.
    clear = rows.where("NOT possible").withColumn("listed", F.lit(False))
    hits = (rows.where("possible").join(listed.withColumn("listed", F.lit(True)).hint("shuffle_hash"), "address", "left")
            .withColumn("listed", F.coalesce("listed", F.lit(False))))
    return clear.unionByName(hits).select("row", "host", "path", "address", F.col("fit.rule").alias("rule"),
                                          F.coalesce("fit.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
