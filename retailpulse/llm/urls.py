"""URL filtering: path rules first, then a Bloom filter cascade over a block list.

A Bloom filter answers "listed" for every listed key and for a few others.  The cascade
removes that error: level 0 encodes the listed keys, level 1 the other keys of the
corpus that level 0 lets through, level 2 the listed keys that level 1 lets through, and
so on until a level lets nothing through.  Over the keys it was built from the answer is
exact, and judging a row takes a few bit tests on one small array per level, no join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.session import cut_lineage

# (verdict, host and path); a rule covers its host, all subdomains and every longer path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# Hosts with one of these words between dots or hyphens make up the default block list.
LISTED_WORDS = ("adult", "ads", "casino", "porn", "spam")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without a ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.substr(F.col(url), at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1), _UPPER, _LOWER)
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2)})


def matching_rule(rules: Sequence[tuple[str, str]], what: int) -> Column:
    """Of the longest rule that fits host and path: its verdict (0) or its text (1)."""
    found = []
    for rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, rest = rule[1].partition("/")
        fits = (F.col("host") == name) | F.endswith(F.col("host"), F.lit(f".{name}"))
        found.append(F.when(fits & F.startswith(F.col("path"), F.lit(slash + rest)), F.lit(rule[what])))
    return F.coalesce(*found, F.lit(None).cast("string"))


class Cascade:
    """Exact membership in a list of keys, for every key of a known universe."""

    def __init__(self, keys: DataFrame, bits_per_key: int = 12, hashes: int = 6,
                 max_filter_mb: int = 64):
        """keys: rows (key string, listed boolean); a key counts as listed if any row says so.

        Each level is one array of at most ``max_filter_mb`` MB, sent to every task; a
        list too long for that (about 45 million keys at the defaults) raises ValueError.
        """
        self.hashes = hashes
        self.levels: list[tuple[DataFrame, int]] = []
        keys = cut_lineage(keys.where("key is not null").groupBy("key").agg(F.max("listed").alias("listed")))
        inside, outside = keys.where("listed").select("key"), keys.where("not listed").select("key")
        while (n := inside.count()) or not self.levels:
            size = max(64, -(-n * bits_per_key // 64) * 64)
            if size > max_filter_mb * 8_000_000:
                raise ValueError(f"{n} keys need a filter of over {max_filter_mb} MB; raise max_filter_mb")
            self.levels.append((cut_lineage(self._bits(inside, size, len(self.levels))), size))
            # What this level wrongly lets through is what the next one encodes.
            inside, outside = cut_lineage(outside.where(self._passes(len(self.levels) - 1))), inside

    def _places(self, level: int, size: int) -> list[Column]:
        return [F.pmod(F.xxhash64("key", F.lit(level), F.lit(i)), F.lit(size)) for i in range(self.hashes)]

    def _bits(self, keys: DataFrame, size: int, level: int) -> DataFrame:
        """One row with the level's bits, 64 to an array element."""
        at = F.explode(F.array(*self._places(level, size))).alias("at")
        on = keys.select(at).selectExpr("at div 64 as word", "shiftleft(1L, cast(at % 64 as int)) as bits")
        off = keys.sparkSession.range(size // 64).selectExpr("id as word", "0L as bits")
        words = on.unionByName(off).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        return words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits"))

    def _passes(self, level: int) -> Column:
        frame, size = self.levels[level]
        bits, passes = frame.scalar(), F.lit(True)
        for at in self._places(level, size):
            word = F.get(bits, (at / 64).cast("int"))
            passes &= F.getbit(word, (at % 64).cast("int")) == 1
        return passes

    def contains(self) -> Column:
        """Whether column ``key`` is listed: decided by the first level that lacks it."""
        last = len(self.levels) - 1
        answer = F.lit(last % 2 == 0)
        for level in range(last, -1, -1):
            answer = F.when(~self._passes(level), F.lit(level % 2 == 1)).otherwise(answer)
        return answer


def judge_urls(pages: DataFrame, listed_hosts: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    listed_hosts: one string column of hosts to block.  The longest fitting rule decides;
    without one, a page is blocked if its host is listed.  Null or malformed urls have an
    empty host and are allowed unless the empty host is listed.  Repeated rows are judged
    each; other columns of ``pages`` are not looked at.
    """
    pages = with_host_and_path(pages.select("page_id", "url"))
    universe = pages.select(F.col("host").alias("key"), F.lit(False).alias("listed"))
    listed = listed_hosts.toDF("key").withColumn("listed", F.lit(True))
    cascade = Cascade(universe.unionByName(listed))
    verdict = F.when(cascade.contains(), "block").otherwise("allow")
    return (pages.withColumns({"key": F.col("host"), "rule": matching_rule(rules, 1)})
            .select("page_id", "host", "path", "rule",
                    F.coalesce(matching_rule(rules, 0), verdict).alias("verdict")))


def page_url_verdicts(spark: SparkSession, root: str, listed_words: Sequence[str] = LISTED_WORDS) -> DataFrame:
    """Judge every url of ``pages``; hosts named after ``listed_words`` form the block list."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    hosts = with_host_and_path(pages.select("url")).select("host")
    listed = hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, listed_words))))
    return judge_urls(pages, listed.distinct())
