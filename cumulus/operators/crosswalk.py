"""Maps misspelt place names to those of a trusted table.

Places that differ in nothing but letter case, white space or Unicode form
are joined directly. Other names match if few letters differ, for their
length. Comparing all with all would grow with the square of their number,
so each name gets marks of which two matching names always share one, and
only names with a common mark are compared. A known name is cut into one part
more than letters may differ: one part is then the same in both names, at
nearly the same position, and with the name's length it is a mark. Very long
names would have too many positions. Their marks are their rarest pairs of
neighbouring letters, as many as misspellings can alter and one more.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.operators.quality import normalized_name_udf

TOLERANCE = 5  # one letter in five of the longer name may differ
COMMON_PAIRS = 2000
LONG_NAME = 40
SHARES = 8


def common_pairs(names: DataFrame) -> list[str]:
    """The most frequent pairs of neighbouring letters in the column `name`, most frequent last."""
    pairs = names.select(F.explode(F.expr("transform(sequence(1, greatest(length(name) - 1, 1)), i -> substring(name, i, 2))")).alias("pair"))
    rows = pairs.groupBy("pair").count().orderBy(F.desc("count"), "pair").limit(COMMON_PAIRS).collect()
    return [r.pair for r in reversed(rows)]


def parts_of(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and end of `edits` + 1 parts of a name of this length."""
    return [(length * i // (edits + 1), length * (i + 1) // (edits + 1)) for i in range(edits + 1)]


def known_marks(name: str) -> list[str]:
    """Marks of a known name: its parts, for every number of letters that may differ in names of similar length."""
    size = len(name)
    return [f"{size} {edits} {i} {name[a:b]}" for edits in range(size // 5, size // 4 + 1) for i, (a, b) in enumerate(parts_of(size, edits))]


def used_marks(name: str) -> list[str]:
    """Marks that known names of up to LONG_NAME letters have if they match this one.

    Letters added or dropped before a part move it; those behind it must make up for the rest of the difference in length.
    """
    size, found = len(name), set()
    for other in range((4 * size + 4) // 5, min(5 * size // 4, LONG_NAME) + 1):
        edits, longer = max(size, other) // 5, size - other
        for i, (a, b) in enumerate(parts_of(other, edits)):
            for k in range(-((edits - longer) // 2), (edits + longer) // 2 + 1):
                if a + k >= 0 and b + k <= size:
                    found.add(f"{other} {edits} {i} {name[a + k:b + k]}")
    return sorted(found)


def per_name(marks: Callable[[str], list[str]]):
    """A function of one name as a function of a column."""
    return F.pandas_udf(lambda names: names.map(marks), "array<string>")


def marks_udfs(known: DataFrame) -> tuple:
    """Marks of the known names (column `name`) and marks of names to be matched with them, as two functions."""
    rank = {pair: i for i, pair in enumerate(common_pairs(known.filter(F.length("name") > LONG_NAME)))}

    def rare_pairs(name: str) -> list[str]:
        seen, numbered = Counter(), []
        for pair in map("".join, zip(name, name[1:])):
            seen[pair] += 1
            numbered.append((rank.get(pair, -1), pair, seen[pair]))
        return [f"{pair}{times}" for _, pair, times in sorted(numbered)[:2 * (len(name) // 4) + 1]]  # a changed letter alters two pairs

    def of_known(name: str) -> list[str]:
        return rare_pairs(name) if len(name) > LONG_NAME else known_marks(name)

    def of_used(name: str) -> list[str]:
        return used_marks(name) + (rare_pairs(name) if 5 * len(name) // 4 > LONG_NAME else [])

    return tuple(map(per_name, (of_known, of_used)))


def alike(a: str, b: str) -> Column:
    """Whether at most a fifth of the letters of the longer name differ."""
    return TOLERANCE * F.levenshtein(a, b) <= F.greatest(F.length(a), F.length(b))


def place_crosswalk(known: DataFrame, used: DataFrame) -> DataFrame:
    """(source, country, province, rows, confirmed_country, confirmed_province, distance) of used places that `known` lacks.

    `known` has (country, province), `used` also a source. Each missing
    place maps to the known one with the fewest different letters, of equal
    ones the first by name; or to nulls if none is alike in both names.
    Letter case, white space and Unicode form make no difference.
    """
    normal = normalized_name_udf()
    known = known.select("country", "province").distinct()
    missing = (used.groupBy("source", "country", "province").agg(F.count(F.lit(1)).alias("rows"))
               .join(known, ["country", "province"], "left_anti"))
    right = known.select(normal("country").alias("known_country"), normal("province").alias("known_province"),
                         F.col("country").alias("confirmed_country"), F.col("province").alias("confirmed_province"))
    left = missing.select("country", "province").distinct().withColumns({"c": normal("country"), "p": normal("province")})
    first = F.min(F.struct("distance", "confirmed_country", "confirmed_province")).alias("best")
    same = (left.join(right, (F.col("c") == F.col("known_country")) & (F.col("p") == F.col("known_province")))
            .withColumn("distance", F.lit(0)).groupBy("country", "province").agg(first))
    # Of the others, countries are matched first, each spelling once; then provinces within matching countries.
    left = left.join(same, ["country", "province"], "left_anti")
    known_country, used_country = marks_udfs(right.select(F.col("known_country").alias("name")).distinct())
    known_province, used_province = marks_udfs(right.select(F.col("known_province").alias("name")).distinct())
    # The marks are few bytes but much work, so they are dealt over all cores; those of a common mark over SHARES tasks.
    tasks = 4 * known.sparkSession.sparkContext.defaultParallelism
    asked = left.select("c").distinct().select("c", F.explode(used_country("c")).alias("mark")).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    offered = (right.select("known_country").distinct().withColumn("mark", F.explode(known_country("known_country")))
               .withColumn("share", F.pmod(F.xxhash64("known_country"), F.lit(SHARES)).cast("int")))
    countries = (asked.repartition(tasks, "mark", "share").join(offered.repartition(tasks, "mark", "share"), ["mark", "share"])
                 .filter(alike("c", "known_country")).select("c", "known_country").distinct())
    pairs = (left.withColumn("mark", F.explode(used_province("p"))).join(countries, "c").repartition(tasks, "known_country", "mark")
             .join(right.withColumn("mark", F.explode(known_province("known_province"))).repartition(tasks, "known_country", "mark"), ["known_country", "mark"])
             .filter(alike("p", "known_province")))
    distance = (F.levenshtein("c", "known_country") + F.levenshtein("p", "known_province")).alias("distance")
    nearest = pairs.withColumn("distance", distance).groupBy("country", "province").agg(first).unionByName(same).select("country", "province", "best.*")
    return (missing.join(nearest, ["country", "province"], "left")
            .select("source", "country", "province", "rows", "confirmed_country", "confirmed_province", "distance"))
