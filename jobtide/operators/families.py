"""Families of nearly equal texts, at a cost in proportion to their members.

Texts are compared as sets of three-word shingles.  Equal sets are one text.
The others are dealt into buckets by bands of MinHash values, but within a
bucket only one text, the centre, is compared with the rest:

* texts that are copies of the centre are linked to it;
* those close to the centre (half the allowed difference) are done, since
  whatever is that close to them is linked to the centre as well;
* the rest is dealt anew by one more MinHash value and gets new centres, as
  long as some text in the bucket has no link yet.

So groups shrink from round to round, and a family of n texts takes about n
comparisons for each band instead of n squared.  Every link is verified with the
exact Jaccard similarity.  Families are what the links connect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import alnum_tokens
from jobtide.operators.components import components
from jobtide.operators.similarity import jaccard, minhash, shingles
from jobtide.sinks.files import stored

BANDS, ROWS = 20, 5


def copy_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` between rows of ``sets`` (``name``, ``items``, ``signature``) that are copies."""
    done = (1 + threshold) / 2
    start = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                        lambda i: F.struct(i.alias("band"), F.xxhash64(F.slice("signature", i * ROWS + 1, ROWS), i)
                                           .alias("bucket")))
    members = (sets.select("name", F.explode(start).alias("b"))
               .select("name", "b.band", "b.bucket", F.lit(False).alias("linked")))
    links = []
    while True:
        # a text without a link comes first; if the first one has a link, so have all
        centre = F.min(F.struct("linked", "name"))
        centres = (members.groupBy("bucket").agg(centre.alias("c"), F.count("*").alias("n"))
                   .where("n > 1 and not c.linked").select("bucket", F.col("c.name").alias("centre")))
        asked = stored(members.join(centres, "bucket").where("name != centre"), "family-asked")
        pairs = (asked.select("name", "centre").distinct()
                 .join(sets.select("name", F.col("items").alias("own")), "name")
                 .join(sets.select(F.col("name").alias("centre"), "items"), "centre"))
        judged = stored(pairs.select("name", "centre", jaccard(F.col("own"), F.col("items")).alias("alike")),
                        "family-judged")
        links.append(judged.where(F.col("alike") >= threshold)
                     .select(F.col("name").alias("a"), F.col("centre").alias("b")))
        more = F.element_at("signature", ((F.col("band") + 1) * ROWS + len(links)) % (BANDS * ROWS) + 1)
        members = (asked.join(judged.where(F.col("alike") < done), ["name", "centre"])
                   .join(sets.select("name", "signature"), "name")
                   .select("name", "band", F.xxhash64("bucket", more).alias("bucket"),
                           (F.col("linked") | (F.col("alike") >= threshold)).alias("linked")))
        members = stored(members, "family-left")
        if members.isEmpty():
            break
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found


def with_families(docs: DataFrame, text: str, threshold: float = 0.8) -> DataFrame:
    """Add ``family``, equal for texts connected by copies with a Jaccard similarity of ``threshold`` or more.

    It is null for texts that are null or have fewer than three words.  Case
    and what separates words don't matter.  Pairs halfway between the threshold
    and equality are found with a probability above 0.999, others a little less
    often, unless other texts connect them.
    """
    words = docs.withColumn("__words", alnum_tokens(F.col(text))).drop(text)
    hashed = F.array_sort(F.transform(shingles(F.col("__words")), lambda s: F.xxhash64(s)))
    made = words.withColumn("__items", hashed).drop("__words")
    name = F.when(F.col("__items").isNotNull(), F.struct(F.xxhash64("__items").alias("h"),
                                                         F.xxhash64(F.lit(1), F.col("__items")).alias("g")))
    made = stored(made.withColumn("__name", name), "family-texts")
    sets = (made.where("__name is not null").select(F.col("__name").alias("name"), F.col("__items").alias("items"))
            .dropDuplicates(["name"]))
    sets = stored(sets.withColumn("signature", minhash(F.col("items"), BANDS * ROWS)), "family-sets")
    smallest = components(copy_links(sets, threshold)).select(F.col("a").alias("__name"), F.col("b").alias("__first"))
    return (made.drop("__items").join(smallest, "__name", "left")
            .withColumn("family", F.coalesce("__first", "__name")).drop("__name", "__first"))
