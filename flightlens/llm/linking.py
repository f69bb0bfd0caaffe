"""Groups of similar token sets, found from inverted lists and confirmed on the full sets.

Similar classes of texts meet in a known number of lists under every order of tokens
(see ``inverted_lists``). Three steps find enough links to join each group, without ever
writing out its pairs:

1. Each class first meets a centre: of the classes in its lists, the one whose values
   most others have, which in a group of near copies is close to the original. This
   settles most of a group in one comparison for each class.
2. Of what still lies in different components, short lists are joined. Pairs that meet
   too rarely under one of the orders go.
3. Long lists are compared as a whole, at the homes of their classes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.graph import components
from flightlens.llm.set_blocks import similar_across
from flightlens.llm.texts import likely_in, written
from flightlens.operators.joins import join_checked

#: Lists in which two similar classes meet at least, unless they have fewer values.
OVERLAP = 4
#: Lists of a class, the longest, in which it looks for its centre.
CENTRE_LISTS = 12
#: Classes in a list from which on it is compared as a whole.
LONG_LIST = 64
#: Bits of a value that stay when its number of holders is put in front.
TAIL = 44
#: -ln of the probability with which a pair at the threshold may be missed.
CERTAINTY = 27.6


def _distance(share: float, expected: float) -> float:
    """How unlikely a share is where another is expected: the exponent of the Chernoff bound, for each draw."""
    return share * math.log(share / expected) + (1 - share) * math.log((1 - share) / (1 - expected))


def least_shared(sample: int, threshold: float) -> int:
    """Tokens that two similar sets share among the first ``sample`` of their union, by the Chernoff bound."""
    for shared in range(math.floor(threshold * sample), 0, -1):
        if sample * _distance(shared / sample, threshold) >= CERTAINTY:
            return shared
    return 1


def most_unlike(bits: int, threshold: float) -> int:
    """Marks out of ``bits`` in which two similar sets differ at most, by the same bound."""
    expected = (1 - threshold) / 2
    return next((n for n in range(math.ceil(expected * bits), bits) if bits * _distance(n / bits, expected) >= CERTAINTY), bits)


def shared_values(kept: int, threshold: float) -> Column:
    """Values that a class of ``size`` tokens shares with any similar one at least, of the first ``kept`` under one order."""
    return F.least(F.ceil(F.col("size") * threshold - 1e-9), F.lit(least_shared(kept, threshold)))


def inverted_lists(samples: DataFrame, needed: Column) -> DataFrame:
    """(value, id, size, enough, weight, long): in which lists a class can be met.

    ``samples`` has id, size, the values in ``kept`` that stand for each class under one order, and its marks, if any.
    A class has at least ``needed`` of them, a number made from its size, in common with any similar one.
    So only the rarest are listed. ``enough`` is the number of lists in which the
    class meets any similar one, ``weight`` tells how widely its values are held, and
    ``long`` whether a list is among the class's longest. Marks are passed on. A listed value has the number of its holders in front, so that it sorts rarest first.
    """
    values = samples.select("id", "size", F.explode("kept").alias("value"))
    common = written(values.groupBy("value").count().filter("count > 1"))
    ranked = (F.shiftleft(F.least("count", F.lit((1 << 19) - 1)), TAIL) + F.col("value").bitwiseAND((1 << TAIL) - 1)).alias("value")
    held = likely_in(values, "value", common).join(common, "value").select("id", "size", ranked)
    found = held.groupBy("id", "size").agg(F.sort_array(F.collect_list("value")).alias("found"))
    needed = needed.cast("int")
    enough = F.least(F.lit(OVERLAP), needed)
    listed = F.slice("found", F.lit(1), F.greatest(F.size("found") - needed + enough, F.lit(0)))
    rows = found.select("id", "size", enough.alias("enough"), listed.alias("listed"))
    if marks := _marks(samples):
        rows = rows.filter(F.size("listed") > 0).join(samples.select("id", "size", *marks), ["id", "size"])
    weight = F.aggregate("listed", F.lit(0).cast("long"), lambda total, v: total + F.shiftright(v, TAIL))
    listed = rows.select(F.posexplode("listed").alias("place", "value"), "id", "size", "enough", *marks, weight.alias("weight"), F.size("listed").alias("n"))
    return listed.select("value", "id", "size", "enough", *marks, "weight", (F.col("place") >= F.col("n") - CENTRE_LISTS).alias("long"))


def _fits(size: Column, other: Column, threshold: float) -> Column:
    """Whether sets of these sizes can be similar."""
    return (size >= threshold * other - 1e-9) & (other >= threshold * size - 1e-9)


def _marks(frame: DataFrame) -> list[str]:
    """Columns of 64 bits each that tell unlike sets apart (see ``set_blocks.marks``); a frame may have none."""
    return [c for c in frame.columns if c.startswith("mark")]


def _alike(marks: list[str], others: list[str], threshold: float) -> Column:
    """Whether sets with these marks can be similar."""
    unlike = sum((F.bit_count(F.col(a).bitwiseXOR(F.col(b))) for a, b in zip(marks, others, strict=True)), F.lit(0))
    return unlike <= most_unlike(64 * len(marks), threshold) if marks else F.lit(True)


def _met(orders: int) -> list[Column]:
    return [F.col(f"met{i}") for i in range(orders)]


def _meetings(orders: int) -> list[Column]:
    """Number of lists under each order in which two classes meet."""
    return [F.count_if(F.col("order") == i).alias(f"met{i}") for i in range(orders)]


def _to_centres(lists: DataFrame, orders: int, threshold: float) -> DataFrame:
    """(id, home): the centre that each class shares most lists with, if it shares enough.

    Near copies have their longest lists in common, so only these are looked at.
    """
    marks = _marks(lists)
    lists = lists.filter("long")
    centre = F.max_by(F.struct(F.col("id").alias("home"), F.col("size").alias("of"), *[F.col(c).alias(f"of_{c}") for c in marks]), F.struct("weight", "id"))
    centres = lists.groupBy("value", "order").agg(centre.alias("c"), F.count("*").alias("n")).filter("n > 1").select("value", "order", "c.*")
    near = (F.col("id") != F.col("home")) & _fits(F.col("size"), F.col("of"), threshold) & _alike(marks, [f"of_{c}" for c in marks], threshold)
    met = lists.select("value", "order", "id", "size", "enough", *marks).join(centres, ["value", "order"]).filter(near)
    counted = met.groupBy("id", "enough", "home").agg(*_meetings(orders)).filter(F.least("enough", *_met(orders)) == F.col("enough"))
    return counted.groupBy("id").agg(F.max_by("home", F.struct("met0", "home")).alias("home"))


def _short_pairs(open_lists: DataFrame, orders: int, threshold: float) -> DataFrame:
    """(home, id): pairs of different components that meet in enough of the short lists.

    Long lists of the first order bring their classes together by themselves. Where both
    classes are in long lists of a further order, their meetings there aren't counted, so
    that order rules nothing out.
    """
    marks = _marks(open_lists)
    lists = open_lists.filter(F.col("n") <= LONG_LIST)
    left, right = (lists.select("value", "order", *[F.col(c).alias(f"{c}_{end}") for c in ("id", "size", "enough", "component", *marks)]) for end in "ab")
    apart = (F.col("id_a") < F.col("id_b")) & (F.col("component_a") != F.col("component_b"))
    alike = _alike([f"{c}_a" for c in marks], [f"{c}_b" for c in marks], threshold)
    met = left.join(right, ["value", "order"]).filter(apart & _fits(F.col("size_a"), F.col("size_b"), threshold) & alike)
    counted = met.groupBy("id_a", "id_b").agg(F.first(F.least("enough_a", "enough_b")).alias("enough"), *_meetings(orders))
    counted = counted.filter(F.col("met0") >= F.col("enough"))
    for i in range(1, orders):
        wide = written(open_lists.filter((F.col("n") > LONG_LIST) & (F.col("order") == i)).select("id").distinct())
        for end in "ab":
            counted = counted.join(wide.select(F.col("id").alias(f"id_{end}"), F.lit(True).alias(f"wide{i}_{end}")), f"id_{end}", "left")
        counted = counted.filter((F.col(f"met{i}") >= F.col("enough")) | (F.col(f"wide{i}_a") & F.col(f"wide{i}_b")))
    return counted.select(F.col("id_a").alias("home"), F.col("id_b").alias("id"))


def _long_visits(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Homes (home, id) of the classes in long lists, and visits (home, id) that bring all pairs together.

    A class is at home in its longest list. In each list, classes outside its largest
    component visit the homes of all that are in it.
    """
    at_home = written(lists.groupBy("id").agg(F.max_by("value", F.struct("n", "value")).alias("home")))
    main = lists.groupBy("value", "component").count().groupBy("value").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    homes = lists.join(at_home, "id").select("value", "home").distinct()
    outside = lists.join(main, "value").filter("component != main").select("value", "id")
    return at_home.select("home", "id"), outside.join(homes, "value").select("home", "id").distinct()


def _single_homes(visits: DataFrame) -> DataFrame:
    """Rows for comparing each class with the one class that its home is."""
    members = visits.select("home").distinct().select("home", F.col("home").alias("id"), F.lit(False).alias("visitor"))
    return visits.select("home", "id", F.lit(True).alias("visitor")).unionByName(members)


def join_groups(documents: DataFrame, sketched: DataFrame, needed: Column, width: int, threshold: float) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    ``sketched`` has a row for each document, written, with doc_id, class (the name of its
    set), size, id (unique), and columns kept0, kept1 ...: values that stand for the set under
    as many orders, of which similar sets have ``needed`` in common (see ``inverted_lists``). It
    may have mark0, mark1 (see ``set_blocks.marks``). Returns doc_id, n_shingles and component_id.
    """
    orders = sum(c.startswith("kept") for c in sketched.columns)
    drawn = sketched.filter("size > 0")
    # A class goes by the id of its first row: counted ids take far less space than hashes.
    first = F.min_by(F.struct("doc_id", "size", "id"), F.struct(F.col("doc_id").isNull(), "doc_id", "id"))
    known = written(drawn.groupBy("class").agg(first.alias("f")).select("class", "f.*"))
    listed = None
    for order in range(orders):
        # No row repeats, so nothing has to be spread if the classes are too many to broadcast.
        samples = join_checked(drawn.select("size", F.col(f"kept{order}").alias("kept"), "id", *_marks(drawn)), known.select("id"), ["id"], salt_buckets=1)
        own = inverted_lists(samples, needed).withColumn("order", F.lit(order))
        listed = own if listed is None else listed.unionByName(own)
    lists = written(listed)

    def compared(rows: DataFrame, placed: DataFrame | None) -> DataFrame:
        """Links found by the visits in ``rows`` (home, id, visitor)."""
        of = rows.join(known, "id").filter("doc_id is not null")
        of = of.withColumn("component", F.col("id")) if placed is None else of.join(placed, "id", "left").withColumn("component", F.coalesce("component", "id"))
        return written(similar_across(documents, of, width, threshold))

    links = compared(_single_homes(written(_to_centres(lists, orders, threshold))), None)
    placed = written(components(links))
    sides = join_checked(lists.drop("weight", "long"), placed, ["id"], how="left").withColumn("component", F.coalesce("component", "id"))
    several = sides.groupBy("value", "order").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    split = written(several.filter("low != high").select("value", "order", "n"))
    open_lists = written(likely_in(sides, "value", split).join(split, ["value", "order"]))
    short = _single_homes(written(_short_pairs(open_lists, orders, threshold)))
    members, visits = _long_visits(open_lists.filter((F.col("n") > LONG_LIST) & (F.col("order") == 0)))
    long = members.withColumn("visitor", F.lit(False)).unionByName(visits.withColumn("visitor", F.lit(True)))
    links = links.unionByName(compared(short.unionByName(long), placed))

    joined = known.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_class = joined.join(smallest, "component").select("class", "component_id")
    out = sketched.select("doc_id", "class", "size").join(of_class, "class", "left")
    return out.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
