"""Search paging and ranking against brute-force Python on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
import re
from pathlib import Path

from pyspark.sql import functions as F
from flightlens.operators.ranking import global_positions, grouped_positions
from flightlens.session import checkpoint_root


def toks(text):
    return {t for t in re.split(r"[^\w]+|_", (text or "").lower()) if t}


def make_flights(spark, n=400, seed=3):
    # Made-up flights for the test, with nulls and exact copies.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append((rnd.choice(["AA", "B6", "DL"]), f"2016-01-0{rnd.randint(1, 4)}",
                     rnd.choice(["ATL", "JFK", "SFO", "LAX"]), rnd.choice(["ORD", "SEA", "BOS"]),
                     rnd.choice(["N1", "N2", None]), str(rnd.randint(1, 30)),
                     rnd.choice([None, "0900", "1000", "1100"]), rnd.choice(["0800", "0900"]),
                     rnd.choice([None, "1200"]), float(rnd.randint(-5, 5)), float(rnd.randint(-5, 5))))
    rows += rows[:20]  # exact copies
    schema = ("Carrier string, FlightDate string, Origin string, Dest string, TailNum string, FlightNum string, "
              "DepTime string, CRSDepTime string, ArrTime string, DepDelay double, ArrDelay double")
    return spark.createDataFrame(rows, schema)


def make_searches(spark):
    # Made-up searches for the test: lower case, several words, blanks, no date, past the end.
    rows = [(1, "aa", None, None, None, None, None, 0), (2, "AA b6", "2016-01-02", None, None, None, None, 15),
            (3, None, None, "atl", "sea", None, None, 0), (4, None, None, None, None, "n1", "7", 0),
            (5, None, None, None, None, None, None, 30), (6, "", "  ", None, None, None, None, 0),
            (7, "zz", None, None, None, None, None, 0), (8, None, "not a date", None, None, None, None, 0),
            (9, "DL", None, None, None, None, None, 1000)]
    return spark.createDataFrame(rows, "search_id long, Carrier string, FlightDate string, Origin string, "
                                       "Dest string, TailNum string, FlightNum string, start int")


def brute_matches(flights, s):
    out = []
    for f in flights:
        ok = True
        for field in ["Carrier", "Origin", "Dest", "TailNum", "FlightNum"]:
            want = toks(s[field])
            if want and not (want & toks(f[field])):
                ok = False
        if toks(s["FlightDate"]):
            ok = ok and (s["FlightDate"] or "").strip() == f["FlightDate"]
        if ok:
            out.append(f)
    return out


def order_key(f):
    def k(v):
        return (v is None, v if v is not None else "")
    return (k(f["FlightDate"]), k(f["DepTime"]), k(f["Carrier"]), k(f["FlightNum"]), k(f["Origin"]),
            k(f["Dest"]), k(f["TailNum"]), k(f["CRSDepTime"]), k(f["ArrTime"]), k(f["DepDelay"]),
            k(f["ArrDelay"]))


def written_bytes(spark, run):
    """Bytes that ``run`` leaves in the checkpoint folder."""
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = {p for p in root.rglob("*") if p.is_file()}
    kept = run()
    return sum(p.stat().st_size for p in root.rglob("*") if p.is_file() and p not in before), kept


def test_grouped_positions_equal_a_window(spark):
    from pyspark.sql import Window
    rnd = random.Random(8)
    # One group holds most rows, as a hot key would.
    df = spark.createDataFrame([(0 if rnd.random() < 0.7 else rnd.randint(1, 5), rnd.randint(0, 99), i)
                                for i in range(3000)], "g int, v int, id int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = grouped_positions(df, ["g"], order, partitions=7).select("g", "id", "position")
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order))) \
        .select("g", "id", "position")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_global_positions_number_rows_in_order(spark):
    rnd = random.Random(9)
    df = spark.createDataFrame([(rnd.randint(0, 100), i) for i in range(500)], "v int, id int")
    got = global_positions(df, [F.col("v").desc(), F.col("id").asc()], partitions=5).collect()
    ordered = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in ordered] == list(range(1, 501))
    assert [(r["v"], r["id"]) for r in ordered] == sorted(((r["v"], r["id"]) for r in got),
                                                          key=lambda t: (-t[0], t[1]))
