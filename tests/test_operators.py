"""Generic operators against brute-force versions on generated inputs."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from innsight.operators.components import connected_components
from innsight.operators.dedupe import keep_first, keep_last
from innsight.operators.intervals import overlapping_pairs
from innsight.operators.ranking import number_rows

BASE = dt.datetime(2024, 1, 1)

interval = st.tuples(
    st.sampled_from(["R1", "R2", None]),
    st.sampled_from(["B1", "B2", "B3", "B4", "B5"]),
    st.one_of(st.none(), st.integers(0, 60)),
    st.integers(0, 40),
    st.integers(0, 20),
)


def as_rows(items):
    rows = []
    for room, booking, start_day, length, hour in items:
        start = None if start_day is None else BASE + dt.timedelta(days=start_day, hours=hour)
        end = None if start is None else start + dt.timedelta(days=length, hours=(hour * 7) % 11)
        rows.append((room, booking, start, end))
    return rows


def brute_pairs(rows):
    out = []
    for ra in rows:
        for rb in rows:
            if None in ra or None in rb:
                continue
            if ra[0] == rb[0] and ra[1] < rb[1] and ra[2] < rb[3] and ra[3] > rb[2]:
                out.append((ra[0], ra[1], rb[1], max(ra[2], rb[2]), min(ra[3], rb[3])))
    return sorted(out, key=str)


@settings(max_examples=15, deadline=None)
@given(st.lists(interval, max_size=14))
def test_overlapping_pairs_equals_brute_force(spark, items):
    rows = as_rows(items)
    df = spark.createDataFrame(rows, "room_id string, booking_id string, s timestamp_ntz, e timestamp_ntz")
    for bucket in (1, 7):
        got = sorted(map(tuple, overlapping_pairs(df, "room_id", "booking_id", "s", "e", bucket).collect()), key=str)
        assert got == brute_pairs(rows)


def test_zero_length_inside_and_touching(spark):
    rows = [
        ("R", "A", BASE, BASE + dt.timedelta(days=4)),
        ("R", "B", BASE + dt.timedelta(days=2), BASE + dt.timedelta(days=2)),
        ("R", "C", BASE + dt.timedelta(days=4), BASE + dt.timedelta(days=6)),
        ("R", "A", BASE, BASE + dt.timedelta(days=4)),
    ]
    df = spark.createDataFrame(rows, "room_id string, booking_id string, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r[1], r[2]) for r in overlapping_pairs(df, "room_id", "booking_id", "s", "e").collect())
    assert got == [("A", "B"), ("A", "B")]


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min((m for m in parent if find(m) == find(n))) for n in parent}


def test_connected_components_matches_union_find(spark):
    rng = random.Random(7)
    chain = [(i, i + 1) for i in range(0, 40)]
    rand = [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(60)]
    edges = [e for e in chain + rand if e[0] != e[1]]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_connected_components_on_struct_nodes(spark):
    edges = [(("R", "b"), ("R", "a")), (("R", "c"), ("R", "b")), (("S", "x"), ("S", "y"))]
    df = spark.createDataFrame(edges, "src struct<r:string,b:string>, dst struct<r:string,b:string>")
    got = {tuple(r.node): tuple(r.label) for r in connected_components(df).collect()}
    assert got == {("R", "a"): ("R", "a"), ("R", "b"): ("R", "a"), ("R", "c"): ("R", "a"),
                   ("S", "x"): ("S", "x"), ("S", "y"): ("S", "x")}


def test_number_rows_is_a_global_order(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(50), f"k{rng.randrange(9)}") for _ in range(500)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(7)
    got = number_rows(df, ["a", "b"]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 501))
    assert [(r.a, r.b) for r in got] == sorted(rows)


def test_keep_first_and_last_break_ties_with_null_lowest(spark):
    rows = [("k", 1, None), ("k", 1, "a"), ("k", 0, "z"), ("j", None, "q"), ("j", 5, None)]
    df = spark.createDataFrame(rows, "key string, o int, v string")
    first = {r.key: (r.o, r.v) for r in keep_first(df, ["key"], ["o"]).collect()}
    last = {r.key: (r.o, r.v) for r in keep_last(df, ["key"], ["o"]).collect()}
    assert first == {"k": (0, "z"), "j": (None, "q")}
    assert last == {"k": (1, "a"), "j": (5, None)}
    again = keep_last(keep_last(df, ["key"], ["o"]), ["key"], ["o"])
    assert {r.key: (r.o, r.v) for r in again.collect()} == last
    assert keep_first(df, ["key"], ["o"]).columns == ["key", "o", "v"]
    assert keep_first(df.filter(F.lit(False)), ["key"], ["o"]).count() == 0


def test_left_lookup_keeps_null_keys_and_matches(spark):
    from innsight.operators.joins import left_lookup

    left = spark.createDataFrame(
        [("p1", "b1"), ("p2", None), ("p3", None), ("p4", "b9"), ("p5", "b1")], "pid string, key string"
    )
    right = spark.createDataFrame([("b1", 10), (None, 99)], "key string, total int")
    got = sorted(tuple(r) for r in left_lookup(left, right, "key", spread_by="pid").collect())
    assert got == [("p1", "b1", 10), ("p2", None, None), ("p3", None, None), ("p4", "b9", None), ("p5", "b1", 10)]


def test_materialize_table_replaces_rows_and_keeps_description(spark, scratch):
    from innsight.sources.sinks import Lake, create_layer_schemas, materialize_table

    lake = Lake(scratch, prefix="mt_")
    create_layer_schemas(spark, lake, ["gold"])
    materialize_table(spark.createDataFrame([(1,), (2,)], "a int"), lake, "gold", "t", "Two rows")
    stored = materialize_table(spark.createDataFrame([("x",)], "b string"), lake, "gold", "t", "It's one row")
    assert stored.columns == ["b"] and stored.count() == 1
    assert spark.catalog.getTable(lake.table("gold", "t")).description == "It's one row"
