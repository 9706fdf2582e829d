"""Landing CSV: parsing, rejection reasons, line numbers and folder ingest."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from changelane.sources.seeds import SeedError, load_seed
from changelane.sources.tables import Warehouse

# Made-up landing files for the test, including deliberately broken lines.
FILES = {
    "things/things_1.csv": [
        '"_offset","id","name"',
        '"1","a","plain"',
        '"2","b",""',
        '"3","c","x, y"',
        '"4","d","say ""hi"""',
        '"5",,"null id"',
        '"6","e"',
        '"7","f","g","h"',
        '"8","g","' + "z" * 501 + '"',
        '"9","h","unterminated',
        "",
    ],
    "things/things_2.csv": ['"_offset","id","name"'],
    "loose.csv": ['"a"', '"1"'],
    "things/readme.txt": ["not data"],
}


def write_files(root):
    for rel, lines in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def write(root, files, end="\n"):
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(end.join(lines) + end)


def stored(store, table="p"):
    return sorted((tuple(r) for r in store.table(table).collect()), key=str)


# Made-up deliveries; the second one has its columns in another order.
DELIVERIES = {
    "p/p_1.csv": ["id,name", "1,ann", "1,ann", "2"],
    "q/q_1.csv": ["id", "7"],
    "p/p_2.csv": ["name,id", "bob,2"],
    "p/p_3.csv": ["id,name", "3,cy"],
}
ALL = [("1", "ann"), ("1", "ann"), ("2", "bob"), ("3", "cy")]


def test_a_seed_loads_whole_or_not_at_all(spark):
    root = tempfile.mkdtemp(prefix="seed-")
    wh = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="wh-"), "w"))
    long = "x" * 2_000
    write(root, {"s.csv": ["name,n", f'"a, ""b""",1', "", f" {long},", ',"-3"']}, "\r\n")
    table = load_seed(wh, root, "s.csv", "s", {"n": "int"})
    rows = {('a, "b"', 1), (f" {long}", None), (None, -3)}
    assert set(map(tuple, table.collect())) == rows and dict(table.dtypes) == {"name": "string", "n": "int"}
    for bad in (["name,n", "a,1", "b,two"], ["name,n", "a,1", "b"], ["name,n", 'a"b,1'], ["n,n", "1,2"], ["name,m", "a,1"], []):
        write(root, {"s.csv": bad})
        with pytest.raises(SeedError):
            load_seed(wh, root, "s.csv", "s", {"n": "int"})
        assert set(map(tuple, wh.table("s").collect())) == rows
    write(root, {"s.csv": ["n,name", "5,z"]})
    load_seed(wh, root, "s.csv", "s", {"n": "int"})
    assert wh.table("s").where(F.col("n") == 5).count() == 1 == wh.table("s").count()
