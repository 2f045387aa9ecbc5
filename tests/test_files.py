"""Named files, XML folders and CSV records: any name and any text come back as they were."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest
from boxtally.session import scratch_path
from boxtally.sources.equations_csv import scan_equations_csv

# Made-up names that file systems, Spark or web addresses treat in a special way.
NAMES = ["with space", "50%", "50%25", "_x", ".x", "a/b", "a:b", "DQ£91", "a+b", "a\\b", "line\nbreak", "[x]*?{y}", "part-0", "file=x", "#1"]


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def visible(folder: str) -> list[str]:
    return sorted(f for f in os.listdir(local(folder)) if not f.endswith(".crc"))


class FailsAt:
    """A file system that can't move anything to one name."""

    def __init__(self, files, name):
        self.files, self.name = files, name

    def __getattr__(self, name):
        return getattr(self.files, name)

    def rename(self, source, target):
        return target.getName() != self.name and self.files.rename(source, target)


class Mounted(FailsAt):
    """A file system that is called mounted or not, and notes the folder that each file comes from."""

    def __init__(self, files, scheme):
        super().__init__(files, None)
        self.scheme, self.folders = scheme, set()

    def getUri(self):
        return self

    def getScheme(self):
        return self.scheme

    def rename(self, source, target):
        self.folders.add(source.getParent().getName())
        return self.files.rename(source, target)


def test_csv_records_equal_the_csv_module(spark):
    draw = random.Random(5)
    # Made-up cells: quotes, commas, line breaks, blanks, empty texts and NULLs.
    piece = lambda: "".join(draw.choice(['"', ",", "\n", "\r\n", " ", "A1", "+", "é£", "\t"]) for _ in range(draw.randrange(0, 12)))
    files = {f"{i} é.csv": [(piece(), draw.choice([None, "", piece(), piece()])) for _ in range(draw.randrange(1, 120))] for i in range(6)}
    folder = scratch_path(spark, "csv-records-test")
    os.makedirs(local(folder))
    cell = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    for n, (name, rows) in enumerate(files.items()):
        end = "\r\n" if n % 2 else "\n"
        text = end.join(["aggregate_names,equations", *[f"{cell(a)},{cell(b)}" for a, b in rows]]) + end * (n != 2)
        with open(os.path.join(local(folder), name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
        assert [[a, b or ""] for a, b in rows] == list(csv.reader(io.StringIO(text, newline="")))[1:]
    wanted = sorted(((a, b, name, i + 2) for name, rows in files.items() for i, (a, b) in enumerate(rows)), key=repr)
    for size in ("64", "1000", "100000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            assert sorted(map(tuple, scan_equations_csv(spark, folder).collect()), key=repr) == wanted
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


# Made-up mapping files; one is cut off, one is not UTF-8, one lacks its version.
FORM = '<maps formName="{}" version="{}"><boxCodeMapping boxc="{}" MET="a &amp; b"/><x><boxCodeMapping boxc="inner"/></x></maps>'
FILES = {
    "b first.xml": FORM.format("NEW", "1", "N1").encode(), "c second.xml": FORM.format("NEW", "1", "N2").encode(),
    "a cut.xml": b'<maps formName="NEW" version="1"><boxC', "latin.xml": FORM.format("L", "1", "é").encode("latin-1"),
    "loaded.xml": FORM.format("T", "1.0", "T1").encode(), "plain.xml": b'<maps formName="P"/>', "50%.xml": FORM.format("P", "2", "P£1").encode(),
    "other.txt": FORM.format("X", "1", "X1").encode(),
}
