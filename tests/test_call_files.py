"""Raw call-record files as a typed table."""

import os

import pytest

from weft.sources.call_files import read_call_files

# Made-up call lines, some of them malformed on purpose.
LINES = {
    "20170301/a.txt": ["1,2,本地主叫,30", "1,2,本地主叫,30", "-", ",,,", "3,4,,5", "1,2,x,3,,", "1,2,x,3,4"],
    "20170301/b.txt": ["99999999999999999999,2,x,3", " 1,2,x,3", "+1,2,x,3", "1,2,x,", "7,8, x ,0"],
    "20170302/a.txt": ["5,6,y,1"],
}
FIRST_DAY = [("20170301", 1, 2, "x", 3), ("20170301", 1, 2, "本地主叫", 30), ("20170301", 1, 2, "本地主叫", 30),
             ("20170301", 3, 4, "", 5), ("20170301", 7, 8, " x ", 0)]


@pytest.fixture()
def folder(tmp_dir):
    for name, lines in LINES.items():
        path = os.path.join(tmp_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
    return tmp_dir


def test_only_well_formed_lines_are_rows(spark, folder):
    assert sorted(map(tuple, read_call_files(spark, folder).collect())) == sorted(FIRST_DAY + [("20170302", 5, 6, "y", 1)])


def test_other_days_stay_unopened(spark, folder):
    os.makedirs(os.path.join(folder, "20170303"))
    with open(os.path.join(folder, "20170303", "a.txt.gz"), "wb") as out:
        out.write(b"not a compressed file")  # made up: whoever opens it fails
    calls = read_call_files(spark, folder)
    with pytest.raises(Exception):
        calls.collect()
    assert sorted(map(tuple, calls.filter("day = '20170301'").collect())) == sorted(FIRST_DAY)
    calls.createOrReplaceTempView("calls_by_day")
    found = spark.sql("SELECT caller, duration FROM calls_by_day WHERE day BETWEEN '20170302' AND '20170302'").collect()
    assert [tuple(r) for r in found] == [(5, 1)]


def test_malformed_lines_can_end_the_query(spark, folder):
    strict = read_call_files(spark, folder, malformed="fail")
    assert strict.filter("day = '20170302'").count() == 1
    with pytest.raises(Exception, match="malformed call record"):
        strict.select("day").collect()
    with pytest.raises(ValueError):
        read_call_files(spark, folder, malformed="ignore")
