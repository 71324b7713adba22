"""CSV files with quoted line breaks, missing-value words and columns in any order."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from courtline.sources.tables import MISSING_WORDS, infer_types, read_csv

HARD_TEXT = ["a,b", 'say "so"', "two\nlines", "cr\r\nlf", " padded ", "007", "Ünïcødé 球", "\\n", "'", "#x", "1.50", "5\n"]


def write(path, header, rows, line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_text_comes_back_character_by_character(spark, tmp_path, line_end):
    rows = [[k, text] for k, text in enumerate(HARD_TEXT)] + [[100 + k, word] for k, word in enumerate(MISSING_WORDS)]
    found = dict(map(tuple, read_csv(spark, write(tmp_path / "t.csv", ["id", "text"], rows, line_end)).collect()))
    expected = HARD_TEXT if line_end == "\n" else [text.replace("\r\n", "\n") for text in HARD_TEXT]
    assert [found[k] for k in range(len(HARD_TEXT))] == expected
    assert all(found[100 + k] is None for k in range(len(MISSING_WORDS)))


def test_types_follow_from_the_whole_file(spark, tmp_path):
    columns = {
        "whole": (["1", "NA", "-20"], "bigint"), "number": (["1", "2.5", "1e-3"], "double"),
        "late": (["1", "2", "x"], "string"), "zeros": (["007", "010", ""], "string"),
        "day": (["2020-01-31", "None", "2021-02-28"], "date"), "no_day": (["2020-01-31", "", "2021-02-30"], "string"),
        "empty": (["NA", "", "null"], "string"), "huge": (["9" * 18, "9" * 25, "1"], "double"),
        "time": (["2020-01-31T10:00:00.5Z", "2020-01-31 10:00:00", ""], "timestamp"), "dotted.name": (["1", "2", "3"], "bigint"),
    }
    rows = list(zip(*[values for values, _ in columns.values()]))
    table = read_csv(spark, write(tmp_path / "t.csv", list(columns), rows))
    assert dict(table.dtypes) == {name: kind for name, (_, kind) in columns.items()}
    first = table.collect()[0]
    assert first["day"] == dt.date(2020, 1, 31) and first["zeros"] == "007" and first["number"] == 1.0
    assert set(infer_types(table.where("whole = 0").select("late", "zeros")).values()) == {"string"}
