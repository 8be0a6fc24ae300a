"""CSV files with line breaks inside quotes, cut into blocks anywhere, against Python's csv reader."""

from __future__ import annotations

import csv
import io
import random

import pytest

from claimlens.sources import csv_files


def values(rng: random.Random) -> list[str]:
    """Fields made up for the test, with everything that needs quotes."""
    parts = ["plain", "12", ",", '"', "\n", "\r\n", "\\", " é ", "漢", "", "\n\n", '""', "'"]
    return ["".join(rng.choices(parts, k=rng.randrange(4))) for _ in range(4)]


def csv_text(header: list[str], rows: list[list[str]], ending: str = "\n") -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator=ending).writerows([header, *rows])
    return out.getvalue()


def table(df) -> list[tuple]:
    return sorted(tuple(v or "" for v in row) for row in df.collect())


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_files_cut_into_splits(spark, tmp_path, ending):
    rng, want = random.Random(4), []
    for i, header in enumerate((["id", "A", "b", "C", "d"], ["d", "ID", "c", "extra", "a"])):
        rows = [[f"{i}-{n}", *values(rng)] for n in range(300)]
        rows = [[r[4], r[0], r[3], "x", r[1]] if i else r for r in rows]
        (tmp_path / f"part-{i}.csv").write_bytes(csv_text(header, rows, ending).encode())
        want += [(r[1], r[4], "", r[2], r[0], "x") if i else (*r, "") for r in rows]
    spark.conf.set("spark.sql.files.maxPartitionBytes", 900)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        lines = csv_files.lines_of_files(spark, str(tmp_path))
        assert lines.select("file_name", "block").distinct().count() > 10
        found = csv_files.read_files(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert {c.lower() for c in found.columns} == {"id", "a", "b", "c", "d", "extra"}
    assert table(found.select("id", "a", "b", "c", "d", "extra")) == sorted(want)


def line_table(spark, files: dict[str, str]):
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text.removesuffix("\n").split("\n"))]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_preview(spark):
    rows = [["1", "1.5", "x", "NA"], ["-2", "2", 'a "b",\nc\n', ""], ["+03", "1e5", "", "null"], ["4", ".5", " 1", ""], ["5", "7", "y", ""], ["6", "8", "z", ""]]
    files = {
        "a.csv": csv_text(["whole", "Number", "text, with comma", "none"], rows),
        "b.csv": "k,v\n\n9223372036854775807,1\n9223372036854775808\n",
        "empty.csv": "only,\n",
    }
    for block_lines in (1, 2, 3, 100):
        pieces = csv_files.record_pieces(csv_files.lines_in_blocks(line_table(spark, files), block_lines))
        found = {(r.file_name, r.position): tuple(r)[2:] for r in csv_files.preview(csv_files.records(pieces)).collect()}
        assert found == {
            ("a.csv", 1): ("whole", "bigint", 6, 0, ["1", "-2", "+03", "4", "5"]),
            ("a.csv", 2): ("Number", "double", 6, 0, ["1.5", "2", "1e5", ".5", "7"]),
            ("a.csv", 3): ("text, with comma", "string", 6, 1, ["x", 'a "b",\nc\n', None, " 1", "y"]),
            ("a.csv", 4): ("none", "string", 6, 6, [None] * 5),
            ("b.csv", 1): ("k", "double", 2, 0, ["9223372036854775807", "9223372036854775808"]),
            ("b.csv", 2): ("v", "bigint", 2, 1, ["1", None]),
            ("empty.csv", 1): ("only", "string", 0, 0, []),
            ("empty.csv", 2): ("", "string", 0, 0, []),
        }


def test_a_quote_that_is_never_closed_is_reported(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORD_CHARACTERS", 100)
    block = csv_files._Block("f.csv", 0, False)
    with pytest.raises(ValueError, match="f.csv"):
        list(block.add(csv_files.pa.array(['a,"b', "x" * 200, "y"])))


def test_no_file_has_to_fit_one_task(spark):
    found = spark.createDataFrame([("f", 0, 0, "a"), ("f", 0, 1, "1")], "file_name string, block long, place long, record string")
    table = csv_files.read_table(found)
    assert "SortMergeJoin [file_name" not in table._jdf.queryExecution().executedPlan().toString()
    assert table.collect() == [("1",)]
