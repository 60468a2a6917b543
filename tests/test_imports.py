"""Loading landed files: whole folders that keep growing, one large file, and unknown columns."""

from __future__ import annotations

import os
import random
import re

import pytest

from revlens.plans import files

# Made-up export files: line breaks in fields, CRLF endings, missing last line breaks.
EXPORTS = {
    i: "Ratings,Product_Review\r\n" + "\r\n".join(f'{k % 6},"text {i}\n{k} ""x"""' for k in range(i + 1))
    for i in range(1, 7)} | {9: "Product_Review,Ratings\n,\nNA,4\n", 10: "Product_Review,Ratings\n"}


def land(folder: str, names: list[int]) -> None:
    os.makedirs(folder, exist_ok=True)
    for i in names:
        with open(f"{folder}/{i}.csv", "w", newline="") as f:
            f.write(EXPORTS[i])
        os.utime(f"{folder}/{i}.csv", (1e9 + i, 1e9 + i))  # much older than files loaded before


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("mark", ["", "\ufeff"])
def test_line_numbers_are_exact_in_every_piece(spark, scratch, mark):
    draw = random.Random(3)
    lines = [draw.choice(['"good, text",4', "", "no comma", '"bad",4.0', "a b\x0bc,5", "é" * 50 + ",1"])
             for _ in range(3000)]
    body = mark + "".join(x + draw.choice(["\n", "\r\n", "\r"]) for x in lines)
    with open(f"{scratch}/lines.txt", "w", newline="", encoding="utf-8") as f:
        f.write(body)
    expected = re.split("\r\n|\r|\n", body)[:-1]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    results = []
    for size in (before, "7001b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            results.append(files.import_rated_lines(spark, f"{scratch}/lines.txt", f"{scratch}/out").collect())
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for got in results:
        got = {r.line_no: r for r in got}
        assert sorted(got) == list(range(1, len(expected) + 1))
        for no, line in enumerate(expected, 1):
            text, comma, rating = line.rpartition(",")
            good = bool(comma) and rating.isdigit()
            want = (text.strip('"'), int(rating), None) if good else (
                None, None, "blank" if not line else "bad_rating" if comma else "no_comma")
            assert (got[no].text, got[no].rating, got[no].reason) == want, no
