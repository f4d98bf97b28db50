"""Numbered lines of text files against Python's own reading of them."""

import io
import random
from urllib.parse import unquote, urlparse

import pytest

from kestrel.sources import text_files

# Made-up files that end lines in every way, also at the end of the file.
ODD_FILES = {
    "lf.txt": "a\n\nb c \n",
    "cr.txt": "a\r\rb\r",
    "crlf.txt": "a\r\n\r\nb",
    "mixed.txt": "a\n\rb\r\r\n\nc\t,é\r\n",
    "one break.txt": "\n",
    "empty.txt": "",
    "100%25.txt": "same\nsame\n",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("lines")
    rng = random.Random(6)
    long = "".join("".join(rng.choices("ab1, ", k=rng.choice([0, 1, 5, 90]))) + rng.choice(["\n", "\r", "\r\n"]) for _ in range(200))
    for name, text in {**ODD_FILES, "long.txt": long}.items():
        (path / name).write_bytes(text.encode())
    return path


def plain_lines(folder):
    rows = set()
    for file in folder.iterdir():
        text = io.StringIO(file.read_bytes().decode(), newline=None).read()
        values = text.split("\n")
        rows |= {(file.name, i, v) for i, v in enumerate(values[:-1] if values[-1] == "" else values, 1)}
    return rows


@pytest.mark.parametrize(("split_bytes", "most_broadcast"), [(61, 1_000_000), (997, 0), (128 * 2**20, 1_000_000)])
def test_lines_do_not_depend_on_splits(spark, folder, monkeypatch, split_bytes, most_broadcast):
    monkeypatch.setattr(text_files, "MOST_BROADCAST_SPLITS", most_broadcast)
    settings = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": str(split_bytes)}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        got = text_files.read_lines(spark, str(folder)).collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    names = [(unquote(urlparse(r["file"]).path).rsplit("/", 1)[-1], r["line_no"], r["value"]) for r in got]
    assert len(names) == len(set(names))
    assert set(names) == plain_lines(folder)
