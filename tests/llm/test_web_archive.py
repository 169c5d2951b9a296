"""Archives against the pages that went in."""

from __future__ import annotations

import gzip
import hashlib
import pathlib

import pytest

from adtally.llm import web_archive
from adtally.llm.web_archive import read_archive, write_archive

SHARED = "<p>" + "ka lo mi " * 20 + "</p>"
PAGES = [(7, "http://a.example/x y\n", SHARED), (3, "http://b.example", SHARED), (None, "http://c.example", SHARED), (9, None, SHARED),
         (1, "http://d.example", "short"), (2, "http://d.example", "short"), (4, "u", None), (5, "u", ""), (6, "u", "zè\r\n\r\n\0" * 60000),
         (8, "u", "x" * 99), (10, "u", "x" * 99), (11, "u", "é" * 50), (12, "u", "é" * 50)]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as record", "0 as part", "'y' as digest")


def expected(rows):
    """Page, size, digest, type and the page referred to, by the rule stated plainly."""
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        same = [p for p, _, other in rows if other == html and p is not None]
        first = min(same) if len(data) >= 100 and same else page
        out.append((page, len(data), hashlib.sha256(data).hexdigest(), *(("response", None) if page == first else ("revisit", first))))
    return sorted(out, key=str)


@pytest.mark.parametrize("few", [0, 100])
def test_round_trip(spark, tmp_path, monkeypatch, few):
    monkeypatch.setattr(web_archive, "FEW", few)
    write_archive(pages(spark, PAGES), f"{tmp_path}/a")
    rows = read_archive(spark, f"{tmp_path}/a").collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows), key=str) == expected(PAGES)
    stored = {r.page_id: bytes(r.payload).decode() for r in rows if r.record_type == "response"}
    assert stored == {page: html or "" for page, _, html in PAGES if page in stored}
    assert {r.page_id: r.url for r in rows}[7] == "http://a.example/x%20y%0A" and {r.page_id: r.url for r in rows}[9] is None


def files(folder):
    return {path.name: path.read_bytes() for path in pathlib.Path(folder).glob("*.warc.gz")}


def test_layout_depends_on_pages_alone(spark, tmp_path):
    rows = [(k, f"http://h.example/{k}", f"{k} " * (k % 50)) for k in range(400)]
    write_archive(pages(spark, rows), f"{tmp_path}/a", file_bytes=20000)
    write_archive(pages(spark, rows[::-1]).repartition(5), f"{tmp_path}/b", file_bytes=20000)
    first = files(f"{tmp_path}/a")
    assert len(first) > 3 and first == files(f"{tmp_path}/b")
    assert all(len(data) < 21000 for data in first.values())
    assert sum(gzip.decompress(data).count(b"WARC-Type: ") for data in first.values()) == 400
    assert not list(pathlib.Path(f"{tmp_path}/a").glob("_attempts*"))


def test_damage_is_noticed(spark, tmp_path):
    write_archive(pages(spark, PAGES), f"{tmp_path}/a")
    (file,) = pathlib.Path(f"{tmp_path}/a").glob("*.warc.gz")
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(Exception, match="ends within a record"):
        read_archive(spark, f"{tmp_path}/a").collect()


def test_empty_table(spark, tmp_path):
    write_archive(pages(spark, PAGES).limit(0), f"{tmp_path}/a")
    assert read_archive(spark, f"{tmp_path}/a").count() == 0
