"""Archives read back equal what was written."""

from __future__ import annotations

import os
from collections import defaultdict
from hashlib import sha1

from claimcast.llm.warc import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, record string"
DATE = "2024-01-01T00:00:00Z"


def test_round_trip_with_revisits(spark, workdir):
    rows = [(i, f"http://a/{i % 7}?x=ü\n", "same page " * 200) for i in range(300)]
    rows += [(1000 + i, None, "short") for i in range(5)]
    rows += [(2000, "u", None), (2001, "u", ""), (2002, "u", "é" * 500), (2003, "u", "é" * 500), (2004, "u", "x" * 999), (2005, "u", "x" * 999), (None, "u", "no id"), (2006, "u", "Content-Length: 5\r\n\r\n" * 9)]
    pages = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)
    folder = os.path.join(workdir, "archives")
    manifest = write_archives(pages, folder, DATE, file_bytes=500).collect()
    files = {f for f in os.listdir(folder) if f.endswith(".gz")}
    assert files == {r.file for r in manifest} and len(files) > 8 and sum(r.records for r in manifest) == len(rows)
    groups = defaultdict(list)
    for i, _, html in rows:
        groups[(html or "").encode()].append(i)
    got = read_archives(spark, folder).collect()
    assert len(got) == len(rows)
    texts = {i: (html or "").encode() for i, _, html in rows}
    for r in got:
        text = texts[r.page_id]
        target = max(groups[text]) if len(text) >= 1000 else r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(text), sha1(text).hexdigest())
        if target == r.page_id:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, text)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", target, None)


def test_equal_input_gives_equal_files(spark, workdir):
    pages = spark.createDataFrame([(i, "u", f"page {i % 5} " * 300, "") for i in range(100)], SCHEMA)
    content = []
    for name in ("one", "two"):
        folder = os.path.join(workdir, name)
        files = [r.file for r in write_archives(pages.repartition(3), folder, DATE).collect()]
        content.append({f: open(os.path.join(folder, f), "rb").read() for f in files})
    assert content[0] == content[1]


def test_empty_table(spark, workdir):
    folder = os.path.join(workdir, "none")
    assert write_archives(spark.createDataFrame([], SCHEMA), folder, DATE).count() == 0
    assert read_archives(spark, folder).count() == 0
