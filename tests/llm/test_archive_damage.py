"""A damaged archive is noticed.  All pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random
from pathlib import Path

from dockyard.llm.web_archive import archived_pages, read_records, write_archives


def test_digests_come_from_the_bytes_read(spark):
    page, other = "<p>first page</p>" * 9, "<p>other page</p>" * 9
    path = f"{spark.sparkContext.getCheckpointDir()}/damage-{random.random()}"
    write_archives(spark.createDataFrame([(1, "http://a/", page), (2, "http://b/", page), (3, "http://c/", other)], "page_id long, url string, html string").coalesce(1), path)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = lambda folder: {r["page_id"]: (r["payload_digest"], r["refers_to"], r["intact"]) for r in archived_pages(read_records(spark, folder, payloads=False)).collect()}
    assert rows(path) == {1: (sha(page), None, True), 2: (sha(page), 1, True), 3: (sha(other), None, True)}
    damaged = Path(path.removeprefix("file:") + "-damaged")
    damaged.mkdir()
    for archive in Path(path.removeprefix("file:")).glob("*.gz"):  # one letter of a payload is changed on purpose
        (damaged / archive.name).write_bytes(gzip.compress(gzip.decompress(archive.read_bytes()).replace(b"<p>first", b"<p>forst", 1)))
    wrong = sha(page.replace("first", "forst", 1))
    assert rows(str(damaged)) == {1: (wrong, None, False), 2: (wrong, 1, False), 3: (sha(other), None, True)}
