"""Shared lines against a plain search. Documents are invented."""

import hashlib

import pytest

from contrail.llm.line_runs import SortedRuns, without_repeated_lines

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
FOOT = "All rights reserved by nobody"


def plain(rows):
    key = lambda line: line.strip(SPACE).translate(UPPER)
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                holders.setdefault(key(line), set()).add(doc_id)
    gone = lambda i, line: i is not None and len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and i != max(holders[key(line)])
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not gone(doc_id, line)]
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("batches", [1, 8])
def test_lines_equal_a_plain_search(spark, odd_documents, batches):
    made_up = [
        (300, f"{FOOT}\nown text\n{FOOT}"), (301, f"  {FOOT.upper()}\t\n"), (302, f"x\n\n{FOOT}\r\n{FOOT}"), (303, FOOT), (4, FOOT),
        (310, "in two documents only, so it stays"), (311, "in two documents only, so it stays"),
        (320, "nineteen characters"), (321, "nineteen characters"), (322, "nineteen characters"),
        (330, "ÄÖÜ are not lower-cased here"), (331, "äöü are not lower-cased here"), (332, "ÄÖÜ are not lower-cased here"),
        (340, "repeated row, one document"), (340, "repeated row, one document"), (341, "repeated row, one document"), (None, FOOT),
    ]
    documents = odd_documents.unionByName(spark.createDataFrame(made_up, "doc_id bigint, text string"), allowMissingColumns=True)
    found = sorted(map(str, without_repeated_lines(documents, batches).toPandas().itertuples(index=False, name=None)))
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    frame = spark.createDataFrame(list(plain(rows)), "doc_id bigint, text string, n_lines bigint, n_dropped bigint")
    assert found == sorted(map(str, frame.toPandas().itertuples(index=False, name=None)))


def test_runs_are_merged_and_know_all_keys(spark):
    runs = SortedRuns(fan_in=2)
    keys = lambda *names: spark.createDataFrame([(bytes(n, "ascii"), 1) for n in names], "key binary, doc_id bigint")
    for names in ("ab", "cd", "ef", "gh", "ij"):
        assert runs.unseen(keys(*names)).count() == 2
        runs.add(keys(*names))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {bytes(r.key) for r in runs.unseen(keys(*"abcxyj")).collect()} == {b"x", b"y"}


def test_no_documents(spark, no_documents):
    assert without_repeated_lines(no_documents).collect() == []


def test_the_query_gives_digests(spark, small):
    from contrail.llm.line_runs import run_kept_lines

    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in run_kept_lines(spark, small).collect()}
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    assert found == {i: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, text, n, gone in plain(rows)}
