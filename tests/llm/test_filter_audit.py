"""Filter audit against a plain run of all orders. Documents and labels are invented."""

import re
from itertools import permutations

from contrail.llm.filter_audit import audit_filters, failed_filters

SPACE = "\x20\x09-\x0D"


def plain_failures(rows):
    """(part, doc_id, failed filters) by the rules as they read."""
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(f"[^{SPACE}]+", text)
        failed = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
        }
        yield source or "", doc_id, {f for f, bad in failed.items() if bad}


def plain_audit(rows, good, toxic):
    documents = list(plain_failures(rows))
    out, removals = [], {}
    for part in {p for p, _, _ in documents}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for p, i, f in documents if p == part]
            everything = left
            for step, letter in enumerate(order, 1):
                removed = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                failing = [f for _, f in everything if letter in f]
                removals[part, letter] = removals.get((part, letter), 0) + len(removed)
                out.append((part, order, step, len(left), len(removed), len(failing) - len(removed), sum(f == {letter} for f in failing),
                            sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed)))
    return {(*row, removals[row[0], row[1][row[2] - 1]]) for row in out}


def test_audit_equals_plain_filtering(spark, odd_documents):
    extra = spark.createDataFrame([
        (200, " ".join(f"word{i}" for i in range(60)), "web"), (201, " ".join(f"word{i}" for i in range(60)), None),
        (202, "AB cd " * 40, "web"), (203, "AB cd " * 40, "web"), (204, "one word\x0btwo # 3", ""), (205, " ".join(f"Wö{i}" for i in range(50)), "web"),
    ], "doc_id bigint, text string, source string")
    documents = odd_documents.unionByName(extra, allowMissingColumns=True)
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(210)] + [(9999, 1, 1)], "doc_id bigint, quality int, toxic int")
    rows = [(r.doc_id, r.text, r.source) for r in documents.collect()]
    found = audit_filters(documents, labels)
    assert [t for _, t in found.dtypes] == ["string", "string", "int"] + ["bigint"] * 7
    found = [tuple(r) for r in found.collect()]
    expected = plain_audit(rows, {i for i in range(210) if i % 2}, {i for i in range(210) if i % 3 == 0})
    assert len(found) == len(expected) and set(found) == expected


def test_a_crowded_sketch_changes_nothing(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    roomy = audit_filters(odd_documents, labels).collect()
    assert sorted(audit_filters(odd_documents, labels, cells=8).collect()) == sorted(roomy)


def test_limits_are_exact():
    words = [f"w{i}" for i in range(50)]
    assert failed_filters(" ".join(words).encode()) == 0
    assert failed_filters(" ".join(words[1:]).encode()) == 1
    assert failed_filters(b"") == 1
    assert failed_filters((" ".join(words) + " |").encode()) == 8


def test_no_documents_give_no_rows(spark, no_documents):
    assert audit_filters(no_documents, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0
