"""Vector search against brute force; chat formatting and page text against written-out results."""

import numpy as np
import pytest

from contrail.llm.inverted_multi_index import nearest_neighbours, visited_cells
from contrail.llm.norm_sorted_search import largest_inner_products
from contrail.llm.page_text import extract_text, visible_text
from contrail.llm.preference_format import format_preferences

SCHEMA = "vec_id bigint, embedding array<float>, score string, block int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, many copies of one, and rows that take no part."""
    draw = np.random.default_rng(5)
    found = draw.normal(size=(400, 12)) * draw.uniform(0.2, 2, size=(400, 1))
    found[100:200] = found[100]
    rows = [(i, [float(x) for x in v], "x", 1) for i, v in enumerate(found.astype(np.float32))]
    odd = [(1000, None, None, None), (1020, [float("nan")] * 12, None, None), (1040, [None] * 12, None, None), (1060, [], None, None),
           (None, [1.0] * 12, None, None), rows[3], rows[20]]
    return found.astype(np.float32).astype(float), spark.createDataFrame(rows + odd, SCHEMA)


def best(table, query, k):
    scores = table @ table[query]
    ids = np.array([i for i in range(len(table)) if i != query])
    return ids[np.lexsort((ids, -scores[ids]))][:k].tolist()


def found_by(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_exact_search_equals_brute_force(vectors):
    table, frame = vectors
    found = found_by(largest_inner_products(frame, k=20))
    assert found == {q: best(np.floor(64 * table), q, 20) for q in range(0, 400, 20)}


def test_exact_search_over_many_blocks(vectors):
    table, frame = vectors  # lengths differ tenfold, so many queries are done after the longest vectors
    for rows in (25, 90):
        found = found_by(largest_inner_products(frame, k=5, query_step=10, block_rows=rows))
        assert found == {q: best(np.floor(64 * table), q, 5) for q in range(0, 400, 10)}


def test_index_finds_nine_of_ten_neighbours(vectors):
    table, frame = vectors
    found = found_by(nearest_neighbours(frame, k=20))
    assert set(found) == set(range(0, 400, 20)) and all(len(f) == 20 for f in found.values())
    assert np.mean([len(set(f) & set(best(table, q, 20))) / 20 for q, f in found.items()]) >= 0.9
    # With all cells visited the search is exact, ties included.
    assert found_by(nearest_neighbours(frame, k=20, share=1.0)) == {q: best(table, q, 20) for q in range(0, 400, 20)}


def test_cells_are_visited_by_falling_sum():
    first, second = np.array([0.1, 0.9, 0.5]), np.array([0.3, 0.0, 0.8])
    cells = visited_cells(first, second, np.ones(9, dtype=int), 9)
    sums = [(first[:, None] + second).ravel()[c] for c in cells]
    assert sorted(cells) == list(range(9)) and sums == sorted(sums, reverse=True)


def test_searches_of_few_or_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    few = spark.createDataFrame([(0, [1.0, 2.0], None, None), (1, [3.0], None, None)], SCHEMA)
    # Two vectors share an id, and one of them is zero.
    shared = spark.createDataFrame([(0, [0.0, 0.0], None, None), (0, [1.0, 0.0], None, None), (1, [3.0, 0.0], None, None), (2, [2.0, 0.0], None, None)], SCHEMA)
    assert found_by(largest_inner_products(shared, k=1, block_rows=1)) == {0: [1]}
    assert largest_inner_products(shared.where("vec_id > 0"), k=1, block_rows=1).count() == 0  # no queries
    for search in (nearest_neighbours, largest_inner_products):
        assert search(none, k=20).count() == 0
        assert found_by(search(few, k=20)) == {0: [1]}


def test_preferences_share_their_longest_prefix(spark):
    # Chat turns are made up for the test.
    turns = lambda pair, side, *said: [(pair, side, i, role, text) for i, (role, text) in enumerate(said)]
    rows = turns(1, "chosen", ("user", "hi"), ("assistant", "yes"), ("user", "ok")) + turns(1, "rejected", ("user", "hi"), ("assistant", "no"))
    rows += turns(2, "chosen", ("user", "a")) + turns(2, "rejected", ("user", "a")) + turns(3, "chosen", ("user", None)) + [(None, "chosen", 0, "user", "x")]
    frame = spark.createDataFrame(rows + rows[:1], "pair_id bigint, side string, turn bigint, role string, text string")
    found = {r.pair_id: r for r in format_preferences(frame).collect()}
    assert set(found) == {1, 2, 3}
    one = found[1]
    assert one.prompt == "<|user|>\nhi<|end|>\n" and one.prompt_turns == 1
    assert one.chosen == "<|assistant|>\nyes<|end|>\n<|user|>\nok<|end|>\n" and one.rejected == "<|assistant|>\nno<|end|>\n"
    assert [one.chosen[p.start : p.end] for p in one.chosen_learned] == ["yes<|end|>\n"]
    assert [one.rejected[p.start : p.end] for p in one.rejected_learned] == ["no<|end|>\n"]
    assert (found[2].chosen, found[2].rejected, found[2].prompt_turns) == ("", "", 1)
    assert (found[3].prompt, found[3].rejected) == ("", "")


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>a<p>b<br>c", "a\n\nb\nc"), ("x <b>y</b>z\n &amp; w", "x yz & w"),
    ("<ul><li>a<li>b<ol><li>c</ol></ul>", " - a\n - b\n   1. c"),
    ("<table><tr><th>n<th>long<tr><td>abc<td>1</table>", "n    long\nabc  1"),
    ("<p hidden>a</p><div style='display: none'>b</div><script>c</script>d", "d"), ("<pre>a\n  b</pre>", "a\n  b"),
    ("<div>" * 20000 + "deep", "deep"), ("</p></td>a<td>b", "ab"),
])
def test_visible_text(html, text):
    assert visible_text(html) == text


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a"), (1, "u", "<p>a"), (None, None, None)], "page_id bigint, url string, html string")
    assert sorted(r.text for r in extract_text(pages).collect()) == ["", "a", "a"]
