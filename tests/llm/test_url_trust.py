import numpy as np
import pytest

from inboxlens.llm.url_trust import judge_urls, spread_reputation
from inboxlens.sources.storage import new_run_path


def test_rank_equals_matrix_iteration(spark):
    edges = [("a", "b", 1.0), ("a", "c", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("c", "d", 2.0)]
    seeds = [("a", 1.0, 0.0), ("d", 0.0, 1.0)]
    names = "abcd"
    weight = np.zeros((4, 4))
    for s, d, w in edges:
        weight[names.index(s), names.index(d)] = w
    expected = []
    for matrix, seed in ((weight, [1, 0, 0, 0]), (weight.T, [0, 0, 0, 1])):
        share = matrix / np.maximum(matrix.sum(1, keepdims=True), 1e-300)
        rank = np.array(seed, float)
        for _ in range(6):
            rank = 0.8 * rank @ share + 0.2 * np.array(seed)
        expected.append(rank)
    got = spread_reputation(
        spark.createDataFrame(edges, "src string, dst string, weight double"),
        spark.createDataFrame(seeds, "host string, trust double, distrust double"), new_run_path(spark, "test-rank"), 0.8, 6,
    )
    for row in got.collect():
        k = names.index(row.host)
        assert (row.trust, row.distrust) == (pytest.approx(expected[0][k]), pytest.approx(expected[1][k]))


def test_rules_links_and_odd_addresses(spark):
    link = lambda host: f'<a class=x HREF="//{host}/p">x</a>'
    pages = [
        (1, "http://Good.test/ok/1", link("friend.test")), (2, "https://friend.test/x?y://z", None), (3, "http://bad.test/", ""),
        (4, "http://shill.test/a#b", link("BAD.test")), (5, "http://sub.good.test/no", ""), (6, None, None), (7, "no address", ""), (7, "no address", ""),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' as host", "'y' as rule")
    rows = {r.page_id: r for r in judge_urls(frame, ["good.test/ok/"], ["bad.test/", "good.test/"]).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("good.test", "/ok/1", "good.test/ok/", "allow")
    assert (rows[2].path, rows[2].rule, rows[2].verdict) == ("/x", None, "allow")
    assert (rows[3].verdict, rows[4].verdict, rows[4].rule) == ("block", "block", None)
    assert (rows[5].rule, rows[5].verdict) == ("good.test/", "block")
    assert all((rows[k].host, rows[k].path, rows[k].verdict) == ("", "", "allow") for k in (6, 7))
    assert judge_urls(frame.limit(0), ["a/"], ["b/"]).count() == 0
