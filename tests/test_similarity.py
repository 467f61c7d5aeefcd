"""Item similarity on a small sample and on cosine edge cases."""

import math

import pytest

# Made up for the test: (user, stars given to every item, items rated; an item
# that stands twice was rated twice).
SAMPLE = [(1, 4, [10, 20, 30]), (2, 2, [10, 20, 30]), (3, 5, [10, 20]), (4, 3, [10, 20, 20]), (5, 1, [20, 20, 40]),
          (6, 2, [30, 40]), (7, 5, [30, 40]), (8, 3, [30, 40, 40])]
# Pairs of ratings by one user: 10 and 20 meet once for users 1 to 3 and twice for
# user 4; 30 and 40 once for users 6 and 7 and twice for user 8.  All others meet
# less than four times.  20 meets itself in both orders for users 4 and 5.
EXPECTED_PAIRS = {(10, 20): 5, (30, 40): 4}
EXPECTED_SELF = {20: 4}


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, stars double, epoch bigint")


def _pair(spark, a, b, extra_a=()):
    rows = [(u, 1, float(x), None) for u, x in enumerate(a)] + [(u, 2, float(y), None) for u, y in enumerate(b)]
    rows += [(100 + k, 1, float(x), None) for k, x in enumerate(extra_a)]
    return _ratings(spark, rows)


def _brute_force(rows):
    by_user = {}
    for u, i, s, _ in rows:
        if s is not None:
            by_user.setdefault(u, []).append((i, s))
    acc = {}
    for items in by_user.values():
        for x in range(len(items)):
            for y in range(len(items)):
                if x == y:
                    continue
                (a, sa), (b, sb) = items[x], items[y]
                n, d, na, nb = acc.get((a, b), (0, 0.0, 0.0, 0.0))
                acc[(a, b)] = (n + 1, d + sa * sb, na + sa * sa, nb + sb * sb)
    out = {}
    for k, (n, d, na, nb) in acc.items():
        den = math.sqrt(na) * math.sqrt(nb)
        out[k] = (d / den if den != 0 else 0.0, n)
    return out


def test_equal_searches_are_answered_once(spark, monkeypatch):
    from tastebud.operators import search
    asked, plain = [], search.candidate_pairs
    monkeypatch.setattr(search, "candidate_pairs", lambda queries, businesses: asked.append(queries.count()) or plain(queries, businesses))
    # Requests made up for the test.
    queries = spark.createDataFrame([(i, (" Soup", "soup ", "pie")[i % 3], "Oak Hill") for i in range(30)], "id int, term string, city string")
    shops = spark.createDataFrame([("b1", "Soup Bar", ["Food"], "OakHill", 4.0), ("b2", "Corner", ["Soups"], "oak hill", 4.5), ("b3", "Soup", None, "Elm", 5.0)],
                                  "business_id string, name string, categories array<string>, city string, stars double")
    found = search.matching_businesses(queries, shops, ["id"], "term", "city", 3).select("id", "rank", "business_id").collect()
    assert asked == [2]
    assert sorted(map(tuple, found)) == [(i, rank, b) for i in range(30) if i % 3 < 2 for rank, b in ((1, "b2"), (2, "b1"))]
