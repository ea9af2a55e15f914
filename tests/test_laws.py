"""Queries without one exact answer, checked against brute force by their stated laws:
approximate counts and quantiles, heavy hitters, the review sample, identity clusters,
category roll-ups, ranks per category and the held-out accuracy of category imputation."""

from __future__ import annotations

import pytest

from sluice.plans import customers, expected_sql as X, products, sales, sketches
from tests.conftest import duck_for, rows_of_duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck_for(sf001)


def test_distinct_buyers_estimate(spark, sf001, con):
    exact = dict(con.execute(f"WITH {X.FACT_CTE} SELECT product_id, count(DISTINCT customer_id) FROM sold "
                             "WHERE product_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1").fetchall())
    est = {r.product_id: r.buyers_estimate for r in sketches.approx_distinct_buyers_per_product(spark, sf001).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[p] - exact[p]) / exact[p] for p in exact]
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.25 and min(est.values()) >= 1


def test_daily_active_buyers_estimate(spark, sf001, con):
    exact = dict(con.execute(f"SELECT CAST({X.ts('order_date')} AS DATE) d, count(DISTINCT trim(customer_id, ' ')) "
                             "FROM order_headers WHERE customer_id IS NOT NULL AND d IS NOT NULL GROUP BY 1").fetchall())
    est = {r.order_day: r.buyers_estimate for r in sketches.approx_daily_active_buyers(spark, sf001).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[d] - exact[d]) / exact[d] for d in exact]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors) and max(errors) <= 0.15


def test_price_quantiles_within_rank_bounds(spark, sf001, con):
    rows = con.execute(f"""WITH RECURSIVE {X.CATEGORY_WALK_CTE},
        it AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY received_at) = 1)
        SELECT coalesce(r.root_category_name, 'Uncategorized'), list(CAST(it.unit_price AS DOUBLE) ORDER BY it.unit_price)
        FROM it LEFT JOIN catalog_products p USING (product_id) LEFT JOIN roots r ON r.category_id = p.category_id
        WHERE it.unit_price IS NOT NULL GROUP BY 1""").fetchall()
    prices = dict(rows)
    got = {r.root_category: r for r in sketches.approx_price_quantiles_by_category(spark, sf001).collect()}
    assert set(got) == set(prices)
    for cat, vals in prices.items():
        n = len(vals)
        assert got[cat]["items"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = float(got[cat][col])
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (cat, q)


def test_heavy_hitters(spark, sf001, con):
    n = con.execute("SELECT count(*) FROM order_lines").fetchone()[0]
    exact = dict(con.execute("SELECT product_id, count(*) FROM order_lines WHERE product_id IS NOT NULL "
                             "GROUP BY 1").fetchall())
    got = {r.product_id: r for r in sketches.approx_heavy_hitter_products(spark, sf001).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n for p in got)
    assert all(abs(got[p].count_estimate - exact[p]) <= 0.001 * n for p in got)


def test_heavy_hitters_among_more_values_than_counters(spark):
    rare = spark.range(200_000).selectExpr("id + 100 AS v")
    frequent = spark.range(40_000).selectExpr("if(id % 4 = 3, NULL, id % 4) AS v")
    got = {r.v: r.count_estimate for r in sketches.heavy_hitters(rare.union(frequent).repartition(5), "v", 0.04).collect()}
    assert set(got) == {0, 1, 2} and all(abs(n - 10_000) <= 0.0008 * 240_000 for n in got.values())
    assert sketches.heavy_hitters(rare.limit(0), "v", 0.04).count() == 0


def test_review_sample(spark, sf001, con):
    rejects = rows_of_duck(con, X.QUARANTINE_CUSTOMERS_SQL)
    by_reason = {}
    for r in rejects:
        by_reason.setdefault(r[6], set()).add((r[4], r[5]))
    first = customers.quarantine_review_sample(spark, sf001).collect()
    again = customers.quarantine_review_sample(spark, sf001).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    picked = {}
    for r in first:
        assert (r.landing_file, r.line_no) in by_reason[r.validation_reason]
        picked.setdefault(r.validation_reason, set()).add((r.landing_file, r.line_no))
    assert {k: len(v) for k, v in picked.items()} == {k: min(100, len(v)) for k, v in by_reason.items()}


def test_identity_clusters_against_union_find(spark, sf001, con):
    rows = con.execute("""SELECT trim(customer_id, ' '), lower(trim(email, ' ')),
        regexp_replace(phone_number, '[^0-9]', '', 'g') FROM shoppers""").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for key, email, phone in rows:
        find(key)
        if phone and len(phone) == 12 and phone.startswith("91"):
            phone = phone[2:]
        for value in ([f"e:{email}"] if email else []) + ([f"p:{phone}"] if phone and len(phone) == 10 else []):
            if value in owner:
                union(owner[value], key)
            else:
                owner[value] = key
    sizes = {}
    for k in parent:
        sizes[find(k)] = sizes.get(find(k), 0) + 1
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in
           customers.customer_identity_clusters(spark, sf001).collect()}
    assert got == {k: (find(k), sizes[find(k)]) for k in parent}


def test_top_products_per_category_ranks(spark, sf001, con):
    expected = con.execute(f"""WITH RECURSIVE {X.CATEGORY_WALK_CTE}, {X.FACT_CTE},
        p AS (SELECT coalesce(r.root_category_name, 'Uncategorized') AS rc, s.product_id, sum(s.line_amount) AS rev
              FROM sold s LEFT JOIN catalog_products c USING (product_id) LEFT JOIN roots r ON r.category_id = c.category_id
              WHERE s.product_id IS NOT NULL GROUP BY 1, 2)
        SELECT rc, product_id, rank() OVER (PARTITION BY rc ORDER BY rev DESC) AS rk FROM p QUALIFY rk <= 5""").fetchall()
    got = {(r.root_category, r.product_id): r.rank for r in sales.top_products_per_category(spark, sf001).collect()}
    assert got == {(a, b): c for a, b, c in expected}


def test_category_rollup_parent_covers_children(spark, sf001, con):
    got = {r.category_id: r for r in sales.category_rollup_revenue(spark, sf001).collect()}
    parents = dict(con.execute("SELECT category_id, parent_category_id FROM product_categories").fetchall())
    assert set(got) == set(parents)
    for child, parent in parents.items():
        if parent in got:
            assert got[parent].revenue + 1e-6 >= got[child].revenue and got[parent].items >= got[child].items
    leaf_total = con.execute(f"""WITH {X.FACT_CTE} SELECT count(*) FROM sold s JOIN catalog_products p USING (product_id)
        JOIN product_categories c ON c.category_id = p.category_id""").fetchone()[0]
    roots = [c for c, p in parents.items() if p is None]
    dangling = [c for c, p in parents.items() if p is not None and p not in parents]
    assert sum(got[c].items for c in roots + dangling) == leaf_total


def test_category_imputation_held_out_accuracy(spark, sf001):
    out = products.product_category_imputation(spark, sf001)
    dim = products.dim_products(spark, sf001).select("product_id", "root_category_name")
    scored = out.join(dim, "product_id").where("labelled AND product_id % 5 = 0").collect()
    assert scored
    hits = sum(r.predicted_root == r.root_category_name for r in scored)
    assert hits >= 0.9 * len(scored)
    assert out.count() == dim.count()
