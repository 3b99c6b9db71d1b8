import pytest

from gleaner.plans import sketches
from oracle import duck

HITS_OF_KNOWN = """
SELECT lower(trim(k.category)) AS category, CAST(r.searched_at AS DATE) AS day, h.item.asin AS asin
FROM search_hits h JOIN search_runs r USING (search_id) JOIN search_keywords k ON k.keyword_id = r.keyword_id
WHERE h.item.asin IS NOT NULL
"""

WORDS = """
WITH f AS (SELECT path, string_split(body, chr(10)) AS parts FROM text_files),
l AS (SELECT path, regexp_replace(unnest(CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts)-1]
      ELSE parts END), chr(13) || '$', '') AS line FROM f)
SELECT path, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM l
"""


def _close(est, true):
    return est == true if true < 100 else abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_distinct_asins_within_bound(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    exact = dict(((c, d), n) for c, d, n in duck(root).sql(
        f"SELECT category, day, count(DISTINCT asin) FROM ({HITS_OF_KNOWN}) GROUP BY 1, 2").fetchall())
    got = {(r.category, r.day): r.est_asins
           for r in sketches.approx_distinct_asins_per_category(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_words_within_bound(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    con = duck(root)
    exact = dict(con.sql(f"SELECT path, count(DISTINCT word) FROM ({WORDS}) GROUP BY 1").fetchall())
    exact[None] = con.sql(f"SELECT count(DISTINCT word) FROM ({WORDS})").fetchall()[0][0]
    got = {r.path: r.distinct_words for r in sketches.approx_distinct_words(spark, root).collect()}
    assert set(got) == set(exact) and all(_close(got[k], exact[k]) for k in exact)


def _heavy(spark, root, sql, fn, col, hi, lo):
    counts = dict(duck(root).sql(sql).fetchall())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in fn(spark, root).collect()}
    assert {w for w, c in counts.items() if c > n * hi} <= set(got)
    assert not [w for w in got if counts.get(w, 0) < n * lo]
    assert all(counts[w] <= e <= counts[w] + n * lo for w, e in got.items())


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_hot_asins(spark, data_dir, tables):
    _heavy(spark, f"{data_dir}/{tables}",
           "SELECT item.asin, count(*) FROM search_hits WHERE item.asin IS NOT NULL GROUP BY 1",
           sketches.approx_hot_asins, "asin", 1 / 200, 1 / 400)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_top_words(spark, data_dir, tables):
    _heavy(spark, f"{data_dir}/{tables}", f"SELECT word, count(*) FROM ({WORDS}) GROUP BY 1",
           sketches.approx_top_words, "word", 1 / 1000, 1 / 2000)


def q_rank(q, n):
    return q * n
