"""Small hand-built cases for every operator, including the odd rows."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.operators import products as prod
from gleaner.operators import text as text_ops
from gleaner.operators import training as train
from gleaner.plans.text import run_word_count_job
from gleaner.sinks.tables import ValidationError, replace_table
from gleaner.sources.tables import ITEM
from gleaner.sources.text import lines_of_bodies, text_scan

TEXT_LINES = ["It's café x2y '' a-b", "THE the the", "", " \t", "123"]


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_tokens_and_counts(spark):
    toks = [r.word for r in text_ops.tokens(_lines(spark, TEXT_LINES)).collect()]
    assert toks == ["It's", "caf", "x", "y", "''", "a", "b", "THE", "the", "the"]
    counts = {r.word: r["count"] for r in text_ops.word_count(text_ops.tokens(_lines(spark, TEXT_LINES))).collect()}
    assert len(counts) == 9 and counts["the"] == 2 and counts["THE"] == 1


def test_metrics_of_small_lines(spark):
    m = text_ops.text_metrics(_lines(spark, TEXT_LINES)).first().asDict()
    assert m == {"lines": 5, "empty_lines": 2, "words": 10, "word_lengths": 22, "min_len": 1,
                 "max_len": 4, "mean_len": 2.2, "reported_mean": 2}


def test_blank_rule_matches_python_strip(spark):
    chars = [chr(c) for c in range(0x3100) if not 0xD800 <= c <= 0xDFFF]
    df = spark.createDataFrame([(c,) for c in chars], "line string")
    from gleaner.functions.text import is_blank
    got = {r.line: r.b for r in df.select("line", is_blank(F.col("line")).alias("b")).collect()}
    assert got == {c: not c.strip() for c in chars}
    assert got[" "] and not got["​"]


def test_metrics_of_no_input(spark):
    m = text_ops.text_metrics(_lines(spark, [])).first().asDict()
    assert m["lines"] == 0 and m["words"] == 0 and m["word_lengths"] == 0
    assert m["min_len"] is None and m["mean_len"] is None and m["reported_mean"] is None


def test_text_scan_line_rules(spark, scratch):
    path = os.path.join(scratch, "in.txt")
    with open(path, "wb") as f:
        f.write(b"a\rb\r\nc\n\n")
    assert [r.line for r in text_scan(spark, path).collect()] == ["a\rb", "c", ""]


def test_stored_bodies_split_like_text_scan(spark):
    # made-up file bodies for the test
    files = spark.createDataFrame([("p", "a\rb\r\nc\n\n"), ("q", ""), ("r", "x"), ("s", "\n")],
                                  "path string, body string")
    got = [(r.path, r.line_no, r.line) for r in lines_of_bodies(files).orderBy("path", "line_no").collect()]
    assert got == [("p", 1, "a\rb"), ("p", 2, "c"), ("p", 3, ""), ("r", 1, "x"), ("s", 1, "")]


def test_word_job_writes_lines_and_observes_metrics(spark, scratch):
    out = os.path.join(scratch, "counts")
    result = run_word_count_job(_lines(spark, TEXT_LINES), out)
    written = sorted(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.startswith("part-"))
    assert "the: 2" in "".join(written)
    assert result.metrics["empty_lines"] == 2 and result.metrics["words"] == 10
    assert result.metrics["word_lengths"] == 22 and result.metrics["reported_mean"] == 2
    assert result.metrics["min_len"] == 1 and result.metrics["max_len"] == 4


MANIFEST = [("a.png,1", ("a.png", 1)), ("b.png, 7 ", ("b.png", 7)), ("c.png,2,x", ("c.png", 2)),
            ("h.png,-4", ("h.png", -4)), ("d.png", None), ("e.png,1.0", None),
            ('"f,g.png",3', None), ("", None), ("k.png,5\r", ("k.png", 5))]


def test_manifest_cases(spark):
    df = spark.createDataFrame([("m", i, line) for i, (line, _) in enumerate(MANIFEST)],
                               "source string, line_no bigint, line string")
    parsed = {r.line_no: (r.filename, r.label) for r in train.parse_manifest(df).collect()}
    assert parsed == {i: want for i, (_, want) in enumerate(MANIFEST) if want}
    rejects = {r.line_no: r.reason for r in train.manifest_rejects(df).collect()}
    assert rejects == {4: "no_label", 5: "bad_label", 6: "bad_label", 7: "no_label"}


def test_blob_join_cases(spark):
    manifest = spark.createDataFrame(
        [("m", 1, "a.png,1"), ("m", 2, "a.png,2"), ("m", 3, "sp ace.png,3"), ("m", 4, "a/x.png,4"),
         ("m", 5, "b/x.png,5"), ("m", 6, "gone.png,6")], "source string, line_no bigint, line string")
    blobs = spark.createDataFrame(
        [("data/images/a.png", 1, b"A"), ("data/images/sp ace.png", 1, b"S"),
         ("data/images/a/x.png", 1, b"X"), ("data/images/b/x.png", 0, b""),
         ("data/images/unlisted.png", 1, b"U")], "path string, length bigint, content binary")
    parsed = train.parse_manifest(manifest)
    joined = Counter((r.filename, r.label, bytes(r.content)) for r in train.attach_blobs(parsed, blobs).collect())
    assert joined == Counter({("a.png", 1, b"A"): 1, ("a.png", 2, b"A"): 1, ("sp ace.png", 3, b"S"): 1,
                              ("a/x.png", 4, b"X"): 1, ("b/x.png", 5, b""): 1})
    assert [r.filename for r in train.missing_files(parsed, blobs).collect()] == ["gone.png"]
    assert [r.path for r in train.unlisted_blobs(parsed, blobs).collect()] == ["data/images/unlisted.png"]


def _item(asin, image=True, url="u", price=None, lowest=None, highest=None, features=None):
    p = (lambda a: None if a is None else {"amount": a, "currency_code": "USD", "formatted_price": None})
    return {"asin": asin, "title": f"t{asin}", "detail_page_link": f"l{asin}",
            "l_image": {"url": url} if image else None, "features": features, "brand": None,
            "price": p(price), "lowest_price": p(lowest), "highest_price": p(highest)}


HIT_SCHEMA = T.StructType([T.StructField("search_id", T.LongType()),
                           T.StructField("position", T.IntegerType()),
                           T.StructField("item", ITEM)])


def _searches(spark):
    # made-up captured searches covering each failure rule
    rows = [(1, 1, _item("A", features=["a", "b"])), (1, 2, _item("B", features=[])),
            (2, 1, _item("C")), (2, 2, None),
            (3, 1, _item("D")), (3, 2, _item("E", image=False)),
            (4, 1, _item("F", url=None)),
            (6, 1, _item("A"))]
    runs = spark.createDataFrame([(i, i) for i in range(1, 7)], "search_id bigint, keyword_id bigint")
    return runs, spark.createDataFrame(rows, HIT_SCHEMA)


def test_search_cases(spark):
    runs, hits = _searches(spark)
    keywords = runs.select("keyword_id")
    result = prod.ingest_products(keywords, runs, hits)
    got = Counter((r.product_no, r.main_image, r.features) for r in result.products.collect())
    assert got == Counter({("A", "u", '["a","b"]'): 1, ("B", "u", "[]"): 1, ("F", None, None): 1,
                           ("A", "u", None): 1})
    assert sorted(r.search_id for r in result.failed.collect()) == [2, 3]
    one = result.products.where("product_no = 'A'").first()
    assert (one.name, one.host_code, one.host_group, one.nation, one.version_id) == (
        "tA", "aaa", "bbb", "us", "version_xxx")


def test_price_rule_cases(spark):
    runs = spark.createDataFrame([(i, i) for i in range(1, 5)], "search_id bigint, keyword_id bigint")
    hits = spark.createDataFrame([
        (1, 1, _item("P", price="12")), (1, 2, _item("Q", highest="5")),
        (2, 1, _item("R", price="x")),
        (3, 1, _item("S", lowest=" 7 ", image=False)),
        (4, 1, _item("T", image=False)), (4, 2, _item("U", price="-3"))], HIT_SCHEMA)
    result = prod.ingest_products(runs.select("keyword_id"), runs, hits, priced=True)
    got = {r.product_no: r.price for r in result.products.collect()}
    assert set(got) == {"P", "U"} and got["P"].amount == 12 and got["U"].amount == -3
    assert sorted(r.search_id for r in result.failed.collect()) == [2, 3]


def test_replace_table_rules(spark, scratch):
    name = "fixture_replace"
    df1 = spark.createDataFrame([(1, "a")], "k int, v string")
    replace_table(spark, df1, name, scratch)
    df2 = spark.createDataFrame([("b", 2), ("c", 3)], "v string, k int")
    got = replace_table(spark, df2, name, scratch)
    assert got.columns == ["k", "v"] and sorted(map(tuple, got.collect())) == [(2, "b"), (3, "c")]
    with pytest.raises(ValidationError):
        replace_table(spark, df1, "fixture_missing", scratch, create=False)
    with pytest.raises(ValidationError):
        replace_table(spark, spark.createDataFrame([(1,)], "k int"), name, scratch)
    assert sorted(map(tuple, spark.table(name).collect())) == [(2, "b"), (3, "c")]


def test_features_text_cases(spark):
    df = spark.createDataFrame([(None,), ([],), (["a", "b"],)], "f array<string>")
    from gleaner.functions.products import features_text
    assert [r.t for r in df.select(features_text(F.col("f")).alias("t")).collect()] == [None, "[]", '["a","b"]']


def test_word_job_on_no_input(spark, scratch):
    result = run_word_count_job(_lines(spark, []), os.path.join(scratch, "empty"))
    assert result.counts.count() == 0
    assert result.metrics["lines"] == 0 and result.metrics["words"] == 0
    assert result.metrics["word_lengths"] == 0 and result.metrics["reported_mean"] is None
