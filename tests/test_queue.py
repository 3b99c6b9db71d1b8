import json
import unicodedata
import re
from collections import Counter, defaultdict

import pytest

from gleaner.plans import keywords, queue
from oracle import assert_same_rows, duck, rows_of_df


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["queue_payload_quarantine", "queue_redeliveries",
                                  "queue_backlog", "queue_to_search_latency"])
def test_reports_match_sql(spark, data_dir, tables, name):
    root = f"{data_dir}/{tables}"
    assert_same_rows(getattr(queue, name)(spark, root), root,
                     getattr(queue, name.upper() + "_SQL"))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_drain_matches_sql(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    assert_same_rows(queue.keyword_queue_drain(spark, root), root, queue.DRAINED_SQL)


def _python_valid(payload):
    try:
        obj = json.loads(payload)
    except ValueError:
        return False
    return isinstance(obj, dict) and type(obj.get("keyword_id")) is int


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_payload_rules_agree_with_python(spark, data_dir, tables):
    rows = duck(f"{data_dir}/{tables}").sql("SELECT DISTINCT payload FROM keyword_queue").fetchall()
    from gleaner.functions.queue import decode_payload
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(r[0],) for r in rows], "payload string")
    got = {r.payload: r.valid for r in df.select("payload", decode_payload(F.col("payload")).valid.alias("valid")).collect()}
    assert got == {r[0]: _python_valid(r[0]) for r in rows}


def _norm(t):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", t).lower()).strip()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_keyword_duplicates_brute_force(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    rows = duck(root).sql("SELECT keyword_id, keyword FROM search_keywords").fetchall()
    groups = defaultdict(list)
    for kid, kw in rows:
        if kw is not None and _norm(kw):
            groups[_norm(kw)].append(kid)
    want = {(k, len(v), min(v), tuple(sorted(v))) for k, v in groups.items() if len(v) >= 2}
    got = set(rows_of_df(keywords.keyword_text_duplicates(spark, root)))
    assert got == want


def test_drain_quarantine_matches_report(spark, sf001, scratch):
    import os
    from gleaner.streaming.queue import DrainPaths, drain_queue, quarantine_table
    paths = DrainPaths.under(os.path.join(scratch, "drain"))
    drain_queue(spark, sf001, paths)
    got = Counter(rows_of_df(quarantine_table(spark, paths).select("msg_id", "payload", "reason")))
    want = Counter(rows_of_df(queue.queue_payload_quarantine(spark, sf001).select("msg_id", "payload", "reason")))
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_error_table_matches_sql(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    assert_same_rows(queue.keyword_queue_drain_dlq(spark, root), root, queue.QUEUE_ERRORS_SQL)


# Made-up payloads and the first thing wrong with each.
FAULTS = {
    '{"keyword_id":1}': None, '{"keyword_id":1,"keyword":null,"category":null,"index":null,"more":[]}': None,
    '{"keyword_id":1,"x":1,"x":2}': None, '{"keyword_id":-9223372036854775808,"index":9223372036854775807}': None,
    "": ("not_json", None), "{": ("not_json", None), "{'keyword_id':1}": ("not_json", None), '{"keyword_id":01}': ("not_json", None),
    "null": ("not_object", None), "[]": ("not_object", None), ' "a" ': ("not_object", None), "NaN": ("not_json", None),
    "{}": ("bad_field", "keyword_id"), '{"keyword_id":null,"index":"x"}': ("bad_field", "keyword_id"),
    '{"keyword_id":1.0}': ("bad_field", "keyword_id"), '{"keyword_id":1e0}': ("bad_field", "keyword_id"),
    '{"keyword_id":9223372036854775808}': ("bad_field", "keyword_id"), '{"Keyword_id":1}': ("bad_field", "keyword_id"),
    '{"keyword_id":1,"category":{},"keyword":5}': ("bad_field", "keyword"), '{"keyword_id":1,"category":true}': ("bad_field", "category"),
    '{"keyword_id":1,"index":"2"}': ("bad_field", "index"), '{"keyword_id":1,"index":2.5}': ("bad_field", "index"),
}


def test_first_fault_of_each_payload(spark):
    from gleaner.functions.queue import payload_fault
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(p,) for p in FAULTS], "payload string")
    found = {r["payload"]: r["fault"] and tuple(r["fault"]) for r in df.select("payload", payload_fault(F.col("payload")).alias("fault")).collect()}
    assert found == FAULTS


def test_repeated_names_are_accepted_in_any_session(spark, scratch):
    rows = [(1, None, '{"keyword_id":1,"x":1,"x":2}'), (2, None, '{"keyword_id":2,"index":"2"}')]
    from gleaner.sources.tables import SCHEMAS
    spark.createDataFrame(rows, SCHEMAS["keyword_queue"]).write.parquet(f"{scratch}/keyword_queue.parquet")
    other = spark.newSession()
    other.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    assert {r["keyword_id"] for r in queue.keyword_queue_drain(other, scratch, f"{scratch}/out").collect()} == {1, 2}
    errors = queue.keyword_queue_drain_dlq(other, scratch, f"{scratch}/errors")
    assert [(r["msg_id"], r["field"]) for r in errors.collect()] == [(2, "index")]
    # A second run over the same queue adds nothing.
    assert queue.keyword_queue_drain_dlq(other, scratch, f"{scratch}/errors").count() == 1
