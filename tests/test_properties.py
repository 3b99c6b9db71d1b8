"""Property tests: the tokenizer and counts against plain Python."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gleaner.operators import text as text_ops

ALPHABET = st.sampled_from(list("aZ'  \t\r\n1é-xY ​　_"))
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=30), max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_tokens_and_counts_match_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string").repartition(3)
    counts = {r.word: r["count"] for r in text_ops.word_count(text_ops.tokens(df)).collect()}
    want = Counter(w for x in lines for w in re.findall(r"[A-Za-z']+", x))
    assert counts == dict(want)
    metrics = text_ops.text_metrics(df).first()
    assert metrics.words == sum(want.values())
    assert metrics.empty_lines == sum(1 for x in lines if not x.strip())
    assert metrics.word_lengths == sum(len(w) * n for w, n in want.items())


LABEL_CHARS = st.sampled_from(list("ab.,012 -+\r\"x"))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.text(alphabet=LABEL_CHARS, max_size=12), max_size=15))
def test_manifest_parse_matches_python(spark, lines):
    from gleaner.operators.training import manifest_rejects, parse_manifest
    df = spark.createDataFrame([("m", i, x) for i, x in enumerate(lines)],
                               "source string, line_no bigint, line string")
    want_parsed, want_rejects = {}, {}
    for i, line in enumerate(lines):
        fields = line.split(",")
        label = fields[1] if len(fields) > 1 else None
        if label is not None and re.fullmatch(r"\s*[+-]?[0-9]+\s*", label, re.ASCII):
            want_parsed[i] = (fields[0], int(label.strip()))
        else:
            want_rejects[i] = "no_label" if len(fields) < 2 else "bad_label"
    assert {r.line_no: (r.filename, r.label) for r in parse_manifest(df).collect()} == want_parsed
    assert {r.line_no: r.reason for r in manifest_rejects(df).collect()} == want_rejects
