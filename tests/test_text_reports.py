"""Text and keyword reports against plain Python."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from gleaner.plans import keywords, text
from oracle import duck, rows_of_df


def _lines(body):
    pieces = body.split("\n")
    return [p.removesuffix("\r") for p in (pieces[:-1] if pieces[-1] == "" else pieces)]


def _files(root, table="text_files", key="path", column="body"):
    return duck(root).sql(f"SELECT {key}, {column} FROM {table} WHERE {column} IS NOT NULL").fetchall()


def _words(line):
    return re.findall("[A-Za-z']+", line)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_text_reports(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    lines = [(path, n, line) for path, body in _files(root) for n, line in enumerate(_lines(body), 1)]
    assert Counter(rows_of_df(text.text_line_scan(spark, root))) == Counter(lines)
    per_file = Counter((path, word) for path, _, line in lines for word in _words(line))
    assert set(rows_of_df(text.word_count_per_file(spark, root))) == {(*k, n) for k, n in per_file.items()}
    counts, lengths = Counter(), Counter()
    for (_, word), n in per_file.items():
        counts[word] += n
        lengths[len(word)] += n
    assert set(rows_of_df(text.word_length_histogram(spark, root))) == set(lengths.items())
    best = sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:100]
    assert sorted(rows_of_df(text.top_words(spark, root))) == [(i, *x) for i, x in enumerate(best, 1)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_words_of_documents(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    counts = Counter(word for _, body in _files(root, "documents", "doc_id", "text") for word in _words(body))
    assert set(rows_of_df(text.documents_word_count(spark, root))) == set(counts.items())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_one_keyword_stays_of_each_text_and_category(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    groups = defaultdict(list)
    for keyword_id, index, keyword, category in duck(root).sql("SELECT keyword_id, index, keyword, category FROM search_keywords").fetchall():
        norm = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", keyword or "").lower()).strip()
        if norm:
            groups[norm, category and category.strip().lower()].append((keyword_id, index))
    want = {(*key, *min(rows), len(rows)) for key, rows in groups.items()}
    found = keywords.keyword_dedup(spark, root).select("norm_keyword", "norm_category", "keyword_id", "index", "members")
    assert set(rows_of_df(found)) == want
