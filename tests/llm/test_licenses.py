"""License scans against a plain search, and notices with changed words."""

import random
import re

from shopmarts.llm.licenses import PHRASES, license_report, scan_licenses

DOCS = "doc_id long, text string, words string, row int"  # the last two clash with names that the scan uses


def spans(spark, texts, **templates):
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], DOCS)
    return {r.doc_id: (r.n_words, [(s.start, s.label, round(s.share, 2)) for s in r.licenses]) for r in scan_licenses(docs, **templates).collect()}


def plain_search(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label, 1.0) for label, phrases in PHRASES.items() for p in phrases for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), sorted(found)


def test_phrases_equal_a_plain_search(spark):
    pick = random.Random(5)
    parts = ["cc", "by", "CC BY", "cc-by", "General", "public", "license", "all rights", "reserved", "é", "İby", "\n", "all", "4"]
    texts = [" ".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(60)] + [None, "", "...", "cc by " * 3000]
    assert spans(spark, texts, notices={}) == {i: plain_search(t) for i, t in enumerate(texts)}


def test_notices_may_differ_in_a_few_words(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    added = notice.replace("obtaining a copy", "who is obtaining a copy")
    texts = [f"one two {notice}", added, notice[:60], f"{notice}. {notice}", "released under the same MIT license", "released under the"]
    found = spans(spark, texts, phrases={})
    assert found[0] == (22, [(2, "mit", 1.0)])
    assert found[1][1] == [(0, "mit", 1.0)]
    assert found[2][1] == found[5][1] == []
    assert [s[0] for s in found[3][1]] == [0, 20]
    assert found[4][1] == [(0, "mit", 1.0)]


def test_repeated_and_null_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(1, "cc by"), (1, "cc by"), (None, None), (None, "all rights reserved")], "doc_id long, text string")
    rows = scan_licenses(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words, len(r.licenses)) for r in rows) == [(0, 0, 0), (0, 3, 1), (1, 2, 1), (1, 2, 1)]
    assert scan_licenses(docs.limit(0)).collect() == []


def test_report_columns(spark, tmp_path):
    texts = [(1, "x CC BY, all rights reserved; cc by"), (2, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: tuple(r)[1:] for r in license_report(spark, str(tmp_path)).collect()}
    assert rows == {1: (8, 3, 1, 6, "cc-by,reserved", "cc-by,reserved", 1.0), 2: (0, 0, None, None, "", "", 0.0)}
