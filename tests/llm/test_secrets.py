"""Secret scans against plain regular expressions. All keys and passwords are made up by random numbers for the test."""

import random
import re
import string
import time

from shopmarts.llm.secrets import ASSIGN, KINDS, redact_secrets, scan_secrets

ALPHANUMERIC = string.ascii_letters + string.digits


def plain_spans(text):
    found = []
    for kind, pattern, group, least in (("assign", ASSIGN, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)):
        found += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def scanned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [(s.start, s.end, KINDS[s.kind]) for s in r.secrets] for r in scan_secrets(docs).collect()}


def test_known_formats_equal_plain_expressions(spark):
    pick = random.Random(3)
    parts = ["password", "API_key", "apikey", "token", '"', "'", " ", "  ", ":", "=", "= ", "AKIA", "AKIAAKIA", "0123456789ab", "deadbeef", "word", "é猫", "🙂", "\\n", "A1B2C3D4E5F6G7"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(60))) for _ in range(150)] + [None, ""]
    for i, found in scanned(spark, texts).items():
        assert [s for s in found if s[2] != "random"] == plain_spans(texts[i])


def test_a_lone_random_key_is_found(spark):
    found = 0
    for seed in range(8):
        key = "".join(random.Random(seed).choices(ALPHANUMERIC, k=40))
        spans = scanned(spark, [f"see {key} there", "plain words of text only"])
        found += spans[0] == [(4, 44, "random")]
        assert spans[1] == []
    assert found >= 7


def test_many_matches_in_one_text_take_seconds(spark):
    pick = random.Random(1)
    text = " ".join("".join(pick.choices("0123456789abcdef", k=16)) for _ in range(20_000))
    begun = time.monotonic()
    assert len(scanned(spark, [text])[0]) == 20_000
    assert time.monotonic() - begun < 60


def test_redaction_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([("token=abcdefghijkl end", "mine", "x"), (None, "mine", "x")], "text string, secrets string, _text string")
    assert sorted(map(tuple, redact_secrets(docs).collect()), key=str) == [("[secret] end", "mine", "x"), (None, "mine", "x")]
