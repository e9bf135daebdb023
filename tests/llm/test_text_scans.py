"""Personal data and secrets against plain regular expressions. All credentials and numbers are made up for the test."""

import random
import re
import time

from pyspark.sql import functions as F

from filmlake.llm import personal_data, secret_scan

ALPHABET = ["a", "é", "@", ".", "+", "0", "1", "23", " ", "-", "(", "token", "Secret", "=", ":", '"', "AKIA", "0123456789abcdef", "𝒳", "\n"]


def _texts(seed, n=400):
    rng = random.Random(seed)
    return [None, "", *("".join(rng.choice(ALPHABET) for _ in range(rng.randrange(40))) for _ in range(n))]


def _joined(found):
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def _personal(text):
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m.group().split(".")):
            found.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m.group())
        if 12 <= len(digits) <= 19 and personal_data.luhn(digits):
            found.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15:
            found.append((m.start(), 3, "phone", m.end()))
    return _joined(found)


def _secrets(text):
    found = []
    for m in re.finditer(r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text, re.A):
        if len(m.group(2)) >= 8:
            found.append((m.start(), 0, "assign", m.end()))
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 32]
    return _joined(found)


def _frame(spark, texts):
    return spark.createDataFrame([(i, x, "clash") for i, x in enumerate(texts)], "doc_id long, text string, personal_data string")


def test_personal_data_spans(spark):
    texts = _texts(1)
    rows = personal_data.find_personal_data(_frame(spark, texts)).select("doc_id", personal_data.span_text(F.col("personal_data"))).collect()
    assert {i: s for i, s in rows} == {i: _personal(x or "") for i, x in enumerate(texts)}


def test_redaction_keeps_the_rest(spark):
    texts = ["write to jo@mail.example.com or +1 (017) 555-7713 now", None, "nothing here"]
    rows = personal_data.redact(_frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["write to [email] or [phone] now", None, "nothing here"]


def test_secret_spans(spark):
    texts = _texts(2)
    found = secret_scan.find_secrets(_frame(spark, texts), [0.0] * secret_scan.SYMBOLS**2, margin=1.0)
    rule = F.filter("secrets", lambda s: s["kind"] != "random")
    assert {i: s for i, s in found.select("doc_id", secret_scan.span_text(rule)).collect()} == {i: _secrets(x or "") for i, x in enumerate(texts)}


def test_random_string_is_told_from_an_identifier(spark):
    words = [(w, 0) for w in ["internationalisation", "configuration_manager", "understanding", "characteristics"] * 20]
    ratio = secret_scan.fit_ratio(spark.createDataFrame(words, "token string, secret int"))
    texts = ["key q7XzR2vK9mWp4TgB8nYc1LdF here", "an internationalisation_manager here"]
    rows = secret_scan.find_secrets(_frame(spark, texts), ratio).orderBy("doc_id").collect()
    assert [[s.kind for s in r.secrets] for r in rows] == [["random"], []]


def test_random_strings_that_a_rule_found_are_not_reported_again(spark):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"
    parts = ["token=", "AKIA", "/", " ", "x ", "0123456789abcdef" * 2, "é "]
    texts = ["".join(rng.choice(parts) + "".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(12)) for _ in range(200)]
    ratio = [2.0] * secret_scan.SYMBOLS**2
    for text, row in zip(texts, secret_scan.find_secrets(_frame(spark, texts), ratio).orderBy("doc_id").collect(), strict=True):
        rules = [(s.start, s.end) for s in row.secrets if s.kind != "random"]
        tokens = [m.span() for m in re.finditer(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", text)]
        expected = [(a, b) for a, b in tokens if not any(start < b and a < end for start, end in rules)]
        assert [(s.start, s.end) for s in row.secrets if s.kind == "random"] == expected


def test_time_grows_with_the_text(spark):
    """One text of many secrets takes about as long as the same secrets in many texts."""
    line = "token=q7XzR2vK9mWp4TgB8nYc1LdF and Zq7XzR2vK9mWp4TgB8nYc1LdF\n"
    seconds = []
    for rows, lines in ((200, 200), (1, 40_000)):
        frame = spark.range(0, rows, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit(line), lines).alias("text"))
        found = secret_scan.find_secrets(frame, [2.0] * secret_scan.SYMBOLS**2)
        begin = time.monotonic()
        assert found.select(F.sum(F.size("secrets"))).first()[0] == 80_000
        seconds.append(time.monotonic() - begin)
    assert seconds[1] < 4 * seconds[0] + 2
