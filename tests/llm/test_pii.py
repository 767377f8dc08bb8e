"""The addresses, numbers and accounts below are made up for these tests."""

import re

import pytest

from loanwise.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def confirmed(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def brute_force(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if confirmed(kind, m[0])]


TEXTS = [
    None, "", " ", "nothing here",
    "mail a.b+c@ex-ample.co.uk, or x@y.z_d@e.f and a@b@c.d; not a@b",
    "ip 1.2.3.4.5.6.7.8 and 256.1.1.1, 0255.001.0.000 in 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 41111111111111111111111",
    "call +49 (30) 1234-5678. or +1 2 or ++4412345678901234567 +1-800-555-0199x",
    "é𝄞ü 𝄞 pay 5500 0000 0000 0004\nto é@x.de 𝄞 a@x.de +4917012345678",
    "x@y." + "a." * 3000 + "b " + "7 " * 9000 + "a" * 50000 + " 9.9.9.9",
    "1.1.1.1 " * 500 + "q@w.er " * 500,
    "GB82 WEST 1234 5698 7654 32 then GB82 WEST 1234 5698 7654 33",
]


@pytest.fixture(scope="module")
def found(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    return {r["doc_id"]: r["spans"] for r in pii.find_pii(df).collect()}


@pytest.mark.parametrize("i", range(len(TEXTS)))
def test_spans_are_those_of_the_plain_patterns(found, i):
    assert [(s["kind"], s["start"], s["end"]) for s in found[i] if s["kind"] in PLAIN] == brute_force(TEXTS[i])


def test_account_numbers_need_a_valid_mod_97_sum(found):
    accounts = [s for s in found[11] if s["kind"] == "iban"]
    assert [(s["start"], s["end"]) for s in accounts] == [(0, 27)]


def test_context_words_raise_the_score(spark):
    df = spark.createDataFrame([(1, "my visa card 4111111111111111"), (2, "code 4111111111111111")], "doc_id long, text string")
    score = {r["doc_id"]: r["spans"][0]["score"] for r in pii.find_pii(df).collect()}
    assert score[1] > score[2]


def test_access_tokens_need_a_context_word(spark):
    made_up = "0123456789abcdef0123456789abcdef01234567"
    texts = [f'token = "{made_up}"', f"commit {made_up}", "secret " + "a" * 50, f"{'x ' * 30}API-key: {made_up} {made_up}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in pii.find_pii(df).collect()}
    assert spans == {0: [("token", 9, 49)], 1: [], 2: [], 3: [("token", 69, 109)]}
    masked = {r["doc_id"]: r["text"] for r in pii.mask_pii(df).collect()}
    assert masked[0] == 'token = "[TOKEN]"' and masked[1] == texts[1] and masked[2] == texts[2]


def test_masking_leaves_other_text_and_columns_alone(spark):
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string")
    out = {r["doc_id"]: r["text"] for r in pii.mask_pii(df).collect()}
    assert [out[i] for i in range(4)] == TEXTS[:4]
    assert out[6] == "card [CARD], 4111-1111-1111-1112 and 41111111111111111111111"
    assert all(not brute_force(t) for t in out.values())


def test_no_documents_give_no_rows(spark):
    assert pii.find_pii(spark.createDataFrame([], "doc_id long, text string")).count() == 0
