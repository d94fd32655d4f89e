"""Personal data spans against plain regular expressions.  All identifiers are made up for the tests."""

from __future__ import annotations

import random
import re

from pricelab.llm.personal import mask_personal, with_personal_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def valid(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    if kind == "ip":
        return all(int(p) <= 255 for p in hit.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def brute(text):
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        out += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return [(s, k, e) for s, _, k, e in sorted(out)]


def made_up(seed=1):
    rng = random.Random(seed)
    bits = ["4111 1111 1111 1111", "4111-1111 11111111", "5500005555555559", "+1 (443) 555-0174", "+49.30.1234567", "10.0.0.255", "1.2.3.256",
            "1.2.3.4.5.6.7.8", "a.b@c.example", "x@y.z_q@r.example", "@", "+", "é", "😀", " ", "-", ".", "7", "12", "000", "words ", "\n", "a@b", "(", ")"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(14))) for _ in range(400)]
    return [None, "", "no data", "9" * 60_000, "1 2-" * 20_000, "+1" * 5_000, "a@b" + ".c" * 20_000] + texts + texts[:3]


def test_fixed_kinds_equal_plain_search(spark):
    texts = made_up()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for r in with_personal_spans(df).collect():
        assert [(s.start, s.kind, s.end) for s in r.spans if s.kind != "context"] == brute(texts[r.doc_id]), texts[r.doc_id][:200]


def test_context_finds_identifiers_of_unknown_form(spark):
    texts = [f"So my contact is u{k}@mail.example today" for k in range(12)]
    texts += ["Well my contact is zx-99812-k today", "parcel number zx-77777-k is here", "also known: zx-99812-k."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in mask_personal(df).collect()}
    assert found[0] == "So my contact is [email] today"
    assert found[12] == "Well my contact is [context] today"
    assert found[13] == texts[13]
    assert found[14] == "also known: [context]."


def test_context_goes_on_past_earlier_identifiers(spark):
    texts = [f"account ab-{1000 + k} code u{k}@mail.example" for k in range(12)]
    texts += ["account qr-5521 code zx-9981", "1 22 333 4444 account qr-5522 code zx-9982", "parcel code zx-7777"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in mask_personal(df).collect()}
    assert found[12].endswith(" code [context]") and found[13].endswith(" code [context]")
    assert found[14] == texts[14]


def test_masking_keeps_rows_and_columns(spark):
    rows = [(1, None, "x"), (2, "call +1 (443) 555-0174 now", "y"), (2, "call +1 (443) 555-0174 now", "y"), (None, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = mask_personal(df)
    assert got.columns == df.columns
    assert sorted(got.collect(), key=str) == sorted([(1, None, "x"), (2, "call [phone] now", "y"), (2, "call [phone] now", "y"), (None, "", None)], key=str)
    assert mask_personal(df.limit(0)).collect() == []
