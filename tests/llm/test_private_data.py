"""Personal data against plain regular expressions and a direct computation of disclosure. All data is made up."""

import random
import re

from pedalflow.llm import private_data
from tests.llm.corpus import frame

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def direct(text):
    spans = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        if kind == "email" and "@" not in (text or ""):
            continue  # the plain pattern takes minutes on a very long word
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), number, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for *_, s in sorted(spans))


def odd_texts():
    rng = random.Random(2)
    parts = ["a.b+c@x.org", "me@mail.example.com", "_x@", "@y.z", "4012 8888 8888 1881", "4012-8888-8888-1881", "49927398716 0",
             "79927398713", "1.2.3.4", "255.255.0.256", "010.0.0.1", "+1 (202) 555-0143", "+49 30 1234567", "+", "(", "-", "é",
             "😀", "x", " ", " ", "\n", ".", "@", "5", "17", "4111111111111111"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500)]
    return [*texts, None, "", " \n", texts[0], "a" * 300_000, "1 " * 100_000, "1.1." * 50_000, "4111111111111111 x " * 900,
            "a@b.com_x@c.de"]


def test_personal_data_equals_plain_patterns(spark):
    rows = [(None if i % 97 == 5 else i % 1400, t, "en", "s", "x", "y") for i, t in enumerate(odd_texts())]
    found = private_data.find(frame(spark, rows)).select("doc_id", "text", private_data.written("spans").alias("s")).collect()
    assert sorted((r[0] or -1, r[1] or "", r[2]) for r in found) == sorted(
        (r[0] or -1, r[1] or "", direct(r[1])) for r in rows)


def test_a_word_that_only_occurs_with_an_address_is_removed(spark):
    rng = random.Random(4)
    common = ["river", "stone", "walks", "green", "paper", "under", "light", "seven"]

    def prose(n):
        return " ".join(rng.choices(common, k=n))

    texts = [f"{prose(9)} Quillon {prose(2)} q.marsh@example.org {prose(9)}" for _ in range(12)]
    texts += [f"{prose(5)} Quillon {prose(5)}"] + [prose(20) for _ in range(600)]
    # Copies of one text prove nothing about the odd word in it.
    texts += [f"green Zimbel paper z@example.org light {i}" for i in range(30)]
    rows = [(i, t, "en", "s", "x", "y") for i, t in enumerate(texts)]
    found = private_data.sanitised(private_data.find(frame(spark, rows))).orderBy("doc_id").collect()
    for row in found[:13]:
        kinds = [s["kind"] for s in row["spans"]]
        assert kinds == (["remove", "email"] if row["doc_id"] < 12 else ["remove"])
        assert "Quillon" not in row["safe_text"] and "@" not in row["safe_text"]
        start = row["text"].index("Quillon")
        assert (row["spans"][0]["start"], row["spans"][0]["end"]) == (start, start + 7)
    assert all(not r["spans"] and r["safe_text"] == r["text"] for r in found[13:613])
    assert all(r["safe_text"] == f"green Zimbel paper [email] light {i}" for i, r in enumerate(found[613:]))


def test_an_empty_table_gives_no_rows(spark):
    assert private_data.sanitised(private_data.find(frame(spark, []))).count() == 0
