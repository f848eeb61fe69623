"""Personal data: fixed forms against plain regular expressions, and what patterns reveal.

All names, numbers and addresses are made up for these tests.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tessera.llm.jobs import document_personal_data
from tessera.llm.personal_data import as_text, find_personal_data

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def expected(text: str | None) -> str:
    out = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) <= 255
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def searched(docs) -> list:
    return find_personal_data(docs).select("doc_id", as_text(F.col("base")).alias("base"), as_text(F.col("revealed")).alias("revealed")).collect()


def test_forms_equal_plain_search(spark):
    texts = ["a@b.c.@d.e x@y@z.com a@b", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0255 1.2.3", "é😀 4111-1111-1111-1111, 4111 1111 1111 1112",
             "+1 (523) 555-1055 +12345678901234567890 4111111111111111 +1-2", "", None, "x" * 3000 + " " + "7" * 3000 + "1 " * 3000,
             "+1" + " " * 3000, "a@b.cc 1.2.3.4 " * 700, "x\n+49 30 5550 199\ny@z.de"]
    rows = [(i, text) for i, text in enumerate(texts)] + [(1, "same id, 9.9.9.9"), (None, "no id, 8.8.8.8")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id bigint, text string, base string")
    got = searched(docs)
    assert sorted((r.doc_id or -1, r.base) for r in got) == sorted((i or -1, expected(text)) for i, text in rows)
    assert searched(docs.limit(0)) == []


def test_words_before_known_numbers_reveal_unknown_ones(spark):
    rows = [(i, f"Good day. Please call me on +1 555 010{i} {i}77 any time") for i in range(6)]
    rows += [(6, "Please call me on 555-0199 44 soon"), (7, "My number, 555-0199 44, is old"), (8, "order no 555-0177 33 came"),
             (9, "The order was placed on 2016 and me on time")]
    got = {r.doc_id: r.revealed for r in searched(spark.createDataFrame(rows, "doc_id bigint, text string"))}
    assert {i: spans for i, spans in got.items() if spans} == {6: "phone:18:29", 7: "phone:11:22"}


def test_copies_of_one_number_are_no_evidence(spark):
    rows = [(i, "call me on +1 555 0100 200") for i in range(50)] + [(50, "call me on 555-0199 44")]
    assert not any(r.revealed for r in searched(spark.createDataFrame(rows, "doc_id bigint, text string")))


def test_counts_follow_the_kinds_of_the_spans(spark, tmp_path):
    rows = [(1, "4111111111111111"), (2, "a@b.cc d@e.ff 1.2.3.4 +1 555 0100 200"), (3, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = document_personal_data(spark, str(tmp_path)).orderBy("doc_id").select("n_email", "n_ip", "n_card", "n_phone").collect()
    assert [tuple(r) for r in got] == [(0, 0, 1, 0), (2, 1, 0, 1), (0, 0, 0, 0)]
