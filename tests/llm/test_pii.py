"""Tests for PII detection and masking, using reference regexes and hand-written cases.

Every address, number and key in this file is synthetic or a published test value.
"""

import operator
import random
import re
from itertools import accumulate

from pyspark.sql import functions as F

from shoptally.llm.array_columns import cumulative_scan
from shoptally.llm.pii import find_pii, mask_personal_data
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_rows_equal, get_physical_plan, collect_tuples

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(span):
    return [int(char) for char in span if char.isdigit()]


def passes_luhn(span):
    terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(span)[::-1])
    )
    return 12 <= len(extract_digits(span)) <= 19 and sum(terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, validate) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if validate(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts):
    spans_by_doc = dict(
        collect_tuples(find_pii(make_documents_df(spark, enumerate(texts))))
    )
    return [
        [tuple(span.values()) for span in spans_by_doc[doc_id]]
        for doc_id in range(len(texts))
    ]


def test_required_pii_types_match_reference_regexes_on_random_texts(spark):
    fragments = [
        *"0159..--  @@+()a_🙂\n",
        "255",
        "256",
        "0000",
        "1.2.3.4",
        "a@b.c",
        "+49 30",
        CARD_NUMBER,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 400 + "1.2.3.4",
        f"1 {CARD_NUMBER}",
    ]
    actual = [
        [s[:3] for s in spans if s[0] in REFERENCE_RULES]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32.": [("iban", 3, 30, 0.85)],
        "IBAN DE89370400440532013000": [("iban", 5, 27, 1.0)],
        "IBAN DE88370400440532013000": [],
        "routing 011000015": [("routing", 8, 17, 0.65)],
        "routing 011000016, or 011000015": [],
        "is 011000015": [],
        "078-05-1120": [("ssn", 0, 11, 0.5)],
        "serial 078-05-1120": [],
        "SSN 666-05-1120": [],
        "Call (202) 555-0143": [("local_phone", 5, 19, 0.75)],
        "202-555-0143": [],
        "call +1 202 555 0143": [("phone", 5, 20, 1.0)],
        "at 2001:db8::8a2e:370 or 10:11:12:13": [("ipv6", 3, 21, 0.6)],
        f"AKIA{'X' * 16}": [("access_key", 0, 20, 0.85)],
        f"api_token = {'0a' * 10}": [("secret", 12, 32, 0.55)],
        f"commit {'0a' * 10}": [],
        f"Visa {CARD_NUMBER}": [("card", 5, 24, 1.0)],
        f"{CARD_NUMBER} 12 2031": [("card_number", 0, 19, 0.5)],
        f"+1 (202) 555-0143 {CARD_NUMBER}": [
            ("phone_number", 0, 17, 0.5),
            ("card_number", 18, 37, 0.5),
        ],
        f"{CARD_NUMBER} (sample)": [("card", 0, 19, 0.3)],
    }
    assert dict(zip(cases, collect_pii_spans(spark, cases))) == cases


def test_handles_edge_case_and_adversarial_texts(spark):
    adversarial_texts = ["7" * 300_000, "7 " * 150_000, "a." * 150_000]
    adversarial_texts += ["a@" + "b." * 100_000 + "c", "+1" + " " * 10**5]
    *spans_per_text, repeated_email_spans = collect_pii_spans(
        spark, [*EDGE_CASE_TEXTS, *adversarial_texts, "é a@b.c" * 30_000]
    )
    assert [len(spans) for spans in spans_per_text] == [0] * len(EDGE_CASE_TEXTS) + [
        0,
        0,
        0,
        1,
        0,
    ]
    assert [span[1] for span in repeated_email_spans] == list(range(2, 210_000, 7))


def test_masking_replaces_only_pii_spans(spark):
    three_block_prefix = "é\n" * 1536
    cases = {
        "🙂 a@b.cd,10.0.0.1": "🙂 <EMAIL>,<IP>",
        f"{CARD_NUMBER} ok": "<CARD> ok",
        "x me@10.0.0.1.net+1 202 555 0143 y": "x <EMAIL><PHONE> y",
        f"{three_block_prefix}a@b.c {'🙂' * 2042}1.1.1.1": f"{three_block_prefix}<EMAIL> {'🙂' * 2042}<IP>",
        "é a@b.c" * 20_000: "é <EMAIL>" * 20_000,
    }
    rows = [(None, text) for text in [*cases, *EDGE_CASE_TEXTS]]
    masked_df = mask_personal_data(make_documents_df(spark, rows))
    assert_rows_equal(
        masked_df,
        make_documents_df(spark, [(None, cases.get(text, text)) for _, text in rows]),
    )


def test_plan_has_no_python_udfs_or_shuffles(spark):
    docs_df = spark.range(5).selectExpr("id AS doc_id", "string(id) AS text")
    for result_df in (find_pii(docs_df), mask_personal_data(docs_df)):
        assert not re.search(
            "Python|Pandas|Arrow|Exchange", get_physical_plan(result_df)
        )


def test_cumulative_scan_computes_running_sum_and_max(spark):
    arrays = [[(7 * i) % 11 for i in range(size)] for size in range(1, 40)]
    arrays_df = spark.createDataFrame([(values,) for values in arrays], "v array<int>")
    result_df = arrays_df.select(
        *(
            cumulative_scan(F.col("v"), combine)
            for combine in (operator.add, F.greatest)
        )
    )
    assert_rows_equal(
        result_df, [(list(accumulate(v)), list(accumulate(v, max))) for v in arrays]
    )
