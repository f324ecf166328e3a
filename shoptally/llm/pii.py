"""Detect and mask personally identifiable information (PII) using only built-in Spark functions.

Regular expressions match candidate spans, validators such as the Luhn or mod-97 checksum filter
them, and context words raise or lower their confidence score. No shuffle is required.

Null text is treated as empty. Rows are processed independently, so null and duplicate ids are
preserved. The patterns avoid backtracking and recursion on long runs, so text length is unlimited.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.llm.array_columns import bind, cumulative_scan
from shoptally.llm.columns import select_id_and_text, sanitize_text

MIN_SCORE = 0.5

_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_CONTEXT_WEIGHT = 0.35
# Words that make a nearby number less likely to be PII.
_NEGATIVE_CONTEXT_WORDS = (
    "example",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "sku",
    "tracking",
    "version",
)
_CARD_CONTEXT_WORDS = ("amex", "card", "credit", "mastercard", "visa")
_PHONE_CONTEXT_WORDS = ("call", "fax", "mobile", "phone", "tel")
_BLOCK_CHARS = 1024


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _digit_sum(span: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term_fn(digit, position)`` over all digits, with zero-based positions from the right."""
    digits = F.split(F.reverse(_extract_digits(span)), "").cast("array<int>")
    return F.aggregate(
        F.transform(digits, term_fn), F.lit(0), lambda acc, value: acc + value
    )


def is_card_number(span: Column) -> Column:
    """Check whether a span has 12 to 19 digits and passes the Luhn checksum."""

    def luhn_term(digit, position):
        return F.when((position % 2 == 1) & (digit < 9), 2 * digit % 9).otherwise(digit)

    return F.length(_extract_digits(span)).between(12, 19) & (
        _digit_sum(span, luhn_term) % 10 == 0
    )


def is_routing_number(span: Column) -> Column:
    """Check whether a nine-digit span passes the 3-7-1 checksum for US bank routing numbers."""
    return (
        _digit_sum(span, lambda digit, position: digit * F.lit([1, 7, 3])[position % 3])
        % 10
        == 0
    )


def is_iban(span: Column) -> Column:
    """Check whether a span of uppercase letters and digits passes the IBAN mod-97 checksum."""
    compact = F.replace(span, F.lit(" "))
    rotated = F.split(F.regexp_replace(compact, "^(....)(.*)$", "$2$1"), "")
    values = F.transform(rotated, lambda char: F.conv(char, 36, 10).cast("int"))

    def update_remainder(remainder, value):
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return (F.length(compact) >= 15) & (
        F.aggregate(values, F.lit(0), update_remainder) == 1
    )


def _is_ipv4(span: Column) -> Column:
    return F.forall(F.split(span, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_ipv6(span: Column) -> Column:
    num_groups = F.regexp_count(span, F.lit("[^:]+"))
    is_compressed = span.rlike("^([^:]+:)+(:[^:]+)+$") & num_groups.between(3, 7)
    return is_compressed | (num_groups == 8)


def _is_phone_number(span: Column) -> Column:
    return F.length(_extract_digits(span)).between(9, 15)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one ``kind`` of PII.

    Candidates are the leftmost non-overlapping matches of ``pattern``. Those that fail the
    ``confirm`` validator are dropped without rematching. The rest get the base ``score``, boosted
    if a ``context`` word is nearby. Spans of a ``mandatory`` kind are reported regardless of score.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] = F.isnotnull
    mandatory: bool = False


RECOGNIZERS = (
    Recognizer(
        "email",
        # Match only at the start of a run of local-part characters or right after the previous match.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        ("contact", "email", "mail", "write"),
        mandatory=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        ("address", "client", "host", "ip", "server"),
        _is_ipv4,
        mandatory=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        0.65,
        _CARD_CONTEXT_WORDS,
        is_card_number,
        mandatory=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.65,
        _PHONE_CONTEXT_WORDS,
        _is_phone_number,
        mandatory=True,
    ),
    # The next two catch numbers that the greedy patterns above merge with adjacent digits.
    Recognizer(
        "card_number",
        r"(?:4[0-9]|5[1-5]|3[47]|6[05])(?<!\w..)[0-9]{2}(?:[0-9]{11,12}|(?:[ -][0-9]{4}){3})\b",
        0.5,
        _CARD_CONTEXT_WORDS,
        is_card_number,
    ),
    Recognizer(
        "phone_number",
        r"\+[0-9]{1,3} ?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-][0-9]{4}\b",
        0.5,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.85,
        ("account", "bank", "iban", "konto", "transfer"),
        is_iban,
    ),
    Recognizer(
        "routing",
        r"[0-9](?<![\w+.-].)[0-9]{8}\b",
        0.3,
        ("aba", "bank", "routing"),
        is_routing_number,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        ("security", "social", "ssn"),
        lambda span: ~span.rlike("^(000|666|9)|-00-|0000$"),
    ),
    Recognizer(
        "local_phone",
        r"[(2-9](?<![\w+.-].)(?<![0-9] .)(?:[0-9]{3}\) ?|[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"\p{XDigit}(?<![\w:].)\p{XDigit}{0,3}+(?::\p{XDigit}{0,4}+){3,7}+(?![\w:])",
        0.6,
        ("address", "client", "host", "ip", "ipv6", "server"),
        _is_ipv6,
    ),
    Recognizer(
        "access_key",
        r"AKIA(?<!\w....)[A-Z0-9]{16}\b",
        0.85,
        ("access", "key", "secret"),
    ),
    Recognizer(
        "secret",
        r"[0-9a-f](?<!\w.)[0-9a-f]{15,}+\b",
        0.2,
        ("apikey", "bearer", "key", "passwd", "password", "secret", "token"),
    ),
)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of ``(kind, start, end, score)``, sorted by start, then recognizer order.

    Offsets are zero-based code points, and ends are exclusive. Spans of different kinds may overlap,
    but one with the same start as the previous span and no later end is dropped unless mandatory.
    """
    mandatory_kinds = [
        recognizer.kind for recognizer in recognizers if recognizer.mandatory
    ]

    def deduplicate_spans(spans):
        def should_keep(span, i):
            previous = F.get(spans, i - 1)
            is_distinct = (
                (i == 0)
                | (previous["start"] < span["start"])
                | (previous["end"] < span["end"])
            )
            return is_distinct | span["kind"].isin(mandatory_kinds)

        return F.filter(spans, should_keep)

    span_arrays = [
        _match_spans(text, recognizer, rank, min_score)
        for rank, recognizer in enumerate(recognizers)
    ]
    return F.transform(
        bind(F.sort_array(F.concat(*span_arrays)), deduplicate_spans),
        lambda span: F.struct(
            *(span[key].alias(key) for key in ("kind", "start", "end", "score"))
        ),
    )


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from ``detect_pii_spans`` for each row."""
    spans = detect_pii_spans(F.col("text"), recognizers, min_score)
    return select_id_and_text(docs).select("doc_id", spans.alias("spans"))


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag like ``<EMAIL>``, keeping all rows and columns.

    Overlapping spans are merged under the first span's tag. Null or PII-free text is unchanged.
    """

    def mask_text(text):
        return bind(
            detect_pii_spans(text, recognizers, min_score),
            lambda spans: F.when(F.size(spans) > 0, _replace_spans(text, spans)),
        )

    return docs.withColumn("text", F.coalesce(bind(sanitize_text(), mask_text), "text"))


def _match_spans(
    text: Column, recognizer: Recognizer, rank: int, min_score: float
) -> Column:
    """Return one recognizer's spans, deriving offsets from cumulative match and gap lengths."""

    def build_spans(matches, gaps):
        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )

        def build_span(end, i):
            fields = {
                "start": end - F.length(matches[i]),
                "rank": F.lit(rank),
                "end": end,
                "kind": F.lit(recognizer.kind),
                "score": _score_span(recognizer, gaps[i], gaps[i + 1]),
            }
            aliased_fields = (value.alias(name) for name, value in fields.items())
            return F.when(recognizer.confirm(matches[i]), F.struct(*aliased_fields))

        threshold = 0.0 if recognizer.mandatory else min_score
        spans = F.transform(cumulative_scan(segment_lengths, operator.add), build_span)
        return F.filter(spans, lambda span: span["score"] >= threshold)

    def build_spans_or_empty(matches):
        matched_spans = bind(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, matched_spans).otherwise(F.array())

    return bind(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_or_empty
    )


def _score_span(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    context = F.concat_ws(
        " ",
        F.right(text_before, F.lit(_CHARS_BEFORE)),
        F.left(text_after, F.lit(_CHARS_AFTER)),
    )

    def contains_any(words):
        return context.rlike(rf"(?i)(?<!\p{{L}})({'|'.join(words)})(?!\p{{L}})").cast(
            "int"
        )

    has_context_word = (
        contains_any(recognizer.context) if recognizer.context else F.lit(0)
    )
    score = recognizer.score + _CONTEXT_WEIGHT * (
        has_context_word - contains_any(_NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)), 2)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags, splitting the text into blocks to avoid a full scan per substring."""

    def build_masked_text(blocks, running_max_ends):
        def slice_text(start, end):
            first_block, last_block = (
                (offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
            )
            selected_blocks = F.transform(
                F.sequence(first_block, last_block), lambda i: F.get(blocks, i)
            )
            return F.substring(
                F.array_join(selected_blocks, ""), start % _BLOCK_CHARS + 1, end - start
            )

        def build_segment(span, i):
            previous_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), tag),
            )

        tail = F.substr(text, F.element_at(running_max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    return bind(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0),
        lambda blocks: bind(
            cumulative_scan(spans["end"], F.greatest),
            lambda ends: build_masked_text(blocks, ends),
        ),
    )
