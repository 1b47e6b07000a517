"""PII detection matches reference regexes, and terms are redacted only if they disclose an entity.

All addresses and numbers in this module are synthetic.
"""

import math
import random
import re
from collections import Counter

import pytest

from starsift.llm.sanitisation import (
    SanitisationPolicy,
    make_taxonomy_generaliser,
    disclosures,
    sanitise,
)
from tests.event_log import logged
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_executed_plan

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute_force_identifiers(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def test_identifiers_match_reference_patterns(spark):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "@",
        ".",
        "_",
        "+",
        "-",
        " ",
        "1",
        "255.",
        "256",
        "0.00.7",
        "🙂",
        "é\n",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-",
        "0199",
        "x@y.zz_u@v.ww",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(400)]
    texts += [
        "7" * 3000,
        "1 " * 50_000,
        "a@b" + ".c" * 20_000,
        "me@example.org 🙂 " * 5000,
    ]
    docs = with_clashing_columns(documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]))
    sanitised_df = sanitise(docs, SanitisationPolicy(min_texts=1000))
    rows = sanitised_df.collect()
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS) and keeps_clashing_columns(
        rows
    )
    assert {span.kind for row in rows for span in row.pii_spans} == set(
        REFERENCE_PATTERNS
    )
    for row in rows:
        expected_spans = brute_force_identifiers(row.text)
        assert sorted(span[:3] for span in row.pii_spans) == sorted(expected_spans)
        pii_offsets = {i for _, start, end in expected_spans for i in range(start, end)}
        expected_text = row.text and "".join(
            c for i, c in enumerate(row.text) if i not in pii_offsets
        )
        assert (
            row.sanitised and re.sub(r"\[[A-Z]+\]", "", row.sanitised)
        ) == expected_text
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(sanitised_df))


@pytest.fixture
def letters(spark):
    texts = [
        *(
            f"The Zorblat of Quimby wrote {token} to Ann@example.org"
            for token in ("x", "y", "z")
        ),
        *(
            f"the quince {token} wrote of nothing to anyone"
            for token in "abcdefghijklmnopqrst"
        ),
        *["Rarely seen beside bob@example.org"] * 4,
        *(f"the flu brought fever {token}" for token in "abc"),
    ]
    return documents(spark, list(enumerate(texts)))


def test_disclosing_terms_are_generalised_or_removed(letters, as_if_huge):
    policy = SanitisationPolicy(
        protected_words=["Flu"],
        generalise=make_taxonomy_generaliser({"fever": "nothing"}),
    )
    rows = {row.doc_id: row for row in sanitise(letters, policy).collect()}
    assert rows[0].sanitised == "The [REDACTED] of qui* wrote x to [EMAIL]"
    expected_spans = [("removed", 4, 11), ("generalised", 15, 21), ("email", 33, 48)]
    assert [span[:3] for span in rows[0].pii_spans] == expected_spans
    assert (rows[3].sanitised, rows[3].pii_spans) == (rows[3].text, [])
    assert rows[23].sanitised == "Rarely seen beside [EMAIL]"
    assert rows[27].sanitised == "the [PROTECTED] [REDACTED] nothing a"


def test_disclosure_is_pointwise_mutual_information(letters):
    by_term = {
        row.term: row
        for row in disclosures(letters, SanitisationPolicy(alpha=2)).collect()
    }
    assert (
        by_term["zorblat"].entity == "email:ann@example.org" and "wrote" not in by_term
    )
    assert (
        by_term["zorblat"].pmi
        == by_term["zorblat"].information
        == pytest.approx(math.log2(30 / 3))
    )
    assert by_term["example"].pmi == pytest.approx(math.log2(30 * 3 / (3 * 7)))


def test_disclosures_match_per_entity_brute_force(spark):
    rng = random.Random(1)
    policy = SanitisationPolicy(alpha=2)
    parts = ["a@b.c d@e.f", "g@h.i", "j@k.l m@n.o p@q.r", *"stuvwxyz"]
    texts = [" ".join(rng.sample(parts, 3)) for _ in range(40)]
    texts += texts[:9]
    expected = []
    for address in set(re.findall(r"\S+@\S+", " ".join(texts))):
        entity_texts = [text for text in texts if address in text]
        information = math.log2(len(texts) / len(entity_texts))
        for term, n_cooccurrences in Counter(
            re.findall("[a-z]", " ".join(entity_texts))
        ).items():
            pmi = information + math.log2(
                n_cooccurrences / sum(term in text for text in texts)
            )
            n_texts = sum(term in text for text in set(entity_texts))
            if n_texts >= policy.min_texts and pmi >= information / policy.alpha:
                expected.append((f"email:{address}", term, pmi, information))
    disclosures_df = disclosures(documents(spark, list(enumerate(texts))), policy)
    assert_same_rows(disclosures_df.collect(), expected)
    assert len({entity for entity, *_ in expected}) == 6


def test_near_duplicate_contact_lists_avoid_row_explosion(spark):
    entries = [f"name{i} user{i}@example.org" for i in range(2000)]
    texts = ["\n".join(entries[start:]) for start in range(4)]
    texts += [f"plain names {token}" for token in "abcdefgh"]
    with logged(spark) as run:
        rows = (
            sanitise(documents(spark, list(enumerate(texts))))
            .orderBy("doc_id")
            .collect()
        )
    assert rows[0].sanitised.split("\n")[1:] == [
        "name1 [EMAIL]",
        *["nam* [EMAIL]"] * 1998,
    ]
    assert run.most_rows_written_by_a_task() < 50 * len(entries)


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []
