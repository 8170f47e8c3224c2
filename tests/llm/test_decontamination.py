"""Tests comparing automaton-based decontamination with a brute-force n-gram search."""

import re

import pytest

from bankfolio.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_TEXT,
    documents,
    sort_rows,
    prose,
    words,
)
from tests.tables import create_df, collect_sorted_rows

QUESTION = words(25, seed=1)
ITEMS = [
    (2, " ".join(QUESTION), "forty two"),
    (10, " ".join(QUESTION[5:20]), None),
    (10, "Comes twice", ""),
    (None, "without an ID", "?!"),
    (3, VERY_LONG_TEXT[-200:], "la " * 10),
]
DOCUMENTS = [
    (1, "𝒜é " + ",\n".join(QUESTION[3:17]).upper().replace("É", "é") + "! end"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:18])),
    (4, "forty-two, forty twofold and unforty two; Forty  Two"),
    (5, "la " * 30),
    (6, prose(300, seed=2)),
    *EDGE_CASE_DOCUMENTS,
]


def brute_force_search(text: str | None) -> tuple:
    def split_words(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    doc_words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, *fields in ITEMS:
        for item_words in filter(None, map(split_words, fields)):
            n = min(10, len(item_words))
            item_ngrams = {
                tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
            }
            for i, ngram in enumerate(
                zip(*(doc_words[offset:] for offset in range(n)))
            ):
                if ngram in item_ngrams:
                    matched_positions.update(range(i, i + n))
                    item_ids.add("" if item_id is None else str(item_id))
    return len(doc_words), len(matched_positions), sorted(item_ids)


@pytest.fixture
def items(spark):
    return create_df(spark, ITEMS, "item_id long, question string, answer string")


@pytest.mark.parametrize("automaton_text_bytes", [1_000_000, 250])
def test_findings_match_brute_force_with_single_or_multiple_automata(
    spark, items, automaton_text_bytes
):
    docs = documents(spark, DOCUMENTS)
    fields = ("question", "answer")
    findings_df = find_contamination(
        docs, items, fields, automaton_text_bytes=automaton_text_bytes
    )
    expected = sort_rows(
        (doc_id, *brute_force_search(text)) for doc_id, text in DOCUMENTS
    )
    assert (
        collect_sorted_rows(findings_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )
    text_by_id = dict(DOCUMENTS)
    passages = {
        doc_id: [text_by_id[doc_id][span.start : span.end] for span in spans]
        for doc_id, spans in collect_sorted_rows(
            findings_df.filter("doc_id IN (1, 4)"), "doc_id", "spans"
        )
    }
    assert passages == {1: [text_by_id[1][3:-5]], 4: ["forty-two", "Forty  Two"]}


def test_drop_preserves_clean_rows_and_is_noop_for_empty_benchmark(spark, items):
    docs = documents(spark, DOCUMENTS)
    clean_df = drop_contaminated(docs, items, ("question", "answer"))
    assert clean_df.columns == docs.columns
    expected = [row for row in DOCUMENTS if not brute_force_search(row[1])[1]]
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(expected)
    assert drop_contaminated(docs, items.limit(0), ["question"]).count() == len(
        DOCUMENTS
    )


def test_spans_and_clean_rows_are_independent_of_automaton_count(spark, items):
    docs = documents(spark, DOCUMENTS)
    fields = ("question", "answer")
    for operator in (find_contamination, drop_contaminated):
        multi_automaton_df = operator(docs, items, fields, automaton_text_bytes=130)
        assert collect_sorted_rows(multi_automaton_df, "*") == collect_sorted_rows(
            operator(docs, items, fields), "*"
        )
