"""Texts and columns that are easy to get wrong."""

import time

import pytest

from faultline.llm import jaccard, language, licenses


@pytest.mark.parametrize("text,known", [("½ ² ① 123 _", False), ("ª", True), ("１２", False), ("字", True), ("", False), (None, False)])
def test_only_letters_have_a_language(text, known):
    found = language.classify(text, {"en": b"the quick brown fox" * 9, "de": b"der schnelle braune Fuchs" * 9})[0]
    assert (found != language.UNKNOWN) == known


def test_many_notices_in_one_text():
    """The detections kept are those that no better one contains, however many there are."""
    notice = b"licensed under the apache license version 2 0 see the mit license and the gnu general public license version 3 "
    one = licenses.detect(b" " + notice)
    start = time.perf_counter()
    many = licenses.detect(b" " + notice * 4000)
    assert time.perf_counter() - start < 20
    assert len(one) > 1 and {rule for *_, rule in one} <= {rule for *_, rule in many} and len(many) >= 4000 * len(one) - 4000


def test_documents_may_have_a_column_of_the_same_name(spark):
    rows = [(1, "one two three four five six", 7), (2, "one two three four five six", 8), (None, "x", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_id long")
    assert sorted((r["doc_id"] or 0, r["kept_id"]) for r in jaccard.one_per_group(docs).collect()) == [(0, 9), (1, 7)]
