"""Editions of one book become one work, whatever their spelling; nothing else does."""

from __future__ import annotations

from shelfwise.operators.editions import edition_works, merge_editions

# Made-up books: A* are one work; the others miss an author or title, or differ by an accent.
BOOKS = [("A1", "The Long Road", "Ann Lee"), ("A2", " the  long\nROAD ", "ANN  LEE"), ("A3", "The Long Road", "ann lee"),
         ("B1", "The Long Road", None), ("B2", "The Long Road", None), ("C1", " 　", "Ann Lee"), ("C2", "", "Ann Lee"),
         ("D1", "Cafe", "Bo"), ("D2", "Café", "Bo"), ("E1", "Unread", "Cy"), ("E2", "unread", "Cy")]
REVIEWED = ["A2", "A3", "A3", "A2", "B1", "B2", "C1", "C2", "D1", "D2", "missing", None, "A1"]


def test_editions_share_a_key(spark):
    books = spark.createDataFrame(BOOKS, "asin string, title string, author string")
    reviews = spark.createDataFrame(list(enumerate(REVIEWED)), "review_id long, asin string")
    merged = merge_editions(reviews, edition_works(books, reviews))
    rows = {r["review_id"]: (r["edition_asin"], r["asin"]) for r in merged.collect()}
    # A2 and A3 have two reviews each: the smaller key names the work.
    assert rows == {i: (a, "A2" if a and a[0] == "A" else a) for i, a in enumerate(REVIEWED)}
    assert sorted(merge_editions(merged, edition_works(books, merged)).collect(), key=str) == sorted(merged.collect(), key=str)
