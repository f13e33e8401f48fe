"""Published similar-book lists: equal to the SQL, unchanged by later reviews, answered by lookup."""

from __future__ import annotations

from conftest import assert_same_rows, duck
from shelfwise.operators import similarity
from shelfwise.operators.published_lists import look_up_similar, publish_lists, recommend_from_lists
from shelfwise.plans import similar_books
from shelfwise.sources import artifacts

SCHEMA = "review_id long, asin string, reviewer_id string, overall double"


def made_up_reviews(spark, books: int, shift: int = 0):
    rows = [(b * 100 + r, f"B{b:02}", f"reader{(b * (r + shift) + r) % 13}", float(1 + (b + r) % 5)) for b in range(books) for r in range(6)]
    return spark.createDataFrame(rows, SCHEMA)


def test_published_lists_match_sql(spark, odd):
    assert_same_rows(similar_books.publish_similar_books(spark, odd), duck(odd, similar_books.PUBLISH_SIMILAR_BOOKS_SQL))


def test_versions_never_change(spark, tmp_path):
    root = str(tmp_path)
    first, later = made_up_reviews(spark, 15), made_up_reviews(spark, 20, 1)
    publish_lists(first, root, "1")
    before = sorted(look_up_similar(spark, root).collect())
    assert before == sorted(similarity.similar_items(first).collect())
    publish_lists(later, root, "1")
    publish_lists(later, root, "2")
    assert sorted(look_up_similar(spark, root, version="1").collect()) == before
    assert sorted(look_up_similar(spark, root).collect()) == sorted(similarity.similar_items(later).collect()) != before
    # A stopped attempt has no marker and is never served.
    first.write.parquet(f"{artifacts.new_attempt(root, '3')}/lists")
    assert look_up_similar(spark, root).count() == 200 and look_up_similar(spark, root, version="3").count() == 0


def test_lookup_of_one_book(spark, tmp_path):
    root = str(tmp_path)
    assert look_up_similar(spark, root, "B01").count() == 0
    publish_lists(made_up_reviews(spark, 15), root, "1")
    assert [r["rank"] for r in look_up_similar(spark, root, "B01").orderBy("rank").collect()] == list(range(1, 11))
    assert look_up_similar(spark, root, "unknown").count() == 0


def test_picks_are_answered_from_the_lists(spark, tmp_path):
    reviews = made_up_reviews(spark, 30)
    attempt = publish_lists(reviews, str(tmp_path), "1", depth=12)
    # One member picked more books than the saved lists allow for.
    picks = [("few", "B01"), ("few", "B02"), ("few", "B02"), ("few", None), ("few", "unknown")] + [("many", f"B{b:02}") for b in range(9)]
    picks = spark.createDataFrame(picks, "member_id string, asin string")
    got = sorted(recommend_from_lists(spark, attempt, picks, 5, depth=12).collect())
    want = sorted(similarity.recommend_from_picks(reviews, picks, 5).collect())
    assert [r[:3] for r in got] == [r[:3] for r in want] and {r[0] for r in got} == {"few", "many"}
    assert all(abs(a[3] - b[3]) < 1e-9 for a, b in zip(got, want))
