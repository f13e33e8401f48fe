"""Spelling variants against comparing all words, on small rows made up for the tests."""

from __future__ import annotations

import random

from shelfwise.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def neighbours(spark, words: set[str]) -> None:
    got = spelling.one_edit_neighbours(spark.createDataFrame([(w, 1) for w in words], "word string, near int")).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_neighbours_equal_all_pairs(spark):
    rng = random.Random(1)
    neighbours(spark, {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(250)})


def test_only_states_that_can_go_on_are_kept(spark, monkeypatch):
    rng = random.Random(3)
    words = {"".join(rng.choice("abcdefgh") for _ in range(rng.randint(4, 9))) for _ in range(150)}
    kept = []

    def recorded(df, name, folders=None, write=spelling.materialise):
        out = write(df, name, folders)
        kept.extend(out.collect() if name == "frontier" else ())
        return out

    monkeypatch.setattr(spelling, "materialise", recorded)
    neighbours(spark, words)
    both = {">" + w for w in words} | {"<" + w[::-1] for w in words}
    beginnings = {w[:n] for w in both for n in range(len(w) + 1)}
    edited = [r for r in kept if r["edits"] == 1 and not r["word"].startswith(r["node"])]
    assert edited
    for r in edited:
        assert r["node"] in both if r["at"] == r["size"] else r["node"] + r["word"][r["at"]] in beginnings


def test_letters_below_the_deepest_level(spark):
    rng = random.Random(2)
    words = {"a" * n for n in (1, 2, 3, 30, 31, 32, 33, 34, 63, 64, 65, 66, 67, 5000, 5001)}
    for size in (30, 31, 32, 33, 40, 66):
        base = [rng.choice("abcd") for _ in range(size)]
        for at in range(0, size, 3):
            words |= {"".join(base[:at] + base[at + 1:]), "".join(base[:at] + ["z"] + base[at:]), "".join(base[:at] + ["y"] + base[at + 1:])}
    neighbours(spark, words)


def test_words_of_texts(spark):
    rows = [(1, "Don't ÉTÉ-Été x×y 12 naïve_Ĉu"), (2, None), (3, ""), (None, "A")]
    got = spelling.text_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["id"] or 0, r["word"]) for r in got) == sorted(
        [(0, "a")] + [(1, w) for w in ("don", "t", "ÉtÉ", "Été", "x×y", "naïve", "u")])


def test_forms_and_roots(spark):
    counts = {"letters": 200, "lettters": 30, "letttters": 6, "lettars": 41, "lottery": 5, "letterz": 4, "bitters": 9, "batters": 45,
              "betters": 45, "short": 90}
    words = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 7
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame(words, "word string")).select(
        "word", "n", "n_near", "form", "form_n", "root").collect()}
    assert got == {
        "letters": (200, 3, None, None, "letters"), "lettters": (30, 2, "letters", 200, "letters"),
        "letttters": (6, 1, "lettters", 30, "letters"), "lettars": (41, 1, None, None, "lettars"), "lottery": (5, 0, None, None, "lottery"),
        "bitters": (9, 2, "batters", 45, "batters"), "batters": (45, 2, None, None, "batters"), "betters": (45, 3, None, None, "betters")}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("rare",)], "word string")).count() == 0
