"""Corpus operators against plain single-machine versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from brute import repeats_removed
from shelfwise.llm import (components, decontamination, language, language_model, near_duplicates, packing,
                           private_data, quality, substring_dedup, suffix_dedup, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string"
#: Columns named like the operators' own must not disturb them.
ODD = [(900, None, None, None, None, "x"), (901, "", "en", "s", 0, "x"), (902, " \n\t ", None, None, 3, None),
       (903, "one", "en", "s", 3, "x"), (904, "Ünï çödé\x01   end", "en", "s", 9, "x")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    shared = sentence(rng, 45)
    rows = []
    for i in range(60):
        text = sentence(rng, rng.randint(5, 120))
        if i % 3 == 0:
            text = f"{text}\n{shared} {sentence(rng, 10)}"
        if i % 7 == 0 and rows:
            text = rows[-1][1]
        rows.append((i, text, "en", "s", len(text), "x"))
    rows.append((60, "spam " * 400 + sentence(rng, 3000), "en", "s", 1, "x"))
    return rows + ODD


@pytest.fixture(scope="module")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(5)


@pytest.mark.parametrize("operator, window, words", [
    (substring_dedup.remove_repeated_passages, 20, True), (suffix_dedup.remove_repeated_strings, 100, False)])
def test_only_first_occurrences_stay(documents, corpus, operator, window, words):
    want = repeats_removed([row[:2] for row in corpus], window, words)
    got = {r["id"]: (r["n_units"], r["n_removed"], hashlib.sha256(r["kept"]).hexdigest())
           for r in operator(documents).collect()}
    assert got == want and sum(r[1] for r in want.values()) > 0
    assert operator(documents.where("false")).count() == 0


def test_a_repeated_row_is_one_document(spark):
    text = sentence(random.Random(1), 60)
    twice = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert [r["n_removed"] for r in substring_dedup.remove_repeated_passages(twice).collect()] == [0, 0]


def test_components_match_union_find(spark):
    rng = random.Random(2)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(45)] + [(i, i + 1) for i in range(100, 140)]
    smallest = {x: x for pair in links for x in pair}
    for _ in links:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    ends = {x for a, b in links if a != b for x in (a, b)}
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in got} == {x: smallest[x] for x in ends}


def test_near_duplicates_are_grouped(spark):
    rng, rows = random.Random(3), []
    for group in range(12):
        base = sentence(rng, 80).split()
        for copy in range(5):
            words = list(base)
            if copy:
                words[rng.randrange(80)] = "changed"
            rows.append((len(rows), " ".join(words)))
    odd = [(100, None), (101, ""), (102, "two words"), (103, "TWO words"), (None, "no id here")]
    got = {r["id"]: r["component"] for r in near_duplicates.near_duplicate_groups(
        spark.createDataFrame(rows + odd, "doc_id long, text string")).collect()}
    assert got == {i: i // 5 * 5 for i in range(60)} | {100: 100, 101: 101, 102: 102, 103: 102, None: None}


def test_copies_too_far_apart_meet_in_their_original(spark):
    rng = random.Random(8)
    original = sentence(rng, 200).split()
    rows = []
    for i in range(60):
        words = list(original)
        for at in rng.sample(range(5, 195, 10), 4) if i != 30 else ():
            words[at] = f"changed{i}"
        rows.append((i, " ".join(words)))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component"] for r in got} == {0}


def test_copies_without_their_original_are_grouped_as_by_all_pairs(spark):
    rng = random.Random(9)
    original, sets = sentence(rng, 200).split(), []
    rows = []
    for i in range(300):
        words = list(original)
        for at in rng.sample(range(5, 195, 10), 6):
            words[at] = f"changed{rng.randrange(3)}"
        rows.append((i, " ".join(words)))
        sets.append({tuple(words[k:k + 5]) for k in range(196)})
    smallest = list(range(300))
    for a in range(300):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and smallest[a] != smallest[b]:
                low, high = sorted((smallest[a], smallest[b]))
                smallest = [low if s == high else s for s in smallest]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert 1 < len(set(smallest)) < 300 and {r["id"]: r["component"] for r in got} == dict(enumerate(smallest))


def test_personal_data_by_pattern_and_disclosing_words(spark):
    # All values are made up.
    rows = [(i, f"{w} xanadu reach a.b@mail.example.com or {w}{i}") for i, w in enumerate(["north", "south", "east", "west"])]
    rows += [(10 + i, f"please reach u{i}@mail.example.com or call +1 (555) 010-44{i}7 now") for i in range(6)]
    rows += [(30, "10.0.0.256 10.0.0.255; 4111-1111-1111-1111"), (31, None), (32, "1 " * 30_000), (33, "a." * 20_000 + "@b.c")]
    found = {r["id"]: [(s["kind"], s["start"], s["stop"]) for s in r["spans"]] for r in private_data.find_private_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[30] == [("ip", 11, 21), ("card", 23, 42)] and found[31] == found[32] == []
    assert found[33] == [("email", 0, 40_004)]
    words = {rows[0][1][a:b] for kind, a, b in found[0] if kind == "term"}
    assert "xanadu" in words and "reach" not in words
    clean = private_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 10").first()
    assert clean["text"] == "please reach [EMAIL] or call [PHONE] now"


def test_card_numbers_with_a_gap_after_every_digit(spark):
    # The numbers are made up.
    rows = [(1, "card " + " ".join("4111111111111111")), (2, "-".join("4111111111111111")), (3, " ".join("4111111111111112"))]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["id"]: [(s["kind"], s["start"], s["stop"]) for s in r["spans"]] for r in found} == {
        1: [("card", 5, 36)], 2: [("card", 0, 31)], 3: []}


def test_disclosing_words_are_marked_in_every_text(spark):
    # Names and addresses are made up.
    rows = [(i, f"{w} Xanadu meadow a.b@mail.example.com {w}") for i, w in enumerate(["north", "south", "east", "west"])]
    rows += [(10, "Nobody but XANADU, they said."), (None, "again xanadu"), (12, "xanadus xanadu.c@mail.example.com")]
    rows += [(20 + i, f"a meadow in {w}") for i, w in enumerate(["spring", "summer", "autumn", "winter"] * 3)]
    rows[0] = (0, rows[0][1] + " and so on" * 20 + " xanadu")
    clean = {r["doc_id"]: r["text"] for r in private_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == "north [TERM] meadow [EMAIL] north" + " and so on" * 20 + " [TERM]"
    assert (clean[10], clean[None], clean[12]) == ("Nobody but [TERM], they said.", "again [TERM]", "xanadus [EMAIL]")
    assert clean[20] == "a meadow in spring"


def test_quality_counts(documents, corpus):
    got = {r["id"]: r for r in quality.judge_quality(documents).collect()}
    for key, text, *_ in corpus:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)} if len(words) < 500 else None
        assert (got[key]["n_words"], got[key]["word_chars"]) == (len(words), sum(map(len, words)))
        assert again is None or got[key]["n_repeat_words"] == len(again)


def test_toxic_words_are_found_and_scored(spark):
    # The insult is an invented word.
    rng, rows = random.Random(4), []
    for i in range(400):
        words = sentence(rng, 40).split()
        if i % 4 == 0:
            words[rng.randrange(40)] = "Grumblefink" + rng.choice(["", "s", "!"])
        rows.append((i, " ".join(words)))
    field = toxicity.fit([t.encode() for _, t in rows[:300]], np.array([i % 4 == 0 for i in range(300)]))
    got = toxicity.score_toxicity(spark.createDataFrame(rows[300:] + [(900, None), (901, "")], "doc_id long, text string"), field)
    for r in got.collect():
        toxic = r["id"] < 900 and r["id"] % 4 == 0
        assert (r["score"] >= 0.3) == toxic and len(r["spans"]) == toxic
        if toxic:
            assert rows[r["id"]][1][r["spans"][0]["start"]:r["spans"][0]["stop"]].startswith("Grumblefink")


def test_toxicity_is_learned_from_long_texts(spark):
    # The insult is an invented word.
    rng, rows = random.Random(5), []
    for i in range(60):
        words = sentence(rng, 200).split() * (40 if i % 2 else 1)
        rows.append((i, " ".join(w if i % 2 == 0 or k % 25 else "grumblefink" for k, w in enumerate(words))))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    assert min(len(text) for i, text in rows if i % 2) > 32_768
    field = toxicity.fit_toxicity(documents, labels)
    got = toxicity.score_toxicity(documents, field).collect()
    assert all((r["score"] >= 0.3) == (r["id"] % 2 == 1) for r in got)


def test_languages_on_unseen_texts(spark):
    rng = random.Random(6)

    def text(letters: str) -> str:
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))

    samples = [(text(letters), name) for name, letters in (("aa", "abcdeé"), ("zz", "vwxyzü")) for _ in range(60)]
    network = language.fit([t.encode() for t, _ in samples[::2]], [name for _, name in samples[::2]], steps=60)
    rows = [(i, t) for i, (t, _) in enumerate(samples)] + [(900, None), (901, "12 + 3")]
    got = {r["id"]: r["language"] for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string"), network).collect()}
    assert got == {i: name for i, (_, name) in enumerate(samples)} | {900: "und", 901: "und"}


def test_rare_languages_and_long_texts_are_learned(spark):
    rows = [(i, "abcde " * 20, "aa") for i in range(600)] + [(1000 + i, "vwxyz " * 20, "zz") for i in range(8)]
    rows += [(2000 + i, "klmno " * 6000, "mm") for i in range(8)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.fit_languages(documents, max_rows=20)
    assert network.languages == ["aa", "mm", "zz"]
    got = language.identify(documents.where("doc_id >= 590"), network).collect()
    assert {r["id"]: r["language"] for r in got} == {i: name for i, _, name in rows if i >= 590}


def test_benchmark_items_with_edits(spark):
    rng = random.Random(7)
    item = sentence(rng, 40)
    edited = item[:50] + "x" + item[51:120] + item[122:]
    docs = spark.createDataFrame([(1, f"start {item.upper()}! end"), (2, f"start {edited} end"), (3, sentence(rng, 200)), (4, None),
                                  (5, "A (Short) question?"), (6, "shorts questions"), (7, "short"), (None, "so short")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "Short!"), (10, "..."), (11, "short question")], "item_id long, text string")
    got = {(r["id"], r["item"]): (r["distance"], r["length"]) for r in decontamination.find_benchmark_items(docs, bench).collect()}
    size = len(item)
    assert got == {(1, 7): (0, size), (2, 7): (3, size), (5, 9): (0, 5), (5, 11): (0, 14), (7, 9): (0, 5), (None, 9): (0, 5)}
    twice = decontamination.find_benchmark_items(docs.where("doc_id = 2").unionAll(docs.where("doc_id = 2")), bench.unionAll(bench))
    assert [tuple(r) for r in twice.collect()] == [(2, 7, 3, size)] * 4
    assert decontamination.find_benchmark_items(docs, bench.limit(0)).count() == 0
    assert decontamination.best_distance(b"kitten", b"the sitting cat") == 2


def test_packing_keeps_every_id(documents, corpus):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    marked = ["<|endoftext|> hello", "a  <|endoftext|><|endoftext|>b c ", " <|endoftext|>\n"]
    corpus = corpus + [(950 + i, text, "en", "s", 1, "x") for i, text in enumerate(marked)]
    documents = documents.unionByName(documents.sparkSession.createDataFrame(corpus[-3:], SCHEMA))
    assert len(tokenizer.encode(marked[0]).ids) == 2
    pieces = packing.pack_documents(documents, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    for key, text, *_ in corpus:
        own = sorted((p for p in pieces if p["doc_id"] == key), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 2048


def test_language_model_counts(documents, corpus):
    from pyspark.sql import functions as F

    got = {r["id"]: r for r in language_model.score_texts(documents, F.col("doc_id") % 3 != 0).collect()}
    tokens = {key: (text or "").encode().lower().split() + [b""] for key, text, *_ in corpus}
    known = {w for key, words in tokens.items() if key % 3 for w in words}
    for key, words in tokens.items():
        r = got[key]
        assert (r["n_tokens"], r["n_known"], r["vocabulary"]) == (len(words), sum(w in known for w in words), len(known))
        assert r["train_tokens"] == sum(len(w) for k, w in tokens.items() if k % 3) and r["score"] < 0


def test_language_model_scores_are_probabilities(spark):
    """Scores equal a plain bigram model, whose probabilities over all words and one unknown word sum to 1."""
    from collections import Counter

    from pyspark.sql import functions as F

    rng = random.Random(3)
    texts = {i: " ".join(rng.choice("a b c d e f g".split()) for _ in range(rng.randint(0, 30))) for i in range(60)}
    texts |= {60: "unseen A b", 61: None, 62: ""}
    tokens = {i: (t or "").lower().split() + ["</>"] for i, t in texts.items()}
    words, pairs = Counter(), Counter()
    for i in range(60):
        words.update(tokens[i])
        pairs.update(zip(["</>", *tokens[i]], tokens[i]))
    everything = sum(words.values()) + len(words) + 1

    width = len(language_model._RATIOS) + 2
    cells = np.zeros(width * (len(language_model.CONTEXTS) + 1))
    for (before, word), n in pairs.items():
        if words[before] > 1:
            ratio = (n - 1) / (words[before] - 1) / (words[word] / everything)
            cell = np.digitize(np.log(ratio), language_model._RATIOS) + 1 if ratio else 0
            cells[np.digitize(words[before], language_model.CONTEXTS) * width + cell] += n
    weights = language_model.learn_weights(cells)

    def probability(word: str, before: str) -> float:
        weight = weights[np.digitize(words[before], language_model.CONTEXTS)]
        return weight * pairs[before, word] / max(words[before], 1) + (1 - weight) * (words[word] + 1) / everything

    for before in [*words, "unseen"]:
        assert abs(sum(probability(w, before) for w in [*words, "unseen"]) - 1) < 1e-9
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size in (32 << 20, 100):
        got = {r["id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") < 60, group_bytes=size).collect()}
        assert got.keys() == texts.keys()
        for i, found in tokens.items():
            assert abs(got[i] - sum(np.log10(probability(w, b)) for b, w in zip(["</>", *found], found))) < 1e-6
    assert language_model.score_texts(docs.limit(0), F.col("doc_id") < 60).count() == 0
