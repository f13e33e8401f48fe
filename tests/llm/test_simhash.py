"""SimHash groups against all pairs, on small rows made up for the tests."""

from __future__ import annotations

import random

import xxhash

from shelfwise.llm import simhash

SCHEMA = "doc_id long, text string, id string, fingerprint string, key int"


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {key: key for key in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {key: low if g == high else g for key, g in group.items()}
    return group


def check(spark, texts: dict[int, str | None]) -> dict[int, int]:
    rows = [(key, text, "x", "y", 1) for key, text in texts.items()]
    got = simhash.simhash_groups(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    prints = {key: plain_fingerprint(text) for key, text in texts.items()}
    assert {r["id"]: r["fingerprint"] % 2**64 for r in got} == prints
    groups = plain_groups(prints)
    assert {r["id"]: r["component"] for r in got} == groups
    return groups


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = {1: None, 2: "", 3: " \n\t", 4: "one", 5: "ONE", 6: "two words", 7: "Ünï ÇÖDÉ end", 8: "same " * 500}
    for i in range(40):
        words = [rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(400)]
        for copy in range(4):
            texts[100 + 4 * i + copy] = " ".join(words)
            words[rng.randrange(400)] = "Changed"
    groups = check(spark, texts)
    assert groups[2] == groups[3] == 1 and groups[5] == 4 and len(set(groups.values())) < 150


def test_crowded_blocks_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MOST", 3)
    rng = random.Random(2)
    words = [rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(300)]
    texts = {}
    for i in range(120):
        words[rng.randrange(300)] = f"w{i}"
        texts[i] = " ".join(words)
    assert len(set(check(spark, texts).values())) < 120


def test_long_texts_are_hashed_in_parts():
    rng = random.Random(3)
    text = " ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(2000)).encode()
    whole = [h for part in simhash._grams(text, 3) for h in part.tolist()]
    parts = [h for part in simhash._grams(text, 3, 50) for h in part.tolist()]
    assert parts == whole and len(whole) == 1998
    assert [h for part in simhash._grams(b"a" * 80 + b"  b ", 3, 50) for h in part.tolist()] == [xxhash.xxh64_intdigest(b"a" * 80 + b" b", 42)]


def test_pairs_share_a_choice_of_blocks():
    rng = random.Random(4)
    for blocks in (simhash.BLOCKS, simhash.FINE_BLOCKS):
        masks = [mask % 2**64 for mask in simhash.block_masks(blocks)]
        for _ in range(300):
            difference = 1 << rng.randrange(64) | 1 << rng.randrange(64)
            assert any(difference & mask == 0 for mask in masks)
        assert blocks != simhash.FINE_BLOCKS or min(mask.bit_count() for mask in masks) == 56


def test_empty_tables_null_ids_and_repeated_rows(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d", "x", "y", 1), (5, "a b c d", "x", "y", 1), (5, "a b c d", "x", "y", 1)]
    got = simhash.simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["id"] or 0, r["component"] or 0) for r in got) == [(0, 0), (5, 5), (5, 5)]
