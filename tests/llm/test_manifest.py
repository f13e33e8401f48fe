"""Merkle proofs against a plain tree, on small rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from shelfwise.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, path string, leaf int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i:i + 16])) for i in range(0, len(found[-1]), 16)])
    return found


def proofs(documents: list[tuple]) -> dict:
    def leaf(doc, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc[0], doc[3], doc[2], doc[4], text)))

    sources = sorted({d[3] for d in documents}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((d for d in documents if d[3] == s), key=lambda d: d[0]) for s in sources]
    trees = [levels([leaf(d, d[1]) for d in group]) for group in groups]
    top = levels([tree[-1][0] for tree in trees])
    found = {}
    for g, (group, tree) in enumerate(zip(groups, trees)):
        for i, doc in enumerate(group):
            siblings, digest = "", leaf(doc, doc[5])
            for nodes, at in ((tree, i), (top, g)):
                for run in nodes[:-1]:
                    begin = at // 16 * 16
                    before, after = "".join(run[begin:at]), "".join(run[at + 1:begin + 16])
                    siblings, digest, at = siblings + before + after, sha(before + digest + after), at // 16
            found[doc[0]] = (tree[0][i], tree[-1][0], top[-1][0], sha(siblings), digest, digest == top[-1][0])
    return found


def documents(sizes: dict) -> list[tuple]:
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            key = len(rows) * 7 % 1009
            text = [None, "", f"Text é {key}", "Same TEXT"][key % 4]
            received = text if key % 5 else text and text.lower()
            rows.append((key, text, None if key % 3 else "en", source, key, received, "x", 1))
    return rows


@pytest.mark.parametrize("sizes", [
    {"hot": 300, None: 1, "": 2, "é": 17}, {f"s{i}": 1 for i in range(40)} | {"t": 33}, {"only": 16}, {"alone": 1}, {None: 5, "b": 1}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = documents(sizes)
    got = manifest.verify_copies(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == proofs(rows) and len(got) == len(rows)


def test_empty_tables_null_ids_and_repeated_rows(spark):
    assert manifest.verify_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    row = (None, "text", None, "s", 4, "text", "x", 1)
    got = manifest.verify_copies(spark.createDataFrame([row, row, (3, *row[1:])], SCHEMA)).collect()
    assert len(got) == 3 and all(r["verified"] for r in got) and len({r["leaf"] for r in got}) == 2


def test_a_changed_row_changes_the_root(spark):
    rows = documents({"a": 40, "b": 3})
    changed = [(*rows[0][:4], 12345, *rows[0][5:]), *rows[1:]]
    roots = {manifest.verify_copies(spark.createDataFrame(r, SCHEMA)).first()["root"] for r in (rows, rows[::-1], changed)}
    assert len(roots) == 2
