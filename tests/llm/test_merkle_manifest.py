"""The Merkle manifest against a tree built in plain Python."""

import hashlib
import json

import pytest

from shoplake.llm import merkle_manifest
from shoplake.session import work_dir
from shoplake.sources import storage

DOCS = "doc_id long, text string, lang string, source string, n_chars long, arrived string, tree string, hash string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    doc_id, _, lang, source, n_chars = row[:5]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def expected(rows):
    """Per row: leaf, subroot, root, hash of the siblings, folded root."""
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1]), leaf(r, r[5]))) for s in sources]
    trees = [levels([leaf(r, r[1]) for r in g]) for g in groups]
    top = levels([t[-1][0] for t in trees])
    for number, (group, tree) in enumerate(zip(groups, trees)):
        for place, r in enumerate(group):
            folded, siblings = leaf(r, r[5]), ""
            for up, at in ((tree, place), (top, number)):
                for level in up[:-1]:
                    first = at - at % 3
                    before, after = level[first:at], level[at + 1:first + 3]
                    siblings += "".join(before + after)
                    folded, at = digest(*before, folded, *after), at // 3
            yield leaf(r, r[1]), tree[-1][0], top[-1][0], digest(siblings), folded


def row(i, text, source, arrived):
    return i, text, "en", source, None if text is None else len(text), arrived, "x", "y"


# Made-up documents, some of which arrive damaged.
ODD = [row(None, "a", None, "a"), row(None, "b", "", "b"), row(7, None, "s", None), row(7, None, "s", None), row(7, "", "s", "x"),
       row(8, "é\n" * 20_000, "s", "é" * 20_000), row(-3, "ü", "Ä", "ü")]
TABLES = {
    "odd rows": ODD,
    "one document": ODD[:1],
    "one source over two stages": [row(i, f"t{i}", "s", f"t{i}" if i % 3 else "-") for i in range(2000)],
    "many sources": [row(i, f"t{i}", f"s{i}", f"t{i}") for i in range(800)],
    "all together": ODD + [row(i, f"t{i}", f"s{i % 40 if i % 3 else 0}", f"t{i}" if i % 5 else None) for i in range(100, 3000)],
}


@pytest.mark.parametrize("name", TABLES)
def test_every_document_climbs_to_the_root(spark, name):
    path = work_dir(spark, "test-manifest")
    summary = merkle_manifest.write_manifest(spark.createDataFrame(TABLES[name], DOCS).repartition(5), path, "arrived")
    got = merkle_manifest.verify(spark, path).collect()
    want = sorted(expected(TABLES[name]))
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) for r in got) == want
    assert all(r.verified == (r.root == r.folded_root) for r in got)
    assert summary["root"] == want[0][2] and json.loads(storage.read_text(spark, f"{path}/manifest.json")) == summary


def test_empty_table(spark):
    path = work_dir(spark, "test-manifest")
    assert merkle_manifest.write_manifest(spark.createDataFrame([], DOCS), path)["root"] is None
    assert merkle_manifest.verify(spark, path).count() == 0
