"""The Merkle manifest against a plain tree over rows made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from utxolake.llm.merkle import verified_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string, level int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(leaves):
    """(root, proof of each leaf as pairs of left and right siblings)."""
    proofs, nodes, members = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for i in members[k]:
                    proofs[i].append(("".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])))
        members = [[i for k in run for i in members[k]] for run in runs]
        nodes = [digest(*nodes[run[0] : run[-1] + 1]) for run in runs]
    return nodes[0], proofs


def plain(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append((row[0] is not None, row[0] or 0, leaf(*row), row))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = [tree([x[2] for x in sorted(groups[s], key=lambda x: x[:3])]) for s in order]
    root, tops = tree([subroot for subroot, _ in subtrees])
    out = []
    for source, (subroot, proofs), top in zip(order, subtrees, tops):
        for (_, _, own, row), proof in zip(sorted(groups[source], key=lambda x: x[:3]), proofs):
            folded = leaf(row[0], row[1] and row[1].lower(), *row[2:])
            for left, right in proof + top:
                folded = digest(left, folded, right)
            out.append((row[0], own, subroot, root, digest(*[a + b for a, b in proof + top]), folded, folded == root))
    return sorted(out, key=str)


def rows_of(sizes):
    return [
        (i, None if i % 7 == 0 else f"Text é {i}" if i % 3 else f"text {i}", None if i % 5 == 0 else "en", source, i if i % 4 else None)
        for source, n in sizes.items()
        for i in range(n)
    ]


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 300, None: 17, "": 16, "é": 1, "Z": 33},
        {f"s{i}": 1 + i % 3 for i in range(40)},
        {"only": 20},
        {"only": 1},
        {"a": 1, "b": 1},
    ],
)
def test_equals_plain_tree(spark, sizes):
    rows = rows_of(sizes)
    if len(rows) > 100:
        rows += [rows[3]] * 20 + [(None, "no id", "en", "a", 1), (None, None, None, None, None), (3, "same id, other text", "en", "a", 1)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(4)
    got = verified_documents(docs, {"text": F.lower("text")})
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain(rows)


def test_empty_table(spark):
    assert verified_documents(spark.createDataFrame([], SCHEMA), {}).count() == 0


def test_untouched_copies_are_verified_and_null_differs_from_empty(spark):
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows_of({"a": 40, "b": 3})], SCHEMA)
    assert verified_documents(docs, {}).filter("verified").count() == 43
    emptied = verified_documents(docs, {"text": F.coalesce("text", F.lit(""))})
    assert emptied.filter("NOT verified").count() == docs.filter("text IS NULL").count()
