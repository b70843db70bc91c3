"""Shared-line removal against a plain Python version on texts made up for the test."""

import random
from collections import defaultdict

from utxolake.llm.line_dedup import WHITE_SPACE, drop_shared_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    key = lambda line: line.strip(WHITE_SPACE).translate(LOWER)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = set()
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc == max(holders[key(x)])]
        out.add((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(2)
    menu = ["Home | About | Contact us", "ALL RIGHTS RESERVED, ÉTÉ 2020", "short line", "é" * 20, "é" * 19, "", "x" * 40]
    rows = []
    for i in range(60):
        lines = [f"line {rng.random()} of its own" for _ in range(rng.randrange(4))]
        lines += [rng.choice(["", " ", "\t\r", " "]) + rng.choice([str.upper, str, str.lower])(m) + rng.choice(["", " "])
                  for m in rng.choices(menu, k=rng.randrange(6))]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, menu[0]), (104, "\n".join(menu * 3000))]
    got = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in got.collect()} == brute_force(rows)


def test_odd_rows(spark):
    line = "a line that many documents have"
    rows = [(1, line, 0), (1, line, 0), (1, line + "\nmore", 0), (2, line, 0), (None, line, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number int")
    assert {r.n_dropped for r in drop_shared_lines(docs).collect()} == {0}  # two documents only, however many rows
    more = docs.union(spark.createDataFrame([(3, line, 0)], docs.schema))
    got = sorted((r.doc_id or 0, r.text) for r in drop_shared_lines(more).collect())
    assert got == [(0, ""), (1, ""), (1, ""), (1, "more"), (2, ""), (3, line)]
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_line_numbers_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, "a line that many documents have") for i in range(4)], "doc_id long, text string")
    result = drop_shared_lines(docs)
    assert result.count() == 4
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
