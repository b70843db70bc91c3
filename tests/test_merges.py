"""Wallets kept up to date block by block, against a replay in plain Python."""

import random
from collections import defaultdict

import pytest

from oracle import duck_rows
from rows import coinbase, frame, out, spend, tx
from utxolake.operators.ingest import INGESTED_CTES_SQL
from utxolake.operators.merges import add_blocks, stored_merges, stored_wallets
from utxolake.plans import forensics
from utxolake.session import run_dir

KNOWN_INPUTS_SQL = INGESTED_CTES_SQL + """
SELECT i.txid, o.address, min(greatest(i.block_height, o.block_height)) AS height
FROM ins i JOIN outs o ON o.txid = i.prev_txid AND o.pos = i.prev_vout JOIN txs t ON t.txid = i.txid
WHERE o.address IS NOT NULL AND NOT coalesce(t.equal_output AND t.coinjoin_score > 0.5, false)
GROUP BY 1, 2
"""


def replayed(known):
    """Merges and final wallets from (txid, address, height) rows, one height at a time."""
    wallet_of, members, seen, merges = {}, {}, defaultdict(set), set()
    by_height = defaultdict(list)
    for txid, address, height in known:
        by_height[height].append((txid, address))
    for height in sorted(by_height):
        before = dict(wallet_of)
        for txid, address in by_height[height]:
            seen[txid].add(address)
            if address not in wallet_of:
                wallet_of[address], members[address] = address, {address}
        for txid in {t for t, _ in by_height[height]}:
            names = {wallet_of[a] for a in seen[txid]}
            together = set().union(*(members.pop(n) for n in names))
            members[min(together)] = together
            wallet_of.update(dict.fromkeys(together, min(together)))
        for wallet in {wallet_of[a] for _, a in by_height[height]}:
            earlier = {before[a] for a in members[wallet] if a in before}
            if len(earlier) > 1:
                merges.add((height, wallet, len(earlier), len(members[wallet] - before.keys()), len(members[wallet])))
    return merges, {(a, w, len(members[w])) for a, w in wallet_of.items()}


def made_up_ledger(seed):
    """Transactions over few addresses; some spend outputs that are loaded only later."""
    rng = random.Random(seed)
    heights = sorted(rng.randrange(12) for _ in range(150))
    addresses = [[rng.choice([None, *(f"w{k:02}" for k in range(120))]) for _ in range(2)] for _ in heights]
    rows, known = [], {}
    for i, height in enumerate(heights):
        spent = [(min(149, int(rng.random() * (i + 5))), rng.randrange(3)) for _ in range(rng.choice([0, 1, 1, 2, 3]))]
        vout = [out(1000 + k, k, address=a) for k, a in enumerate(addresses[i])]
        rows.append(tx(f"t{i}", [spend(f"t{p}", pos) for p, pos in spent] or [coinbase()], vout, height=height, pos=i))
        for p, pos in spent:
            if pos < 2 and addresses[p][pos]:
                key = (f"t{i}", addresses[p][pos])
                known[key] = min(known.get(key, 99), max(height, heights[p]))
    return rows, [(*key, height) for key, height in known.items()]


@pytest.mark.parametrize("stops, task_links", [([3, 4, 4, 11], 1000), ([6, 11], 2)])
def test_merges_equal_replay(spark, stops, task_links):
    rows, known = made_up_ledger(7)
    merges, wallets = replayed(known)
    assert len(merges) > 5
    base = run_dir(spark, "test-wallets")
    for stop in stops:
        add_blocks(frame(spark, [r for r in rows if r[2] <= stop]), base, task_links)
    found = [tuple(r) for r in stored_merges(spark, base).collect()]
    assert len(found) == len(set(found)) and set(found) == merges
    assert sorted(map(tuple, stored_wallets(spark, base).collect())) == sorted(wallets)


def test_no_blocks(spark):
    base = run_dir(spark, "test-wallets")
    add_blocks(frame(spark, []), base)
    assert stored_merges(spark, base).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_merges_of_ledger(spark, data_root, name):
    _, known = duck_rows(f"{data_root}/{name}", KNOWN_INPUTS_SQL)
    merges, _ = replayed([(r["txid"], r["address"], r["height"]) for r in known])
    found = forensics.wallet_merges_job(spark, f"{data_root}/{name}").collect()
    assert sorted(map(tuple, found)) == sorted(merges)
