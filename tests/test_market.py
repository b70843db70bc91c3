"""Fee-rate percentiles per block, pool residency and address reuse."""

import pytest

from oracle import assert_same
from rows import coinbase, frame, out, outs, spend, tx
from utxolake.plans import coverage, forensics, market, pool, usage


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (market.fee_percentiles_by_block_job, market.FEE_PERCENTILES_BY_BLOCK_SQL),
        (market.pool_residency_job, market.POOL_RESIDENCY_SQL),
        (forensics.address_reuse_job, forensics.ADDRESS_REUSE_SQL),
        (usage.script_type_trend_job, usage.SCRIPT_TYPE_TREND_SQL),
        (usage.change_address_reuse_job, usage.CHANGE_ADDRESS_REUSE_SQL),
        (coverage.campaign_plan_job, coverage.CAMPAIGN_PLAN_SQL),
        (forensics.address_balances_job, forensics.ADDRESS_BALANCES_SQL),
        (forensics.peel_chains_job, forensics.PEEL_CHAINS_SQL),
        (market.fee_by_target_job, market.FEE_BY_TARGET_SQL),
        (pool.pool_turnover_job, pool.POOL_TURNOVER_SQL),
    ],
    ids=["fee_percentiles_by_block", "pool_residency", "address_reuse", "script_type_trend", "change_address_reuse", "campaign_plan",
         "address_balances", "peel_chains", "fee_by_target", "pool_turnover"],
)
def test_against_oracle(spark, data_root, name, job, sql):
    folder = f"{data_root}/{name}"
    assert_same(job(spark, folder), folder, sql)


def test_fee_percentiles_skip_coinbase_and_unknown_fees(spark):
    rows = [
        tx("cb", [coinbase()], outs(5_000_000_000), pos=0),
        tx("p", [spend("cb", 0)], outs(1000, 2000, 3000, 4000), height=799999, vsize=100),
        # fee rates 10, 20, 30, 40 sat/vB in block 800000
        tx("a", [spend("p", 0)], outs(0), vsize=100),
        tx("b", [spend("p", 1)], outs(0), vsize=100),
        tx("c", [spend("p", 2)], outs(0), vsize=100),
        tx("d", [spend("p", 3)], outs(0), vsize=100),
        tx("lost", [spend("missing", 0)], outs(10), vsize=100),
    ]
    got = {r["block_height"]: r for r in market.fee_percentiles_by_block(frame(spark, rows)).collect()}
    assert set(got) == {799999, 800000}
    assert got[799999]["tx_count"] == 1
    r = got[800000]
    assert r["tx_count"] == 4
    assert r["p10_feerate"] == pytest.approx(13.0)
    assert r["p50_feerate"] == pytest.approx(25.0)
    assert r["p90_feerate"] == pytest.approx(37.0)
    assert (r["min_feerate"], r["max_feerate"]) == (10.0, 40.0)


def test_address_reuse_counts_transactions_not_outputs(spark):
    hot = "hot-exchange-address"  # made-up address shared by many payments
    rows = [tx(f"t{i}", [spend("x", i)], [out(100, 0, "pubkeyhash", hot), out(50, 1, "pubkeyhash", hot)],
               height=800000 + i, pos=i) for i in range(20)]
    rows.append(tx("u", [spend("x", 99)], [out(7, 0, "nulldata", None), out(8, 1, "pubkeyhash", "once")]))
    got = {r["address"]: r for r in forensics.address_reuse(frame(spark, rows)).collect()}
    assert set(got) == {hot, "once"}
    h = got[hot]
    assert (h["receiving_txs"], h["outputs"], h["received_sat"]) == (20, 40, 3000)
    assert (h["first_height"], h["last_height"], h["reused"]) == (800000, 800019, True)
    assert got["once"]["reused"] is False
