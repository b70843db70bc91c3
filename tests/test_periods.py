"""Period metrics from sketches against exact figures."""

import datetime as dt

import pytest

from oracle import duck_rows
from rows import coinbase, frame, outs, spend, tx
from utxolake.operators.ingest import INGESTED_CTES_SQL
from utxolake.plans.periods import daily_summary, period_metrics, period_metrics_job

EXACT_SQL = INGESTED_CTES_SQL + """
, periods AS (
  SELECT txid, feerate, p.period, CAST(date_trunc(p.period, ts) AS DATE) AS start
  FROM txs, (VALUES ('day'), ('month'), ('year')) p(period)),
active AS (
  SELECT txid, address FROM outs WHERE address IS NOT NULL
  UNION
  SELECT i.txid, o.address FROM ins i JOIN outs o ON o.txid = i.prev_txid AND o.pos = i.prev_vout WHERE o.address IS NOT NULL)
SELECT period, start, count(*) AS n, list(feerate) FILTER (WHERE feerate IS NOT NULL) AS rates,
       (SELECT count(DISTINCT a.address) FROM active a JOIN periods q ON q.txid = a.txid WHERE q.period = p.period AND q.start = p.start) AS addresses
FROM periods p GROUP BY period, start
"""


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_within_the_stated_error(spark, data_root, name):
    folder = f"{data_root}/{name}"
    exact = {(r["period"], r["start"]): r for r in duck_rows(folder, EXACT_SQL)[1]}
    got = {(r.period, r.start): r for r in period_metrics_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, want in exact.items():
        row, rates = got[key], want["rates"] or []
        assert row.transactions == want["n"]
        assert abs(row.active_addresses - want["addresses"]) <= 0.05 * want["addresses"]
        for p in (10, 50, 90):
            value = row[f"feerate_p{p}"]
            if not rates:
                assert value is None
                continue
            assert 100 * sum(r < value for r in rates) <= (p + 1) * len(rates)
            assert 100 * sum(r <= value for r in rates) >= (p - 1) * len(rates)


def test_days_without_fees_or_addresses(spark):
    day = 86_400
    txs = frame(spark, [tx("a", [spend("x", 0)], [], time=5 * day), tx("b", [coinbase()], outs(1, 2), time=40 * day), tx("c", [spend("b", 0)], outs(1), time=41 * day)])
    got = {(r.period, r.start): tuple(r)[2:] for r in period_metrics(daily_summary(txs)).collect()}
    assert got["day", dt.date(1970, 1, 6)] == (1, 0, None, None, None)
    assert got["month", dt.date(1970, 2, 1)][:2] == (2, 2)  # both addresses are active on one day, one of them on the next too
    assert got["year", dt.date(1970, 1, 1)][0] == 3
