"""Fees by resolving each input against the output it spends.

A transaction's fee is the value of the outputs its inputs spend minus the
value of its own outputs, in exact satoshi:

* a coinbase transaction (some input carries coinbase data) pays 0;
* any input whose parent transaction is unknown (including a null parent
  id), whose index is null or negative, or whose index is beyond the
  parent's output array leaves the fee unknown (null);
* a parent output with a null value counts as 0, as do null own outputs;
* a negative result is unknown (null); a transaction without inputs has an
  input total of 0.

Plan shape: the parent side is one row per transaction holding its array of
output values, not one row per output, so the join moves one row per
parent.  Only non-coinbase inputs with a parent id are joined (null ids are
resolved as missing without entering the shuffle, so they cannot pile up in
one partition); per-input results are pre-aggregated per spending txid and
joined back to the transactions, which are already partitioned by txid.
Adaptive execution splits a heavily spent parent if one appears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxolake.functions.heuristics import is_coinbase
from utxolake.functions.money import to_sat_expr


def output_total_sat(vout: str = "vout") -> Column:
    """Sum of a transaction's own output values in satoshi (nulls as 0)."""
    return F.expr(f"aggregate({vout}, 0L, (acc, o) -> acc + coalesce({to_sat_expr('o.value')}, 0L))")


def output_sats(vout: str = "vout") -> Column:
    """A transaction's output values in satoshi, in array order (nulls as 0)."""
    return F.expr(f"transform({vout}, o -> coalesce({to_sat_expr('o.value')}, 0L))")


def parent_values(parents: DataFrame) -> DataFrame:
    """(p_txid, p_sats): each candidate parent with its output values in array order."""
    return parents.select(F.col("txid").alias("p_txid"), output_sats("vout").alias("p_sats"))


def input_totals(txs: DataFrame, parents: DataFrame | None = None,
                 parent_vals: DataFrame | None = None) -> DataFrame:
    """Per non-coinbase txid: number of unresolved inputs and resolved input total.

    Parents are looked up in ``parent_vals`` ((p_txid, p_sats) rows, e.g. a
    stored table) when given, else in ``parents`` (transaction rows with
    ``vout``), else in ``txs`` itself.
    """
    if parent_vals is None:
        parent_vals = parent_values(txs if parents is None else parents)
    return resolved_totals(txs.select("txid", spent_outpoints("vin").alias("spent")), parent_vals)


def spent_outpoints(vin: str = "vin") -> Column:
    """(txid, vout) of each input; null for a coinbase transaction."""
    return F.when(~is_coinbase(vin), F.transform(vin, lambda i: F.struct(i["txid"].alias("txid"), i["vout"].alias("vout"))))


def resolved_totals(spenders: DataFrame, parent_vals: DataFrame) -> DataFrame:
    """The totals of :func:`input_totals` from (txid, spent) rows and the parents' output values."""
    spends = spenders.select("txid", F.explode("spent").alias("input")).select(
        "txid",
        F.col("input.txid").alias("prev_txid"),
        F.col("input.vout").alias("prev_vout"),
    )
    keyed = spends.filter(F.col("prev_txid").isNotNull())
    looked_up = keyed.join(parent_vals, keyed["prev_txid"] == F.col("p_txid"), "left")
    ok = (
        F.col("p_sats").isNotNull()
        & F.col("prev_vout").isNotNull()
        & (F.col("prev_vout") >= 0)
        & (F.col("prev_vout") < F.size("p_sats"))
    )
    resolved = looked_up.select(
        "txid",
        ok.alias("ok"),
        F.when(ok, F.try_element_at("p_sats", F.col("prev_vout") + 1)).alias("value_sat"),
    )
    unkeyed = spends.filter(F.col("prev_txid").isNull()).select(
        "txid", F.lit(False).alias("ok"), F.lit(None).cast("bigint").alias("value_sat")
    )
    return (
        resolved.unionByName(unkeyed)
        .groupBy("txid")
        .agg(
            F.count_if(~F.col("ok")).alias("unresolved"),
            F.sum("value_sat").alias("in_sat"),
        )
    )


def fee_from(coinbase: Column, unresolved: Column, in_sat: Column, out_sat: Column) -> Column:
    raw = F.coalesce(in_sat, F.lit(0)) - out_sat
    return (
        F.when(coinbase, F.lit(0).cast("bigint"))
        .when(F.coalesce(unresolved, F.lit(0)) > 0, F.lit(None).cast("bigint"))
        .when(raw < 0, F.lit(None).cast("bigint"))
        .otherwise(raw.cast("bigint"))
    )


def feerate_from(fee: Column, vsize: Column) -> Column:
    """fee / vsize as double when the fee is known and vsize is positive."""
    return F.when(fee.isNotNull() & (vsize > 0), fee.cast("double") / vsize.cast("double"))


def defaulted_sizes(df: DataFrame) -> dict[str, Column]:
    """size -> 0 when missing; vsize -> size; weight -> 4 x size."""
    size = F.coalesce(F.col("size"), F.lit(0))
    return {
        "size": size.cast("int"),
        "vsize": F.coalesce(F.col("vsize"), size).cast("int"),
        "weight": F.coalesce(F.col("weight"), size * 4).cast("int"),
    }


def with_fees(txs: DataFrame, parents: DataFrame | None = None,
              parent_vals: DataFrame | None = None) -> DataFrame:
    """Add ``fee`` (bigint satoshi) and ``feerate`` (double) to ledger rows."""
    totals = input_totals(txs, parents, parent_vals)
    sizes = defaulted_sizes(txs)
    joined = txs.join(totals, "txid", "left")
    fee = fee_from(is_coinbase("vin"), F.col("unresolved"), F.col("in_sat"), output_total_sat("vout"))
    return (
        joined.withColumn("fee", fee)
        .withColumn("feerate", feerate_from(F.col("fee"), sizes["vsize"]))
        .drop("unresolved", "in_sat")
    )


def tx_fees(ledger_rows: DataFrame) -> DataFrame:
    """(txid, fee, feerate) per ledger transaction."""
    return with_fees(ledger_rows).select("txid", "fee", "feerate")
