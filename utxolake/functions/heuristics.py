"""Privacy heuristics as column expressions over a transaction's nested arrays.

Each heuristic maps the ``vin`` and/or ``vout`` array of one transaction row
to a value with Spark higher-order functions (``exists``, ``filter``,
``aggregate``, ``sort_array``).  They run inside whole-stage code generation
on the row that already holds the arrays: no explode, no shuffle, no Python.

Rules (``valued outputs`` = vout elements whose value is not null, in array
order, compared exactly as satoshi):

* ``is_rbf`` - some input's sequence is below 0xFFFFFFFE (a missing sequence
  counts as 0xFFFFFFFF; no inputs means false).
* ``coinjoin_score`` - count of the most frequent valued output / number of
  valued outputs; 0.0 without valued outputs (one output scores 1.0).
* ``equal_output`` - the most frequent value occurs at least twice.
* ``likely_change_index`` - with at least two valued outputs: take the second
  largest value (duplicates kept); if there are three or more and that value
  occurs again from the third sorted place on, no answer; otherwise the first
  0-based position of that value among the valued outputs.
* ``is_coinbase`` - some input carries coinbase data.
* ``script_types`` - map script type -> number of outputs, a missing type read
  as ``'unknown'``.

User heuristics are added with :func:`register_heuristic`; every registered
function receives ``(vin, vout)`` columns and returns one column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from utxolake.functions.money import to_sat_expr

# Sequence numbers: inputs below RBF_SEQUENCE_LIMIT signal replaceability;
# a missing sequence is read as FINAL_SEQUENCE.
FINAL_SEQUENCE = 4294967295
RBF_SEQUENCE_LIMIT = 4294967294

# Mixing label: equal outputs and a score above this share.
MIXING_SCORE_THRESHOLD = 0.5


def _valued_sats_sql(vout: str = "vout") -> str:
    """SQL: satoshi values of the valued outputs, in output order."""
    return (
        f"transform(filter({vout}, o -> o.value IS NOT NULL), "
        f"o -> {to_sat_expr('o.value')})"
    )


def valued_sats(vout: Column | str = "vout") -> Column:
    """Array of satoshi values of the outputs whose value is not null."""
    return F.expr(_valued_sats_sql(_name(vout)))


def _name(c: Column | str) -> str:
    if isinstance(c, str):
        return c
    raise TypeError("pass the array column by name inside SQL lambdas")


def is_rbf(vin: str = "vin") -> Column:
    """True when some input signals replaceability."""
    return F.expr(
        f"exists({vin}, i -> coalesce(i.sequence, {FINAL_SEQUENCE}L) < {RBF_SEQUENCE_LIMIT}L)"
    )


def is_coinbase(vin: str = "vin") -> Column:
    """True when some input carries coinbase data."""
    return F.expr(f"exists({vin}, i -> i.coinbase IS NOT NULL)")


def top_value_count(vals_sql: str) -> Column:
    """Occurrences of the most frequent element of a bigint array (0 when empty).

    One pass over the sorted array that tracks the current run length.
    """
    return F.expr(
        f"aggregate(sort_array({vals_sql}), "
        "named_struct('prev', CAST(NULL AS BIGINT), 'run', 0, 'best', 0), "
        "(acc, v) -> named_struct('prev', v, "
        "'run', IF(acc.prev = v, acc.run + 1, 1), "
        "'best', greatest(acc.best, IF(acc.prev = v, acc.run + 1, 1))), "
        "acc -> acc.best)"
    )


def coinjoin_score_from(vals: Column, top_count: Column) -> Column:
    k = F.size(vals)
    return F.when(k == 0, F.lit(0.0)).otherwise(top_count.cast("double") / k)


def equal_output_from(top_count: Column) -> Column:
    return top_count >= 2


def likely_change_from(vals: Column) -> Column:
    """Index of the likely change output among the valued outputs (see module doc)."""
    k = F.size(vals)
    srt = F.sort_array(vals, asc=False)
    second = F.try_element_at(srt, F.lit(2))
    repeats_below = F.array_contains(F.slice(srt, 3, F.greatest(k - 2, F.lit(1))), second)
    return (
        F.when(k < 2, F.lit(None).cast("int"))
        .when((k >= 3) & repeats_below, F.lit(None).cast("int"))
        .otherwise((F.array_position(vals, second) - 1).cast("int"))
    )


def script_types(vout: str = "vout") -> Column:
    """Map script type -> number of outputs of that type (missing type = 'unknown')."""
    types = f"transform({vout}, o -> coalesce(o.scriptPubKey.type, 'unknown'))"
    return F.expr(
        f"map_from_arrays(array_distinct({types}), "
        f"transform(array_distinct({types}), t -> size(filter({types}, u -> u = t))))"
    )


def heuristic_columns(vin: str = "vin", vout: str = "vout") -> dict[str, Column]:
    """The built-in heuristics as named columns of one ``select``."""
    vals_sql = _valued_sats_sql(vout)
    vals = F.expr(vals_sql)
    top = top_value_count(vals_sql)
    return {
        "is_rbf": is_rbf(vin),
        "coinjoin_score": coinjoin_score_from(vals, top),
        "equal_output": equal_output_from(top),
        "likely_change_index": likely_change_from(vals),
    }


def change_output_n(vout: str = "vout") -> Column:
    """``vout.n`` of the likely change output (null when there is none)."""
    vals = F.expr(_valued_sats_sql(vout))
    ns = F.expr(f"transform(filter({vout}, o -> o.value IS NOT NULL), o -> o.n)")
    idx = likely_change_from(vals)
    return F.when(idx.isNull(), F.lit(None).cast("int")).otherwise(F.element_at(ns, idx + 1))


def mixing_label(equal_output: Column, coinjoin_score: Column) -> Column:
    """Mixing-transaction label: equal outputs and a score above 0.5 (null reads false)."""
    return F.coalesce(equal_output & (coinjoin_score > MIXING_SCORE_THRESHOLD), F.lit(False))


# ---------------------------------------------------------------------------
# User-registered heuristics
# ---------------------------------------------------------------------------

HeuristicFn = Callable[[str, str], Column]

_REGISTRY: dict[str, HeuristicFn] = {}


def register_heuristic(name: str, fn: HeuristicFn) -> None:
    """Add a heuristic: ``fn(vin_name, vout_name) -> Column`` evaluated per transaction."""
    if name in heuristic_columns():
        raise ValueError(f"{name} is a built-in heuristic")
    _REGISTRY[name] = fn


def unregister_heuristic(name: str) -> None:
    _REGISTRY.pop(name, None)


def registered_heuristics() -> dict[str, HeuristicFn]:
    return dict(_REGISTRY)


def all_heuristic_columns(vin: str = "vin", vout: str = "vout", extra=None) -> dict[str, Column]:
    """Built-in heuristics followed by registered ones (or ``extra`` when given)."""
    cols = heuristic_columns(vin, vout)
    for name, fn in (extra if extra is not None else _REGISTRY).items():
        cols[name] = fn(vin, vout)
    return cols


# Sample user heuristic: every valued output is a whole multiple of this many satoshi.
ROUND_AMOUNT_SAT = 1_000_000


def round_outputs(vin: str = "vin", vout: str = "vout") -> Column:
    """True when there is a valued output and every valued output is a round amount."""
    vals = _valued_sats_sql(vout)
    return F.expr(f"size({vals}) > 0 AND forall({vals}, v -> v % {ROUND_AMOUNT_SAT} = 0)")
