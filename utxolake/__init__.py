"""utxolake: analytics for UTXO ledgers on Spark.

Block documents become one row per transaction with exact fees, privacy
heuristics and script-type histograms; reports, pool snapshots, spend-graph
forensics and Spark ML models are DataFrame jobs over those tables.
"""

__version__ = "0.1.0"
