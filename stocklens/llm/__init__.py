"""Training-data preparation: deduplication, language, tokens, mixing and chat formatting.

Operators take and return DataFrames. Those that need several passes over a result store it
with ``DataFrame.checkpoint()`` in the cluster's shared checkpoint folder, so lost executors
cost a re-read and not a re-run.
"""
