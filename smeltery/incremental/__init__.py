"""Incremental loads that merge nightly deliveries into existing tables without a full reload.

Each ``merge_*`` job accepts any number of complete deliveries and ends with a single atomic
commit. Merges are idempotent, so a failed job can safely be rerun.
"""
