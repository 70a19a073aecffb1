"""Load plans: the jobs that a scheduler runs against the order tables.

Each job is idempotent, so retries, duplicate triggers and backfills are safe. The one exception is
the append load, which is kept to demonstrate the resulting duplicates and to be audited.
"""
