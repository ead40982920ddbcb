"""Jobs: each reads a dataset folder, builds one plan and returns its result.

A dataset folder holds one Parquet table per layer (`landing_hits`,
`bronze_hits`, `silver_hits`, `quarantine_hits`, `audit_log`). Jobs that
write tables do so below a fresh folder in the cluster's shared checkpoint
folder and return what they wrote, read back.
"""
