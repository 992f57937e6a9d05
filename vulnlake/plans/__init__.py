"""Multi-step jobs: the lakehouse of stored tables, the full refresh, merges and publishing."""
