"""Batch jobs that modify tables: loads, copies, syncs and the replication that chains them."""
