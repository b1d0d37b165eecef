"""Readers and writers: raw logs, gameplay shards, marts, snapshots, exports."""
