"""Readers and writers: stored tables, raw feed answers, snapshots, history, warehouse."""
