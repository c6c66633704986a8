"""Readers and writers: the month-partitioned archive, landed documents, JSON history."""
