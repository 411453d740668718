"""Readers and writers: pages, batch files, stored tables, JSON publication."""
