"""Readers and writers: recorded tables, logs, topics, keyed tables and the database."""
