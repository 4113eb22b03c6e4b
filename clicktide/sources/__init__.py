"""Readers and writers: stored tables, topic records, the line feed, the queue, the generator."""
