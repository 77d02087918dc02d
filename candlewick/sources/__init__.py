"""Readers and writers: landed tables, payloads, topics, stores and the model table."""
