"""Readers and writers of tables, files, topics and keyed outputs."""
