"""Readers and writers: stored tables, uploaded text files, posted messages, result sinks."""
