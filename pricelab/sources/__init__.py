"""Readers and writers: landed quote responses, the watch list, the stored history."""
