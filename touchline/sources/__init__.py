"""Readers and writers: landed calls, stored tables and hand-off files."""
