"""Readers and writers for exports, snapshots, text dumps, databases and file stores."""
