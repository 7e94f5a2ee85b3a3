"""Snapshot sources: the remote service, snapshot folders, and tables of recorded responses."""
