"""Plumbing that every job shares: the session, shared storage, concurrency and run outputs."""
