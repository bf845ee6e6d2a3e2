"""User profiles from a log of upserts and deletes."""
