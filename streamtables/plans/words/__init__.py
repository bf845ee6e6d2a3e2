"""Word counts and trends from a log of text lines."""
