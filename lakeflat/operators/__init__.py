"""Reusable DataFrame blocks: ranking, pairing, latest-row picks, graph search and pair counts."""
