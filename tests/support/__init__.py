"""Test helpers: synthetic inputs, brute-force reference implementations and assertions."""
