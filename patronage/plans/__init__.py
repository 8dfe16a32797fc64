"""Whole jobs: each reads its inputs, runs its operators and returns or writes the result."""
