"""Operators that turn raw text into training data: language, quality, copies, tokens, shards."""
