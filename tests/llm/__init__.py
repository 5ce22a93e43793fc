"""Tests for the LLM training data operators. All text they generate is synthetic."""
