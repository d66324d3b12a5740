"""Structured Streaming loads over the receipt header extract."""
