"""Readers for the operational extracts and the warehouse tables."""

from tillroll.sources.extracts import EXTRACT_SCHEMAS, Extracts, load_extracts, read_extract

__all__ = ["EXTRACT_SCHEMAS", "Extracts", "load_extracts", "read_extract"]
