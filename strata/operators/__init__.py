"""Reusable table operators: de-duplication, ordering, quality, customer counts, upsert and sinks."""
