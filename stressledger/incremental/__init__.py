"""Incrementally updated tables that rewrite only the data affected by each batch."""
