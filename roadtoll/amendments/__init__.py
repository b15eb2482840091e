"""Incremental updates to stored crashes and their totals from notices that add, revise or withdraw crashes."""
