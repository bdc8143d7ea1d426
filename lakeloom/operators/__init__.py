"""Reusable DataFrame operators: merges, dense keys, integrity checks,
lookup-table layout, per-group top-k and change detection."""
