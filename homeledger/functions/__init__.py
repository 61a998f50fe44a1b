"""Column expressions and small helpers: parsing, rounding, payments, tiers, segments and strict
JSON reading that keeps value text as written."""
