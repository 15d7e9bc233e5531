"""Column expressions: required-field checks and the keyed split."""
