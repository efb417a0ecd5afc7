"""Plans wiring the operators into the reporting job and its steps."""
