"""Domain-agnostic DataFrame operators that take their columns and rules as arguments."""
