"""Domain-agnostic DataFrame operators. All of them tolerate heavy key skew."""
