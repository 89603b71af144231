"""General-purpose DataFrame operators that handle heavy key skew."""
