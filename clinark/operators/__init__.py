"""Generic DataFrame operators: nothing here knows about clinical tables."""
