"""Core pipeline from raw records to the two main marts and their standard reports."""
