"""Generic relational operators with no transit-specific logic.

Each operator returns exact results and keeps tasks small under heavy key skew.
"""
