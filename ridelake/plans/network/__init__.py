"""Network-wide analysis: shared dimensions, heat maps and flows between stops."""
