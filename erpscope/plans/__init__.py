"""Report and job plans over the order tables."""
