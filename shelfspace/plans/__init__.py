"""Named jobs over one folder of input tables."""
