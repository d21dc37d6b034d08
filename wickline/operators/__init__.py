"""DataFrame-to-DataFrame operators. They do not reference storage paths or write output."""
