"""DataFrame-to-DataFrame operators over samples, readings and summaries."""
