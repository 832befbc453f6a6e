"""DataFrame-to-DataFrame operators: quotes, feeds, master, bars, merge and reports."""
