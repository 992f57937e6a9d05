"""DataFrame-to-DataFrame operators: silver, gold, summaries, marts, queries, quality, ML, plans."""
