"""DataFrame-to-DataFrame operators of the tagger."""
