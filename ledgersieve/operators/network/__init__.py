"""Graph analytics on the full account network, used for investigations and as structural features."""
