"""Writers: text reports, row-capped exports and incrementally maintained tables."""
