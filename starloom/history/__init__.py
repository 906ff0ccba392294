"""Building, correcting and querying the slowly changing product dimensions."""
