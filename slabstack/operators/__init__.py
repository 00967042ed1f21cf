"""DataFrame -> DataFrame operators of the card price lake."""
