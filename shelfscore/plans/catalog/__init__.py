"""Jobs on product reviews and the product catalogue."""
