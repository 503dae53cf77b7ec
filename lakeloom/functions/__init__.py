"""Column -> Column helpers: dates and times, text, numbers, nested values and Arrow UDFs."""
