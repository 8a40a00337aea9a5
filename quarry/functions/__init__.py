"""Column expressions: dates kept as text, money, strings, JSON and UDFs."""
