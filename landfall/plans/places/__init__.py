"""Geographic reports on cities, states, ports and airports, and the relationships between them."""
