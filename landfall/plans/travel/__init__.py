"""Travel reports: arrivals by traveller profile, location and time, and length of stay."""
