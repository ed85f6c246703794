"""Models trained on historical data and evaluated on a later period: delays, taxi and flight times, demand, weather."""
