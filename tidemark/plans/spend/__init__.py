"""Account spend: reports, running totals, limits and forecasts."""
