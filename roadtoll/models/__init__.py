"""Models trained on crash data: severity, victim age, area clustering and monthly death forecasts."""
