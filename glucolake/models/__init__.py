"""Models trained on historical data. They are for retrospective review, not for treatment decisions."""
