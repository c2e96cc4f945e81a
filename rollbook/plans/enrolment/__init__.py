"""Student enrolment: summaries, roll-ups, language counts and year-over-year movement."""
