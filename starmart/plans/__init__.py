"""The incident star: feeds, dimensions, facts, checks, reports and loads."""
